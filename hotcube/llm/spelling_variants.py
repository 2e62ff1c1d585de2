"""Groups the spelling variants of a corpus's words: words that differ by one letter.

Candidates are found with PartEnum signatures (Arasu, Ganti and Kaushik, 2006).  A word's letters,
without their order, are a binary vector; one changed letter changes at most two of its places.
The alphabet is cut into ``PARTS``, and each choice of all but two of them is a signature, so two
words that are one letter apart agree in at least one.  One changed letter also leaves the first
or the last three letters of a word of ``MIN_LENGTH`` as they are, which are part of the signature.
Words are joined on equal signatures, and the edit distance decides.

Where very many words share a signature, they are joined on what is left of them after deleting
one letter, too.  Few words can share that, so no group is compared all with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.text_arrays import TextBlock, text_blocks
from hotcube.sources.workspace import fresh_path

MIN_LENGTH = 6
MIN_COUNT = 5
# How many times as frequent a word must be to count as the right form of another.
FORM_RATIO = 5
PARTS = 5
# Words per signature that are compared directly.
CROWDED = 100

# Words are made of the letters A to Z and U+00C0 to U+00FF; the latter's first byte in UTF-8 is C3.
_LETTERS = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))
_WORD_BYTES = np.isin(np.arange(256), [*range(0x61, 0x7B), 0xC3])
# Distinct words that a task adds up before it hands them on.
_HELD_WORDS = 300_000


def _long_words(block: TextBlock, length: int) -> pa.Array:
    """All words of at least ``length`` letters, A to Z in lower case."""
    block = block.lower()
    second = np.flatnonzero(block.data[:-1] == 0xC3) + 1
    marked = block.data.copy()
    marked[second] = 0x61  # so that they pass for letters; elsewhere such bytes end a word
    words = TextBlock(marked, block.offsets).words(_WORD_BYTES)
    firsts = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum(block.data == 0xC3, out=firsts[1:])
    long = words.ends - words.starts - (firsts[words.ends] - firsts[words.starts]) >= length
    starts, ends = words.starts[long], words.ends[long]
    edges = np.zeros(len(block.data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    letters = block.data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def word_counts(documents: DataFrame, length: int = MIN_LENGTH, least: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of all words of ``documents(text)`` that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def added_up() -> pa.Table:
            return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).select(["word", "n_sum"]).rename_columns(["word", "n"])

        for batch in batches:
            for block in text_blocks(batch["text"]):
                counts = _long_words(block, length).value_counts()
                held.append(pa.table({"word": counts.field("values"), "n": counts.field("counts")}))
                if sum(map(len, held)) > _HELD_WORDS:
                    held = [added_up()]
                    if len(held[0]) > _HELD_WORDS // 2:
                        yield from held.pop().cast(schema).to_batches()
        if held:
            yield from added_up().cast(schema).to_batches()

    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])
    partial = documents.select("text").mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _signatures(word: Column) -> Column:
    parts = ["".join(c for c in _LETTERS if ord(c) % PARTS == part) for part in range(PARTS)]
    hashes = []
    for left_out in combinations(range(PARTS), 2):
        others = F.translate(word, "".join(parts[part] for part in left_out), "")
        multiset = F.array_join(F.array_sort(F.split(others, "")), "")
        for side, affix in enumerate((F.left(word, F.lit(3)), F.right(word, F.lit(3)))):
            hashes.append(F.xxhash64(F.lit(side), F.lit(str(left_out)), affix, multiset))
    return F.array(*hashes)


def _without_one(word: Column) -> Column:
    """The word, and the word without its letter 1, 2, ..."""
    places = F.sequence(F.lit(0), F.length(word))
    return F.array_distinct(F.transform(places, lambda k: F.when(k == 0, word).otherwise(
        F.concat(F.substring(word, F.lit(1), k - 1), F.substring(word, k + 1, F.length(word)))
    )))


def near_words(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``word, near``: all ordered pairs of different ``words(word)`` that are one letter apart.

    One letter is inserted, deleted or replaced.  Words have ``MIN_LENGTH`` letters or more and are unique.
    """
    spark = words.sparkSession
    path = fresh_path(spark, "signatures")
    words.select("word", F.explode(F.array_distinct(_signatures(F.col("word")))).alias("signature")).write.parquet(path)
    signed = spark.read.parquet(path)
    sizes = signed.groupBy("signature").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    # A second key makes Spark shuffle the sizes anew, so that adaptive execution can split a crowded signature.
    key = F.xxhash64("signature")
    sized = signed.withColumn("key", key).join(sizes.withColumn("key", key), ["signature", "key"]).drop("key")
    is_crowded = F.col("size") > crowded
    rests = F.when(is_crowded, _without_one(F.col("word"))).otherwise(F.array(F.lit("")))
    rows = sized.select("word", "signature", F.explode(rests).alias("rest"))
    path = fresh_path(spark, "signed_words")
    rows.write.parquet(path)
    one, other = (spark.read.parquet(path).withColumnRenamed("word", name) for name in ("word", "near"))
    close = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = one.join(other, ["signature", "rest"]).filter(close).select("word", "near").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of each word's forms ends; ``forms`` has ``word, form``."""
    spark = forms.sparkSession
    path = fresh_path(spark, "roots")
    reached, step, rest = forms.select("word", F.col("form").alias("root")), 0, True
    # Each round doubles the steps taken.  Forms are ever more frequent, so chains are short.
    while rest:
        reached.write.parquet(f"{path}/{step}")
        now = spark.read.parquet(f"{path}/{step}")
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        rest = not now.join(further, "root", "left_semi").isEmpty()
        reached = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        step += 1
    return now


def variants_of_words(words: DataFrame, ratio: int = FORM_RATIO, crowded: int = CROWDED) -> DataFrame:
    """Each of ``words(word, n)`` with its near words and the form it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the most frequent near word (of
    equally frequent ones the first in code-point order) where it is at least ``ratio`` times as
    frequent, else NULL.  ``root`` follows the forms to the last one.
    """
    spark = words.sparkSession
    path = fresh_path(spark, "words")
    words.select("word", "n").write.parquet(path)
    words = spark.read.parquet(path)
    near = near_words(words, crowded).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    is_form = -F.col("best.rank") >= F.col("n") * ratio
    path = fresh_path(spark, "forms")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(path)
    judged = spark.read.parquet(path)
    roots = _roots(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The frequent words of ``documents(text)`` with their variants; see :func:`variants_of_words`.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, with A to Z in lower case.  Other columns
    are ignored, a missing text has no words, and rows that repeat a document count each time.
    """
    return variants_of_words(word_counts(documents))
