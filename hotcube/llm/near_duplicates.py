"""Groups of near-duplicate texts, by SuperMinHash signatures, banding and exact confirmation.

A text is the set of its word shingles.  Two texts are linked when the shingles they share are
at least ``similarity`` of all their shingles; a group is everything that links connect.

1. SuperMinHash gives each text a signature: every shingle offers a random rank for each place,
   in an order of its own, and stops as soon as its ranks can no longer be the smallest.
2. Texts with equal sets are linked at once and go on as one.
3. Signatures are cut into bands.  Texts that agree in a band meet in a bucket, where each is
   compared with one text only, so a large group costs no more than its size.  That one is the
   text that meets the most others in all of its buckets.
4. Links are confirmed on the full sets, and joined into groups.
5. Texts that met in a bucket, were not compared and are still in different groups could have a
   link that step 3 passed over.  With all shingles in one order, the rarest first, linked sets share one of
   their first shingles, and enough others can follow it in both; only such texts are compared.
   What sets texts of one kind apart comes first in that order, so few of them are.

With the default bands two texts at a similarity of exactly 0.8 miss each other once in eight
million pairs; at a higher similarity less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.text_arrays import NOT_SPACE, lists, mix, shingle_hashes, text_blocks
from hotcube.operators.components import component_labels
from hotcube.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, ROWS = 40, 5

SKETCH = "struct<n_shingles:int,first_sum:bigint,second_sum:bigint,bands:array<bigint>>"


def super_minhash(hashes: np.ndarray, owners: np.ndarray, n_sets: int, length: int) -> np.ndarray:
    """The SuperMinHash signature of each set, from its distinct hashes; one row per set.

    In step ``j`` every element offers a rank from ``j`` to ``j + 1`` for the ``j``-th place of
    its own random order of places.  A set is done when all of its ranks are below ``j + 1``.
    """
    signature = np.full((n_sets, length), np.inf)
    flat = signature.reshape(-1)
    swaps: list[np.ndarray] = []
    for j in range(length):
        if not len(hashes):
            break
        drawn = mix(hashes + np.uint64(j + 1) * np.uint64(0x9E3779B97F4A7C15 >> 8))
        rank = (drawn >> np.uint64(32)).astype(np.float64) / 2.0**32 + j
        swap = (((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(length - j)) >> np.uint64(32)).astype(np.int64) + j
        place = swap
        for i in range(j - 1, -1, -1):  # what earlier swaps have put there
            place = np.where(swaps[i] == place, i, place)
        np.minimum.at(flat, owners * length + place, rank)
        swaps.append(swap)
        going_on = (signature.max(axis=1) >= j + 1)[owners]
        if not going_on.all():
            hashes, owners = hashes[going_on], owners[going_on]
            swaps = [s[going_on] for s in swaps]
    return signature


def _distinct(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each set's distinct hashes."""
    _, first = np.unique(hashes ^ mix(owners.astype(np.uint64)), return_index=True)
    first.sort()
    return hashes[first], owners[first]


def shingle_sketch(text: Column, size: int, bands: int = BANDS, rows: int = ROWS) -> Column:
    """Number of distinct shingles, two sums that equal sets share, and a hash per band."""

    @F.arrow_udf(SKETCH)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_sketch_block(*shingle_hashes(b.lower().words(NOT_SPACE), size), len(b), bands, rows)
                     for b in text_blocks(batch)]
            counts, first, second, hashed = (
                [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 4
            )
            yield pa.StructArray.from_arrays(
                [
                    pa.array(counts, pa.int32()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                    lists(pa.array(hashed.reshape(-1), pa.int64()), np.where(counts > 0, bands, 0)),
                ],
                ["n_shingles", "first_sum", "second_sum", "bands"],
            )

    return sketch(text.cast("binary"))


def _sketch_block(hashes: np.ndarray, owners: np.ndarray, n: int, bands: int, rows: int) -> tuple[np.ndarray, ...]:
    hashes, owners = _distinct(hashes, owners)
    counts = np.bincount(owners, minlength=n)
    sums = []
    for salt in (1, 2):
        total = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(mix(hashes + np.uint64(salt)), out=total[1:])
        ends = np.concatenate([[0], np.cumsum(counts)])
        sums.append(np.diff(total[ends]).view(np.int64))
    signature = super_minhash(hashes, owners, n, bands * rows)[counts > 0]
    drawn = signature.view(np.uint64).reshape(-1, bands, rows)
    band = np.arange(bands, dtype=np.uint64) + np.zeros((len(drawn), 1), dtype=np.uint64)
    for row in range(rows):
        band = mix(band ^ drawn[:, :, row]) + np.uint64(row + 1)
    return counts, *sums, band.view(np.int64)


def shared_shingles(one: Column, other: Column, size: int) -> Column:
    """``common`` and ``all``: how many shingles two texts share, and have together."""

    @F.arrow_udf("struct<common:bigint,all:bigint>")
    def count(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            common, total = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
            done = 0
            for block in text_blocks(left):
                n = len(block)
                ones = _distinct(*shingle_hashes(block.lower().words(NOT_SPACE), size))
                start = done
                for part in text_blocks(right.slice(done, n)):
                    hashes, owners = _distinct(*shingle_hashes(part.lower().words(NOT_SPACE), size))
                    total[start : start + len(part)] += np.bincount(owners, minlength=len(part))
                    mine = (ones[1] >= start - done) & (ones[1] < start - done + len(part))
                    own = ones[1][mine] - (start - done)
                    both = np.intersect1d(
                        ones[0][mine] ^ mix(own.astype(np.uint64)), hashes ^ mix(owners.astype(np.uint64)),
                        assume_unique=True, return_indices=True,
                    )[1]
                    common[start : start + len(part)] = np.bincount(own[both], minlength=len(part))
                    start += len(part)
                total[done : done + n] += np.bincount(ones[1], minlength=n)
                done += n
            yield pa.StructArray.from_arrays([pa.array(common), pa.array(total - common)], ["common", "all"])

    return count(one.cast("binary"), other.cast("binary"))


def _compared(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The pairs ``u, v`` with ``common`` and ``all``, counted on their texts in full."""
    left = pairs.join(texts.select(F.col("id").alias("u"), F.col("text").alias("one")), "u")
    both = left.join(texts.select(F.col("id").alias("v"), F.col("text").alias("other")), "v")
    shared = both.select("u", "v", shared_shingles(F.col("one"), F.col("other"), size).alias("s"))
    return shared.select("u", "v", "s.*").checkpoint()


def _with_looked_up(rows: DataFrame, few: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``few``, which has one row per key.

    ``few`` comes from a group-by on the same keys, and Spark would send ``rows`` where it lies: all
    copies of a text to one task.  The further key makes it shuffle both sides, and then adaptive
    execution can split a crowded key.
    """
    spread = F.xxhash64(*keys)
    both = rows.withColumn("spread", spread).join(few.withColumn("spread", spread), [*keys, "spread"], how)
    return both.drop("spread")


def near_duplicate_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
    size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the document's group.

    Words are separated by white space, and the case of A to Z does not matter.  A text of
    fewer than ``size`` words is one shingle.  A missing text or one without words has no
    shingle and a group of its own.  Rows that repeat an id are in one group.
    """
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketches = texts.select("id", shingle_sketch(F.col("text"), size).alias("s")).select("id", "s.*").checkpoint()
    same = ["n_shingles", "first_sum", "second_sum"]
    firsts = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    members = _with_looked_up(sketches.select("id", *same), firsts, *same, how="left")
    members = members.select("id", "n_shingles", F.coalesce("first", "id").alias("first")).checkpoint()

    distinct = members.filter("id = first AND n_shingles > 0").select("id")
    in_bands = sketches.join(distinct, "id", "left_semi").select("id", "n_shingles", F.explode("bands").alias("band"))
    sizes = in_bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    met = _with_looked_up(in_bands, sizes, "band").checkpoint()
    reach = met.groupBy("id").agg(F.sum("n").alias("reach"))
    central = F.max_by("id", F.struct("reach", -F.col("id"))).alias("head")
    heads = met.join(reach, "id").groupBy("band").agg(central)
    met = _with_looked_up(met, heads, "band").filter("id != head").checkpoint()

    compared = _compared(met.select(F.col("id").alias("u"), F.col("head").alias("v")).distinct(), texts, size)
    linked = F.col("common") * 100 >= F.col("all") * percent
    links = compared.filter(linked).select("u", "v")
    grouped = component_labels(_ends(links), links).checkpoint()
    apart = _apart(met, grouped)
    rest = texts.join(apart, "id").checkpoint()
    further = _compared(_possible_links(rest, size, percent), rest, size).filter(linked).select("u", "v")
    if not further.isEmpty():
        links = links.unionByName(further)
        grouped = component_labels(_ends(links), links).checkpoint()
    labels = grouped.select(F.col("id").alias("first"), "label")
    return members.join(labels, "first", "left").select(
        F.col("id").alias(doc_id), F.col("n_shingles").cast("bigint").alias("n_shingles"),
        F.coalesce("label", "first").alias("component_id"),
    )


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("u", "v")).alias("id")).distinct()


def _apart(met: DataFrame, grouped: DataFrame) -> DataFrame:
    """``id, label`` of the texts in buckets where texts of several groups were not compared with each other.

    Each text was compared with the bucket's head, so the head does not count.
    """
    placed = met.select("band", "id").distinct()
    placed = placed.join(grouped, "id", "left").withColumn("label", F.coalesce("label", "id"))
    return _of_several_labels(placed, "band").select("id", "label").distinct()


def _of_several_labels(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` comes with more than one label."""
    mixed = rows.groupBy(key).agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    return _with_looked_up(rows, mixed, key, how="left_semi")


def _shingles(text: Column, size: int) -> Column:
    """The distinct shingles of a text."""

    @F.arrow_udf("array<bigint>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for block in text_blocks(batch):
                hashes, owners = _distinct(*shingle_hashes(block.lower().words(NOT_SPACE), size))
                parts.append(hashes)
                lengths.append(np.bincount(owners, minlength=len(block)))
            yield lists(pa.array(np.concatenate(parts).view(np.int64)), np.concatenate(lengths))

    return listed(text.cast("binary"))


def _first_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``id, label, n, at, shingle``: of each text's ``n`` shingles the rarest, one of which linked sets must share.

    ``at`` is the shingle's place in the order of all.  Shingles that a single text has come first there, and
    are left out of the result, as they bring no pair.
    """
    # Rows may repeat an id.
    rows = texts.withColumn("row", F.monotonically_increasing_id())
    own = rows.select("row", F.explode(_shingles(F.col("text"), size)).alias("shingle"))
    often = own.groupBy("shingle").agg(F.count("*").alias("often")).filter("often > 1")
    ranked = _with_looked_up(own, often, "shingle", how="left")
    in_order = F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(1)).alias("often"), "shingle")))
    ordered = ranked.groupBy("row").agg(in_order.alias("all")).withColumn("n", F.size("all"))
    # Without these, fewer shingles are left than a linked text has to share.
    first = F.slice("all", 1, F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
    listed = ordered.select("row", "n", F.posexplode(first).alias("at", "s")).filter("s.often > 1")
    return listed.join(rows.select("row", "id", "label"), "row").select("id", "label", "n", "at", "s.shingle")


def _possible_links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of texts with different labels that share one of the shingles that linked sets must share."""
    listed = _of_several_labels(_first_shingles(texts, size, percent).checkpoint(), "shingle")
    other = listed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "label", "n", "at")])
    # Sets can share no more than what follows their first common shingle in both.
    most = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    enough = most * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent
    pairs = listed.join(other, "shingle").filter(
        (F.col("id") < F.col("other_id")) & (F.col("label") != F.col("other_label")) & enough
    )
    return pairs.select(F.col("id").alias("u"), F.col("other_id").alias("v")).distinct()


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs, and which one to keep."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
