"""Fingerprints of texts: all shingle hashes below a fixed fraction of the hash range.

Because the fraction is the same for every text, a fingerprint grows with its text.  The
fingerprint of a collection is the union of its texts' fingerprints, and the share of a short
text's hashes found in a long one estimates how much of it the long one contains.

A shingle is ``SHINGLE_BYTES`` consecutive bytes of UTF-8; a shorter text is one shingle.  A text
that has no hash below the limit keeps its smallest one, so only empty texts have an empty
fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcube.llm.text_arrays import TextBlock, span_hashes, text_blocks
from hotcube.sources.tables import read_table

SHINGLE_BYTES = 16
# Each byte begins a shingle, so texts are taken together in smaller blocks than for words.
_BLOCK_BYTES = 400_000
# Texts compared at a time.
_PART_ROWS = 500
# One shingle in so many is retained; enough that texts of a hundred characters can be compared.
SCALE = 8


def retained_hashes(block: TextBlock, scale: int = SCALE) -> list[np.ndarray]:
    """Per text 32 bits of each of its retained hashes, ascending and distinct."""
    begin, end = block.offsets[:-1], block.offsets[1:]
    starts = np.arange(len(block.data))
    owners = np.repeat(np.arange(len(block)), end - begin)
    whole = starts + SHINGLE_BYTES <= end[owners]
    whole |= starts == begin[owners]
    starts, owners = starts[whole], owners[whole]
    hashes = span_hashes(block.data, starts, np.minimum(starts + SHINGLE_BYTES, end[owners]))
    limit = np.uint64((1 << 64) // scale)
    keep = hashes < limit
    bare = np.flatnonzero((np.bincount(owners[keep], minlength=len(block)) == 0) & (end > begin))
    cuts = np.searchsorted(owners, np.arange(len(block) + 1))
    for text in bare:
        keep[cuts[text] + int(hashes[cuts[text] : cuts[text + 1]].argmin())] = True
    # Hashes below the limit are spread over 32 bits; of a smallest hash above it the upper 32 stay.
    kept = hashes[keep]
    short = np.where(kept < limit, kept // np.uint64(max(int(limit) >> 32, 1)), kept >> np.uint64(32))
    short = np.minimum(short, np.uint64(0xFFFFFFFF))
    pairs = np.unique((owners[keep].astype(np.uint64) << np.uint64(32)) | short)
    ends = np.searchsorted(pairs >> np.uint64(32), np.arange(1, len(block)))
    return np.split((pairs & np.uint64(0xFFFFFFFF)).astype(">u4"), ends)


def _sketches(texts: pa.Array, scale: int) -> Iterator[np.ndarray]:
    for block in text_blocks(texts, _BLOCK_BYTES):
        yield from retained_hashes(block, scale)


def fingerprint(text: Column, scale: int = SCALE) -> Column:
    """A text's retained hashes, eight hexadecimal digits each; empty for a missing or empty text."""

    @F.arrow_udf("string")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([own.tobytes().hex() for own in _sketches(batch, scale)], pa.string())

    return sketch(text.cast("binary"))


def _share(ours: np.ndarray, theirs: np.ndarray, of_first: bool = False) -> float:
    """The common hashes' share of all, or of the first's."""
    if not len(ours) or not len(theirs):
        return float(not len(ours) and (of_first or not len(theirs)))
    common = len(np.intersect1d(ours, theirs, assume_unique=True))
    return common / (len(ours) if of_first else len(ours) + len(theirs) - common)


def _compared(one: Column, other: Column, of_first: bool) -> Column:
    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            hashes = ([np.frombuffer(bytes.fromhex(x or ""), dtype=">u4") for x in side.to_pylist()] for side in (left, right))
            yield pa.array([_share(a, b, of_first) for a, b in zip(*hashes, strict=True)], pa.float64())

    return compare(one, other)


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of shingles that two texts have in common, of all that either has."""
    return _compared(one, other, of_first=False)


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the first text's shingles that the second has too."""
    return _compared(part, whole, of_first=True)


def with_next_text(documents: DataFrame) -> DataFrame:
    """Each text with ``next_text``, the one of the next larger id; after the last comes the first.

    ``documents`` has ``doc_id`` and ``text``.

    Ids are cut into ranges.  Each range also gets the first document of the one after it, so all
    ranges can be gone through at the same time.  A missing text counts as an empty one, and rows
    that repeat an id follow one another.
    """
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = documents.select("doc_id").repartitionByRange(ranges, "doc_id")
    lowest = spread.groupBy(F.spark_partition_id().alias("range")).agg(F.min("doc_id").alias("low")).collect()
    lows = np.array(sorted({row["low"] for row in lowest}), dtype=np.int64)

    @F.arrow_udf("array<int>")
    def ranges_of(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        own = np.searchsorted(lows, ids, side="right") - 1
        before = (own - 1) % len(lows)
        return pa.array([[o, b] if first else [o] for o, b, first in
                         zip(own.tolist(), before.tolist(), (lows[own] == ids).tolist(), strict=True)], pa.list_(pa.int32()))

    own = ["doc_id", F.coalesce("text", F.lit("")).alias("text")]
    placed = documents.select(*own, F.posexplode(ranges_of("doc_id")).alias("borrowed", "range"))
    order = Window.partitionBy("range").orderBy("borrowed", "doc_id", "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).filter("borrowed = 0").drop("borrowed", "range")


def compared_with_edits(text: Column, next_text: Column, scale: int = SCALE) -> Column:
    """Fingerprints of a text and of an edited version of it, and how alike they are.

    In the edited text, the last quarter of the characters is replaced by the beginning of
    ``next_text``.  ``near_edited`` and ``near_next`` are the text's likeness to the edited and the next
    one.  All is done in one function, so that a task has one Python worker and each text is there once.
    """

    @F.arrow_udf("struct<n_chars: long, edited_sha256: string, fingerprint: string, edited_fingerprint: string, "
                 "near_edited: double, near_next: double>")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, followers in batches:
            rows = []
            # A part at a time, as fingerprints take as much room as their texts.
            for start in range(0, len(texts), _PART_ROWS):
                own, following = texts.slice(start, _PART_ROWS), followers.slice(start, _PART_ROWS)
                edited, sizes = [], []
                for one, other in zip(own.to_pylist(), following.to_pylist(), strict=True):
                    one, other = one or "", other or ""
                    replaced = len(one) // 4
                    edited.append((one[: len(one) - replaced] + other[:replaced]).encode())
                    sizes.append(len(one))
                sketches = zip(*(_sketches(side, scale) for side in (own, pa.array(edited, pa.binary()), following)), strict=True)
                alike = [(a.tobytes().hex(), b.tobytes().hex(), _share(a, b), _share(a, c)) for a, b, c in sketches]
                columns = [sizes, [sha256(e).hexdigest() for e in edited], *zip(*alike)]
                rows.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], [
                    "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]))
            yield pa.concat_arrays(rows)

    return compare(text, next_text)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited text, and its likeness to that and to the next document."""
    texts = with_next_text(read_table(spark, folder, "documents").select("doc_id", "text"))
    return texts.select("doc_id", compared_with_edits(F.col("text"), F.col("next_text")).alias("c")).select("doc_id", "c.*")
