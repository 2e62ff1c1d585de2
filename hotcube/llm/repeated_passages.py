"""Removes passages that occur more than once in a corpus, found by exact counts of word windows.

A window is a run of ``WINDOW`` consecutive words.  To count all windows without sending each of
them around, a document is cut where the *minimiser* changes: the phrase of ``PHRASE`` words with the
smallest hash inside the window.  Neighbouring windows mostly share theirs, so they travel together
as one packed string, and equal windows always meet in the bucket of their common minimiser.
There the windows are sorted and counted.

The phrases are counted first.  Strings whose phrase occurs once stay where they are.  A phrase
that a large part of all strings share would fill one task; windows around them are counted one by one instead, by a digest, which Spark
adds up before it moves them.

Rows that repeat a document, id included, are each other's repetition.  A missing text has no
words; texts of fewer than ``WINDOW`` words lose none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.text_arrays import NOT_SPACE, TextBlock, Words, mix, span_hashes, text_blocks
from hotcube.sources.tables import read_table
from hotcube.sources.workspace import fresh_path

WINDOW = 35
PHRASE = 5
# A phrase that begins more strings than this is counted by single windows, and more than this
# share of all recurring strings, so that the list of such phrases has a million entries at most.
CROWDED = 20_000
CROWDED_SHARE = 1e-6
# Tasks that the places of one crowded window are dealt to.
_SHARES = 32
# Size of the bitmap of phrases that occur again: 16 MB.
_BITMAP_BITS = 27
# Packed strings are counted together up to about this many bytes.
_BUCKET_BYTES = 2_000_000

_STRINGS = "key long, key2 long, start int, phrase long, words binary"
_SINGLE = "key long, key2 long, place long, phrase long, own long"
_RANGES = "key long, key2 long, span long"


def _joined(block: TextBlock) -> Words:
    """The words of a block with one space between them."""
    words = block.words(NOT_SPACE)
    keep = np.zeros(len(block.data) + 1, dtype=np.int8)
    keep[words.starts] += 1
    keep[words.ends] -= 1
    keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    spaces = words.ends[words.ends < len(block.data)]
    spaces = spaces[~keep[spaces]]
    keep[spaces] = True
    data = block.data.copy()
    data[spaces] = 0x20
    place = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=place[1:])
    return Words(data[keep], place[words.starts], place[words.ends], words.bounds)


def _minimisers(words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, each one's minimising phrase (by its first word), and all phrases' hashes."""
    hashes = words.hashes()
    n = len(hashes)
    phrases = hashes.copy()
    for step in range(1, phrase):
        phrases[: n - step] = phrases[: n - step] * np.uint64(0xD6E8FEB86659FD93) + hashes[step:]
    phrases = mix(phrases)
    # The place breaks ties in favour of the first, so equal windows have it at equal distance.
    least = (phrases & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    span, reach = window - phrase + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
    ends = np.repeat(words.bounds[1:], words.counts)
    starts = np.flatnonzero(ends - np.arange(n) >= window)
    return starts, (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64), phrases


def _cuts(starts: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Where a run of windows with the same minimiser begins."""
    first = np.ones(len(starts), dtype=bool)
    first[1:] = (best[1:] != best[:-1]) | (starts[1:] != starts[:-1] + 1)
    return np.flatnonzero(first)


def _phrases(window: int, phrase: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = _joined(block)
                if len(words.starts) < window:
                    continue
                starts, best, hashes = _minimisers(words, window, phrase)
                found, copies = np.unique(hashes[best[_cuts(starts, best)]], return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(copies)], ["phrase", "copies"])

    return count


class PhraseCounts:
    """What the workers know of all phrases: the crowded ones, and a bitmap of those that occur again.

    A string whose phrase occurs once holds no repeated window and need not travel.  Phrases share
    the bits of the bitmap, whose size is fixed: a wrong bit lets a string travel in vain.
    """

    def __init__(self, crowded: np.ndarray, again: np.ndarray):
        self.crowded, self.again = crowded, again

    def is_crowded(self, phrases: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.zeros(len(phrases), dtype=bool)
        return self.crowded[np.minimum(np.searchsorted(self.crowded, phrases), len(self.crowded) - 1)] == phrases

    def may_recur(self, phrases: np.ndarray) -> np.ndarray:
        bit = phrases & ((1 << _BITMAP_BITS) - 1)
        return (self.again[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _count_phrases(texts: DataFrame, window: int, phrase: int, crowded: int) -> PhraseCounts:
    counts = texts.select("text").mapInArrow(_phrases(window, phrase), "phrase long, copies long").groupBy("phrase").agg(
        F.sum("copies").alias("copies")
    )
    bit = F.col("phrase").bitwiseAND(F.lit((1 << _BITMAP_BITS) - 1))
    pages = counts.filter("copies > 1").groupBy(F.shiftright(bit, 15).alias("page")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits"),
        F.collect_list(F.when(F.col("copies") > crowded, F.struct("phrase", "copies"))).alias("common"),
        F.sum("copies").alias("copies"),
    )
    again = np.zeros((1 << _BITMAP_BITS) // 8, dtype=np.uint8)
    common, total = [], 0
    for page in pages.toLocalIterator():
        again[page["page"] * 4096 : (page["page"] + 1) * 4096] = np.frombuffer(page["bits"], dtype=np.uint8)
        common += page["common"]
        total += page["copies"]
    return PhraseCounts(np.array(sorted(p for p, n in common if n > total * CROWDED_SHARE), dtype=np.int64), again)


def _strings(window: int, phrase: int, known):
    """Packed strings of windows around phrases that occur again but are not crowded."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch["text"]):
                keys = batch.slice(at, len(block))
                at += len(block)
                words = _joined(block)
                if len(words.starts) < window:
                    continue
                starts, best, hashes = _minimisers(words, window, phrase)
                cuts = _cuts(starts, best)
                last = np.append(cuts[1:], len(starts))[: len(cuts)] - 1
                buckets = hashes[best[cuts]].view(np.int64)
                wanted = known.value.may_recur(buckets) & ~known.value.is_crowded(buckets)
                first, last, buckets = starts[cuts[wanted]], starts[last[wanted]] + window - 1, buckets[wanted]
                owner = np.searchsorted(words.bounds, first, side="right") - 1
                data = words.data.tobytes()
                packed = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist())]
                yield pa.record_batch(
                    [keys["key"].take(pa.array(owner)), keys["key2"].take(pa.array(owner)),
                     pa.array((first - words.bounds[owner]).astype(np.int32)), pa.array(buckets), pa.array(packed, pa.binary())],
                    ["key", "key2", "start", "phrase", "words"],
                )

    return pack


def _spans(row: np.ndarray, place: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and word spans (first and last packed in one number) of runs of windows at consecutive places."""
    first = np.ones(len(row), dtype=bool)
    first[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    begin = np.flatnonzero(first)
    end = np.append(begin[1:], len(row))[: len(begin)] - 1
    return row[begin], (place[begin].astype(np.int64) << 32) | (place[end] + window)


def _repeated_in(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Spans of windows that occur more than once; ``rows`` holds whole buckets."""
    column = rows["words"].combine_chunks()
    (block,) = text_blocks(column, 1 << 62)
    words = block.words(NOT_SPACE)
    row = np.repeat(np.arange(len(rows)), np.maximum(words.counts - window + 1, 0))
    per_row = np.maximum(words.counts - window + 1, 0)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    first = words.bounds[row] + inside
    hashes = span_hashes(words.data, words.starts[first], words.ends[first + window - 1])
    # A window is told apart by its own hash and that of its phrase: 128 bits.
    phrase = rows["phrase"].to_numpy()[row]
    order = np.lexsort((hashes, phrase))
    same = (hashes[order][1:] == hashes[order][:-1]) & (phrase[order][1:] == phrase[order][:-1])
    repeated = np.zeros(len(row), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    row, place = row[repeated], rows["start"].to_numpy()[row[repeated]] + inside[repeated]
    owner, spans = _spans(row, place, window)
    return pa.record_batch(
        [pa.array(rows["key"].to_numpy()[owner]), pa.array(rows["key2"].to_numpy()[owner]), pa.array(spans)], ["key", "key2", "span"]
    )


def _count_buckets(window: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive by phrase; whole buckets are counted as soon as enough of them are there.
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            if size > _BUCKET_BYTES:
                phrases = batch["phrase"].to_numpy()
                new = int(np.argmax(phrases != held[-1]["phrase"][-1].as_py())) if phrases[-1] != held[-1]["phrase"][-1].as_py() else len(batch)
                if new < len(batch):
                    yield _repeated_in(pa.Table.from_batches([*held, batch.slice(0, new)]), window)
                    held, size, batch = [], 0, batch.slice(new)
            held.append(batch)
            size += batch["words"].nbytes
        if held:
            yield _repeated_in(pa.Table.from_batches(held), window)

    return count


def _single_windows(window: int, phrase: int, known):
    """A digest and the place of each window around a crowded phrase."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch["text"]):
                keys = batch.slice(at, len(block))
                at += len(block)
                words = _joined(block)
                if len(words.starts) < window:
                    continue
                starts, best, hashes = _minimisers(words, window, phrase)
                phrases = hashes[best].view(np.int64)
                wanted = known.value.is_crowded(phrases)
                starts, phrases = starts[wanted], phrases[wanted]
                owner = pa.array(np.searchsorted(words.bounds, starts, side="right") - 1)
                own = span_hashes(words.data, words.starts[starts], words.ends[starts + window - 1])
                yield pa.record_batch(
                    [keys["key"].take(owner), keys["key2"].take(owner), pa.array(starts - words.bounds[owner.to_numpy()]),
                     pa.array(phrases), pa.array(own.view(np.int64))],
                    ["key", "key2", "place", "phrase", "own"],
                )

    return digest


def repeated_spans(texts: DataFrame, window: int = WINDOW, phrase: int = PHRASE, crowded: int = CROWDED) -> DataFrame:
    """``key, key2, span`` of the runs of repeated windows in ``texts(key, key2, text)``; a span packs two word numbers."""
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(_count_phrases(texts, window, phrase, crowded))
    strings = texts.mapInArrow(_strings(window, phrase, known), _STRINGS).repartition("phrase").sortWithinPartitions("phrase")
    spans = strings.mapInArrow(_count_buckets(window), _RANGES)
    if len(known.value.crowded):
        path = fresh_path(spark, "single_windows")
        # Written, as both the counts and the places come from it.
        texts.mapInArrow(_single_windows(window, phrase, known), _SINGLE).write.parquet(path)
        single = spark.read.schema(_SINGLE).parquet(path)
        counts = single.groupBy("phrase", "own").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        # A window may have very many places: they are dealt over several tasks, each with its own copy of the counts.
        counts = counts.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
        share = F.pmod(F.xxhash64("key", "key2", "place"), F.lit(_SHARES)).cast("int")
        places = single.withColumn("share", share).join(counts, ["phrase", "own", "share"])
        spans = spans.unionByName(places.select(
            "key", "key2", (F.shiftleft("place", 32) + F.col("place") + window).alias("span")
        ))
    return spans


def _removed(text: Column, spans: Column) -> Column:
    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, found in batches:
            n_words, n_removed, kept, at = [], [], [], 0
            for block in text_blocks(column):
                words = _joined(block)
                data, bounds = words.data.tobytes(), words.bounds.tolist()
                for i in range(len(block)):
                    lo, hi = bounds[i], bounds[i + 1]
                    own, at = found[at], at + 1
                    change = np.zeros(hi - lo + 1, dtype=np.int64)
                    if own.is_valid:
                        pairs = own.values.to_numpy()
                        np.add.at(change, pairs >> 32, 1)
                        np.add.at(change, pairs & 0xFFFFFFFF, -1)
                    stays = np.cumsum(change[:-1]) == 0
                    # Runs of kept words are taken out in one piece each.
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], stays, [False])).astype(np.int8))) + lo
                    pieces = [data[words.starts[a] : words.ends[b - 1]] for a, b in edges.reshape(-1, 2)]
                    n_words.append(hi - lo)
                    n_removed.append(hi - lo - int(stays.sum()))
                    kept.append(b" ".join(pieces))
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["n_words", "n_removed", "kept"],
            )

    return remove(text, spans)


def without_repeated_passages(
    documents: DataFrame, window: int = WINDOW, phrase: int = PHRASE, crowded: int = CROWDED
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row of ``documents(doc_id, text)``.

    ``kept`` is the text without the words of windows that occur anywhere else in the corpus, the
    remaining words joined by one space.  Other columns are left out.
    """
    spark = documents.sparkSession
    doc_id = F.col("doc_id").cast("string")
    # Rows are told apart by id and text, in 128 bits; equal rows have equal windows.
    keyed = documents.select("doc_id", "text", F.xxhash64(doc_id, "text").alias("key"), F.xxhash64(F.lit(1), "text", doc_id).alias("key2"))
    path = fresh_path(spark, "repeated_spans")
    repeated_spans(keyed.select("key", "key2", "text"), window, phrase, crowded).write.parquet(path)
    spans = spark.read.parquet(path).groupBy("key", "key2").agg(F.collect_set("span").alias("spans"))
    judged = keyed.join(spans, ["key", "key2"], "left").select("doc_id", _removed(F.col("text"), F.col("spans")).alias("r"))
    return judged.select("doc_id", "r.*")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, how many of them belong to repeated passages, and a digest of the rest."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
