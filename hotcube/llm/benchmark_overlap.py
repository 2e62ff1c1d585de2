"""Passages of benchmark items in documents, found with suffix arrays.

Every task sorts the suffixes of its documents' words; each window of an item (``WINDOW``
consecutive words, or all words of a shorter item) is then found in the sorted suffixes by
binary search.  Adjacent windows of an item that occur side by side make one match, so matches
are the longest verbatim passages.

Only suffixes that could begin with a window are sorted: those whose next words all occur in
the items.  Words are runs of digits, letters and characters outside ASCII; the case of A to Z
does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.text_arrays import ALPHANUMERIC, TextBlock, lists, text_blocks
from hotcube.sources.tables import read_table

WINDOW = 13
# A document is contaminated when at least one word in so many belongs to a match.
HIT_WORDS = 20
# Items are sent to the executors in portions of about so many characters of text.
PORTION_CHARACTERS = 20_000_000

MATCHES = "struct<n_words:bigint,matches:array<struct<item:string,start:int,words:int>>>"


class ItemWindows:
    """The windows of some items, as rows of word numbers in big-endian bytes, which sort like words."""

    def __init__(self, names: Sequence[str], texts: Sequence[str | None], window: int):
        self.names, self.window = list(names), window
        hashes, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for block in text_blocks(pa.array(texts, pa.string())):
            words = block.lower().words(ALPHANUMERIC)
            hashes.append(words.hashes())
            bounds.append(words.bounds[1:] + bounds[-1][-1])
        hashes, bounds = np.concatenate(hashes), np.concatenate(bounds)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        numbers = np.concatenate([numbers + 1, np.zeros(window, np.int64)])
        counts = np.diff(bounds)
        per_item = np.where(counts >= window, counts - window + 1, (counts > 0).astype(np.int64))
        self.item = np.repeat(np.arange(len(counts)), per_item)
        nth = np.arange(len(self.item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        self.length = np.minimum(counts, window)[self.item]
        self.offset = nth
        rows = numbers[(bounds[self.item] + nth)[:, None] + np.arange(window)]
        inside = np.arange(window) < self.length[:, None]
        self.low = _sortable(np.where(inside, rows, 0))
        self.high = _sortable(np.where(inside, rows, 0xFFFFFFFF))
        # For each word number, the length of the shortest window that begins with it.
        self.shortest = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self.shortest, rows[:, 0], self.length)

    def matches(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Words per text, and a row ``(text, item, start, words)`` per match in the block."""
        words = block.lower().words(ALPHANUMERIC)
        hashes, n, none = words.hashes(), len(words.starts), np.zeros((0, 4), np.int64)
        if not n or not len(self.vocabulary):
            return words.counts, none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        number = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        # How many words from here on are known, up to the end of the text.
        stops = np.union1d(np.flatnonzero(number == 0), words.bounds[1:])
        known = stops[np.searchsorted(stops, np.arange(n), side="left")] - np.arange(n)
        ends = np.repeat(words.bounds[1:], words.counts) - np.arange(n)
        first_of_text = known == 0
        known[first_of_text & (number > 0)] = self._known_from(number, ends, first_of_text & (number > 0))
        begins = np.flatnonzero((number > 0) & (known >= self.shortest[number]))
        if not len(begins):
            return words.counts, none
        steps = np.arange(self.window)
        rows = np.where(steps < known[begins][:, None], np.append(number, 0)[np.minimum(begins[:, None] + steps, n)], 0)
        suffixes = _sortable(rows)
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.low, side="left")
        found = np.searchsorted(suffixes, self.high, side="right") - low
        window = np.repeat(np.arange(len(found)), found)
        within = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found)
        start = begins[order[low[window] + within]]
        return words.counts, self._joined(words.owners()[start], self.item[window], start, self.offset[window],
                                          self.length[window], words.bounds)

    @staticmethod
    def _known_from(number: np.ndarray, ends: np.ndarray, which: np.ndarray) -> np.ndarray:
        """For the first words of texts: known words from there on."""
        unknown = np.append(np.flatnonzero(number == 0), len(number))
        at = np.flatnonzero(which)
        return np.minimum(unknown[np.searchsorted(unknown, at)] - at, ends[at])

    @staticmethod
    def _joined(text, item, start, offset, length, bounds) -> np.ndarray:
        """Windows that lie side by side in the item and in the text become one match."""
        if not len(text):
            return np.zeros((0, 4), np.int64)
        order = np.lexsort([start, start - offset, item, text])
        text, item, start, shift, length = (x[order] for x in (text, item, start, start - offset, length))
        fresh = np.ones(len(text), dtype=bool)
        fresh[1:] = (
            (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (start[1:] != start[:-1] + 1)
        )
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(text)) - 1
        return np.column_stack([text[first], item[first], start[first] - bounds[text[first]],
                                start[last] + length[last] - start[first]])


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings of equal length that compare like the rows."""
    rows = np.ascontiguousarray(rows.astype(">u4"))
    return rows.view(f"S{4 * rows.shape[1]}").reshape(-1)


def item_matches(spark: SparkSession, text: Column, items: ItemWindows) -> Column:
    """The number of words of a text, and every longest passage that it shares with an item."""
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(MATCHES)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, per_text, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 4), np.int64)]
            for block in text_blocks(batch):
                n_words, found = shared.value.matches(block)
                counts.append(n_words)
                per_text.append(np.bincount(found[:, 0], minlength=len(block)))
                rows.append(found)
            rows = np.concatenate(rows)
            matches = pa.StructArray.from_arrays(
                [pa.array([shared.value.names[i] for i in rows[:, 1]], pa.string()),
                 pa.array(rows[:, 2], pa.int32()), pa.array(rows[:, 3], pa.int32())],
                ["item", "start", "words"],
            )
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(counts)), lists(matches, np.concatenate(per_text))], ["n_words", "matches"]
            )

    return find(text.cast("binary"))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All columns of ``documents``, with ``overlap``: words, matches and how many words they cover.

    ``benchmark`` has ``item_id`` and ``text``.  The matches of items without an id name no
    item.  Items without words match nothing, and a missing text has no words.  A large benchmark is searched for in portions.
    """
    spark = documents.sparkSession
    items = benchmark.filter("text IS NOT NULL")
    items = items.select(F.col("item_id").cast("string").alias("name"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = size // PORTION_CHARACTERS + 1
    found = []
    for k in range(portions):
        portion = items.filter(F.pmod(F.xxhash64("text"), F.lit(portions)) == k).toArrow()
        windows = ItemWindows(portion["name"].to_pylist(), portion["text"].to_pylist(), window)
        found.append(item_matches(spark, F.col("text"), windows))
    names = [f"portion_{k}" for k in range(portions)]
    overlap = documents.select(F.struct("*").alias("row"), *[f.alias(n) for f, n in zip(found, names, strict=True)])
    matches = F.flatten(F.array(*[F.col(f"{n}.matches") for n in names]))
    overlap = overlap.select("row", F.col("portion_0.n_words").alias("n_words"), matches.alias("matches"))
    # Going through the matches by their start, each adds the words beyond the farthest end so far.
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, m: F.struct(
            (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(s["end"], m["a"]))).alias("n"),
            F.greatest(s["end"], m["b"]).alias("end"),
        ),
        lambda s: s["n"].cast("bigint"),
    )
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c != "overlap"]
    return overlap.select(*kept, F.struct("n_words", "matches", covered.alias("n_hit")).alias("overlap"))


def is_contaminated() -> Column:
    """Whether matches cover at least 5% of a document's words."""
    return (F.col("overlap.n_hit") > 0) & (F.col("overlap.n_hit") * HIT_WORDS >= F.col("overlap.n_words"))


def document_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, from which items, and whether that spoils it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_matches(documents, read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.array_distinct(F.array_compact("overlap.matches.item")))
    return found.select("doc_id", "overlap", names.alias("names")).select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        F.col("overlap.n_hit").alias("n_hit"),
        F.size("names").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("names", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
