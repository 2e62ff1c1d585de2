"""The documents that match each of many queries best, found with bit-sliced Bloom signatures.

Documents are taken in blocks.  Every term of a document sets a few bits in its column of the
block's signature, so one row of bits tells for all documents at once whether they may have a term.
Weighted sums of these rows bound every document's score from above; only documents whose bound
reaches the scores found so far are scored exactly.  A signature may claim a term that a document
lacks, but never the reverse, so no match is lost.

A document's score for a query adds up, for each of the query's terms, a weight that falls with the
number of documents that have it, times a factor that rises with its occurrences in the document
and falls with the document's length (BM25 in whole numbers).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcube.llm.text_arrays import ALPHANUMERIC, TextBlock, mix, text_blocks
from hotcube.sources.tables import read_table
from hotcube.sources.workspace import fresh_path

# Documents returned per query.
BEST = 10
# Queries searched for in one pass over the documents, and the bytes of text they may have together.
PASS_QUERIES = 1000
PASS_BYTES = 100_000
# Documents per block: with the bound on the queries' text it bounds what a task holds.
_BLOCK_DOCUMENTS = 500

# Bits that a term sets, and rows of a signature per distinct term of the block's richest document.
_HASHES = 3
_ROWS_PER_TERM = 8
# A term has further entries for occurring at least so often, which tightens the bounds.
_LEVELS = (1, 2, 4)


@dataclass
class Queries:
    """Terms of the queries of one pass: ``vocabulary`` holds all terms' hashes in ascending order."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]  # per query the places of its terms in the vocabulary
    repeats: list[np.ndarray]  # and how often each occurs in the query


def _terms(block: TextBlock):
    return block.lower().words(ALPHANUMERIC)


def _queries(texts: list[str | None]) -> Queries:
    hashes = []
    for block in text_blocks(pa.array(texts, pa.string())):
        words = _terms(block)
        hashes += np.split(words.hashes(), words.bounds[1:-1])
    vocabulary = np.unique(np.concatenate(hashes))
    own = [np.unique(h, return_counts=True) for h in hashes]
    return Queries(vocabulary, [np.searchsorted(vocabulary, terms) for terms, _ in own], [n for _, n in own])


def _places(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the vocabulary, and where."""
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[place] == hashes)
    return known, place[known]


def _count_terms(queries):
    """Per task: documents with a term (place -1), all terms of all documents (-2), and documents that have each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = queries.value.vocabulary
        holders = np.zeros(len(vocabulary), dtype=np.int64)
        documents = terms = 0
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = _terms(block)
                documents += int((words.counts > 0).sum())
                terms += len(words.starts)
                known, place = _places(words.hashes(), vocabulary)
                pairs = np.unique(words.owners()[known] * len(vocabulary) + place)
                holders += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        found = np.flatnonzero(holders)
        yield pa.record_batch(
            [pa.array(np.append(found, [-1, -2])), pa.array(np.append(holders[found], [documents, terms]))], ["place", "n"]
        )

    return count


def _signature(owner: np.ndarray, hashes: np.ndarray, copies: np.ndarray, documents: int) -> Callable[[np.ndarray, int], np.ndarray]:
    """Builds a block's signature; returns which documents may have each term at least ``level`` times."""
    richest = int(np.bincount(owner, minlength=1).max()) if len(owner) else 1
    rows = 1 << (_ROWS_PER_TERM * richest).bit_length()

    def entries(terms: np.ndarray, level: int) -> list[np.ndarray]:
        seeds = mix(np.arange(level * _HASHES, (level + 1) * _HASHES, dtype=np.uint64) + np.uint64(1))
        return [(mix(terms ^ seed) & np.uint64(rows - 1)).astype(np.int64) for seed in seeds]

    bits = np.zeros((rows, documents), dtype=bool)
    for level in _LEVELS:
        often = copies >= level
        for row in entries(hashes[often], level):
            bits[row, owner[often]] = True
    slices = np.packbits(bits, axis=1)

    def may_have(terms: np.ndarray, level: int) -> np.ndarray:
        first, *others = entries(terms, level)
        found = slices[first]
        for row in others:
            found &= slices[row]
        return np.unpackbits(found, axis=1, count=documents)

    return may_have


def _factor(copies, length):
    """How much a term counts that occurs ``copies`` times; ``length`` is 100 for a document of average length."""
    return 1_000_000_000 * copies // (1000 * copies + 8 * length)


def _search(queries, weights, n_documents: int, n_terms: int, best: int):
    """Each task's ``best`` documents per query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, terms = queries.value.vocabulary, queries.value.terms
        shares = [weights.value[t] * n for t, n in zip(terms, queries.value.repeats)]
        matrix = np.zeros((len(terms), len(vocabulary)), dtype=np.float32)
        for row, (own, share) in enumerate(zip(terms, shares)):
            matrix[row, own] = share
        scores = [np.zeros(0, dtype=np.int64)] * len(terms)
        ids = [np.zeros(0, dtype=np.int64)] * len(terms)
        least = np.ones(len(terms), dtype=np.int64)  # what a document must reach to be among the best
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            doc_ids, at = batch["doc_id"].to_numpy(), 0
            pieces = (batch["text"].slice(k, _BLOCK_DOCUMENTS) for k in range(0, len(batch), _BLOCK_DOCUMENTS))
            for block in (block for piece in pieces for block in text_blocks(piece)):
                own_ids, at = doc_ids[at : at + len(block)], at + len(block)
                words = _terms(block)
                if not len(words.starts):
                    continue
                owner, hashes = words.owners(), words.hashes()
                order = np.lexsort((hashes, owner))
                owner, hashes = owner[order], hashes[order]
                first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])))
                copies = np.diff(np.append(first, len(owner)))
                owner, hashes = owner[first], hashes[first]
                length = 25 + 75 * words.counts.astype(np.int64) * n_documents // n_terms

                may_have = _signature(owner, hashes, copies, len(block))
                # A term counts at most as much as at the highest number of occurrences its entries allow.
                once, thrice = _factor(1, length), _factor(3, length)
                steps = [once + 1, thrice - once, 1_000_000 - thrice]
                bounds = sum(step * (matrix @ may_have(vocabulary, level).astype(np.float32)) for step, level in zip(steps, _LEVELS))
                possible = bounds * (1 + 1e-5) >= least[:, None]

                known, place = _places(hashes, vocabulary)
                exact = np.zeros((len(vocabulary), len(block)), dtype=np.int32)  # factors are at most 1,000,000
                exact[place, owner[known]] = _factor(copies[known], length[owner[known]])
                for query in np.flatnonzero(possible.any(axis=1)):
                    candidates = np.flatnonzero(possible[query])
                    reached = shares[query] @ exact[np.ix_(terms[query], candidates)]
                    better = reached >= least[query]
                    if not better.any():
                        continue
                    found = np.concatenate((scores[query], reached[better]))
                    found_ids = np.concatenate((ids[query], own_ids[candidates[better]]))
                    top = np.lexsort((found_ids, -found))[:best]
                    scores[query], ids[query] = found[top], found_ids[top]
                    if len(top) == best:
                        least[query] = found[top[-1]]
        query = np.repeat(np.arange(len(terms)), [len(s) for s in scores])
        yield pa.record_batch(
            [pa.array(query), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], ["query", "doc_id", "score"]
        )

    return search


def _portions(items: DataFrame) -> Iterator[list]:
    portion, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        portion.append(row)
        size += len(row["text"] or "")
        if len(portion) == PASS_QUERIES or size >= PASS_BYTES:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``best`` highest-scoring documents for each item's text.

    ``documents`` has ``doc_id`` (a whole number) and ``text``, ``items`` has ``item_id`` and ``text``.
    Only scores above 0 count; equal ones are ranked by ``doc_id``.  A missing text has no terms.
    Rows that repeat a document are ranked one by one, and each row of ``items`` is a query of its own,
    whatever its id.  Documents without an id count in the statistics but are never returned.

    Queries are searched for in portions, each in one pass over the documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path, names = fresh_path(spark, "best_documents"), items.select("item_id").schema["item_id"].dataType
    schema = f"item_id {names.simpleString()}, rank int, doc_id long, score long"
    written = 0
    for portion in _portions(items):
        queries = _queries([row["text"] for row in portion])
        if not len(queries.vocabulary):
            continue
        known = spark.sparkContext.broadcast(queries)
        counts = texts.select("text").mapInArrow(_count_terms(known), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
        holders = {row["place"]: row["n"] for row in counts.collect()}
        n_documents, n_terms = holders.pop(-1, 0), holders.pop(-2, 0)
        if not n_documents:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders.get(k, 0) + 1)))
                            for k in range(len(queries.vocabulary))], dtype=np.int64)
        search = _search(known, spark.sparkContext.broadcast(weights), n_documents, n_terms, best)
        found = texts.mapInArrow(search, "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
        ids = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(portion)], f"query long, item_id {names.simpleString()}")
        ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(path)
        written += 1
    return spark.read.schema(schema).parquet(path) if written else spark.createDataFrame([], schema)


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
