"""Toxic texts, by logistic regression over hashed words, word pairs and skip-pairs.

The weights are learnt with FTRL-proximal: every coordinate has a learning rate of its own,
and L1 regularization keeps the weights of uninformative features at exactly zero, so what is
sent to the executors is small.  A feature counts once per text, however often it occurs.

Parts of the labelled sample are learnt from in parallel; the mean of the parts' weights is
where each part goes on from in the next pass, and in the end the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.folds import bounded_sample, in_fold
from hotcube.llm.text_arrays import ALPHANUMERIC, TextBlock, give_back_memory, mix, text_blocks
from hotcube.sources.tables import read_table

# Features fall into 2 ** FEATURE_BITS weights.
FEATURE_BITS = 20
# Labelled texts that the weights are learnt from, at most (about).
TRAINING_TEXTS = 16_000
PARTS = 4
PASSES = 6

# Learning rate, its smoothing, and the strength of L1 regularization.
ALPHA, BETA, L1 = 3.0, 1.0, 3.0
# The coordinate that every text has.
_BIAS = 0
# What is known of all coordinates after a pass over a part.
_STATE = "part bigint, z binary, n binary"


def text_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, and each one's text, in the order of texts."""
    words = block.lower().words(ALPHANUMERIC)
    hashes, owners = words.hashes(), words.owners()
    found, texts = [hashes], [owners]
    for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        together = owners[gap:] == owners[:-gap]
        found.append(mix(hashes[:-gap] * np.uint64(factor) + hashes[gap:])[together])
        texts.append(owners[gap:][together])
    feature = np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)
    return feature.astype(np.int64), np.concatenate(texts)


@dataclass
class ToxicityModel:
    """The weights that are not zero; ``places`` is sorted.  Without training texts there is no bias."""

    places: np.ndarray
    weights: np.ndarray

    def scores(self, block: TextBlock, dense: np.ndarray) -> np.ndarray:
        feature, text = text_features(block)
        used = dense[feature] != 0
        pairs = np.unique((text[used] << FEATURE_BITS) | feature[used])
        sums = np.bincount(pairs >> FEATURE_BITS, dense[pairs & ((1 << FEATURE_BITS) - 1)], minlength=len(block))
        return 1 / (1 + np.exp(-(sums + dense[_BIAS])))

    def dense(self) -> np.ndarray:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[self.places] = self.weights
        return weights


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA), 0.0)


def _learn(texts: list[np.ndarray], toxic: list[int], z: np.ndarray, n: np.ndarray) -> None:
    """One pass over texts, in order; changes ``z`` and ``n``, the state of each coordinate."""
    for features, label in zip(texts, toxic, strict=True):
        zs, ns = z[features], n[features]
        root = np.sqrt(ns)
        weights = _weights(zs, ns)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        z[features] = zs + slope - (np.sqrt(ns + slope * slope) - root) / ALPHA * weights
        n[features] = ns + slope * slope


def learn_toxicity(labelled: DataFrame, passes: int = PASSES) -> ToxicityModel | None:
    """Weights from texts (``text``) and whether they are toxic (``toxic``, 0 or 1).

    The caller bounds the number of rows.  A missing text counts as an empty one.  None if
    there are no rows.
    """
    context = labelled.sparkSession.sparkContext
    part = F.pmod(F.xxhash64("text"), F.lit(PARTS))
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic"), part.alias("part"))
    # Dealt and written once, as every pass reads them; each part is a partition of its own.
    rows = rows.repartitionById(PARTS, F.col("part").cast("int")).checkpoint()
    state = None
    for _ in range(passes):
        shared = context.broadcast(state)
        # The mean is made by a task: the driver gets one state, whatever the number of parts.
        mean = rows.mapInArrow(_part_learner(shared), _STATE).repartition(1).mapInArrow(_mean_state, _STATE).toArrow()
        shared.destroy()
        if not mean.num_rows:
            return None
        state = tuple(np.frombuffer(mean[c][0].as_buffer(), dtype=np.float32) for c in ("z", "n"))
    weights = _weights(*state)
    places = np.flatnonzero(weights)
    model = ToxicityModel(places, weights[places])
    del mean, state, weights
    give_back_memory()
    return model


def _state_row(part: int, z: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    states = [pa.array([x.astype(np.float32).tobytes()], pa.binary()) for x in (z, n)]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), *states], ["part", "z", "n"])


def _mean_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One state, the mean of the parts' states; none without parts."""
    states = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["part"])
    if states:
        yield _state_row(0, *(np.mean([np.frombuffer(row[c], dtype=np.float32) for row in states], axis=0) for c in ("z", "n")))


def _part_learner(state: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Learns from each part of the texts by itself, going on from ``state``; returns the new states."""

    def learn(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = []
        for block in text_blocks(table["text"].combine_chunks()):
            feature, text = text_features(block)
            pairs = np.unique((text << FEATURE_BITS) | feature)
            cuts = np.searchsorted(pairs >> FEATURE_BITS, np.arange(1, len(block)))
            texts += [np.union1d([_BIAS], own) for own in np.split(pairs & ((1 << FEATURE_BITS) - 1), cuts)]
        toxic = table["toxic"].to_pylist()
        z, n = (np.zeros(1 << FEATURE_BITS) if x is None else x.astype(float) for x in state.value or (None, None))
        # An order that depends on the rows only, not on how they arrived.
        order = np.lexsort([toxic, mix(np.array([own.sum() for own in texts], dtype=np.uint64))])
        _learn([texts[i] for i in order], [toxic[i] for i in order], z, n)
        return z, n

    def learn_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            for part in sorted(set(table["part"].to_pylist())):
                yield _state_row(part, *learn(table.filter(pc.equal(table["part"], part))))
        give_back_memory()

    return learn_parts


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel | None) -> Column:
    """How likely a text is toxic, from 0 to 1; 0 if there is no model.

    A missing or empty text has the score of a text without any known feature.
    """
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = shared.value.dense()
        for batch in batches:
            parts = [shared.value.scores(block, dense) for block in text_blocks(batch)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text.cast("binary"))


def learn_from_labels(documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel | None:
    """A model from the documents that ``labels`` marks as toxic or not, except the held-out fifth.

    About ``most`` labels are used, chosen by a hash of the document's id.
    """
    known = labels.filter(F.col("toxic").isNotNull() & ~in_fold(F.col("doc_id"), 5, 0)).select("doc_id", "toxic")
    drawn = bounded_sample(known, F.col("doc_id"), most)
    # The drawn labels are bounded, so they can go to every executor and the texts stay in place.
    return learn_toxicity(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores each document for toxicity with weights that never saw the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    model = learn_from_labels(documents, read_table(spark, folder, "labels"))
    scored = documents.select(
        "doc_id",
        in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
        toxicity_score(spark, F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
