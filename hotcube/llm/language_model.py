"""Log-probabilities of texts under a word n-gram model with backoff.

The model is an automaton.  Every word and every n-gram of the texts it learns from is an arc, and the
state it leads to is what the next word is predicted from.  A word that was not seen after its
context takes the failure arc to the shorter one, at a price that makes the probabilities after each
context add up to one.  A text is read once, from left to right.

Neither the counts nor the texts have to fit on one machine.  Texts are taken in packs.  Each pack
sends its distinct n-grams, as sorted hashes, to the buckets that sum up their counts, and gets the
sums back in the same order.  From them it builds the part of the automaton that its texts can
reach, and reads them.  The prices of the failure arcs taken are joined at the end, as they depend on
all that follows a context anywhere.

Tokens are words between white space, with A to Z in lower case, and an end after each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hotcube.llm.folds import in_fold
from hotcube.llm.text_arrays import NOT_SPACE, TextBlock, lists, mix, text_blocks
from hotcube.sources.tables import read_table

ORDER = 3
# What is taken off the count of each n-gram in favour of those that were not seen.
DISCOUNT = 0.5
# Texts are packed up to this many bytes; a longer text is a pack of its own.
PACK_BYTES = 4_000_000
# N-grams are counted in this many portions, one after the other, so that only one of them is on disk.
PORTIONS = 4
# Texts are read in strips of this many tokens.
STRIP = 256
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The end of a text, among the hashes of words.
END = np.uint64(0x5D1E0F0E2D5A7E11)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_PARTS = (
    "n_tokens bigint, n_known bigint, logs double, score double, n_single bigint, keys array<bigint>, "
    "times array<bigint>, learnt_tokens bigint, learnt_words bigint, "
    "contexts struct<size: bigint, keys: binary, n: binary, types: binary, mass: binary, of_word: binary>"
)
_CONTEXTS = pa.struct([("size", pa.int64()), *((name, pa.binary()) for name in ("keys", "n", "types", "mass", "of_word"))])
_REQUESTS = pa.schema(
    [("pack", pa.int64()), ("bucket", pa.int64()), ("n", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]
)


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, each text followed by its end, and the number of tokens per text."""
    words = block.lower().words(NOT_SPACE)
    return np.insert(words.hashes(), words.bounds[1:], END), words.counts + 1


def _stored(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _restored(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _squeezed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with their high bytes apart from the low ones."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unsqueezed(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, where one of each is, and the place of each value among them."""
    order = np.argsort(values)
    ordered = values[order]
    first = np.ones(len(values), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(first) - 1
    return ordered[first], order[first], place


class _Pack:
    """Texts, and the hash of the n-gram that ends at each of their tokens.

    ``grams[k]`` has the n-grams of ``k + 1`` words; those in ``valid[k]`` reach back to the end before the text at most.
    """

    def __init__(self, data: bytes):
        self.rows = _restored(data)
        parts = [tokens(block) for block in text_blocks(self.rows["text"])]
        words, self.n = (np.concatenate(x) for x in zip(*parts, strict=True))
        learnt = self.rows["learnt"].fill_null(False).to_numpy(zero_copy_only=False)
        self.learnt = np.repeat(learnt, self.n)
        self.first = np.cumsum(self.n) - self.n
        at = np.arange(len(words)) - np.repeat(self.first, self.n)
        self.grams = [words]
        for _ in range(1, ORDER):
            # The last token is an end, as is the one before each text.
            self.grams.append(mix(np.roll(self.grams[-1], 1) * _FACTOR + words))
        self.valid = [at >= k - 1 for k in range(ORDER)]

    def requests(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams from ``low`` to ``high``, sorted, with a number each.

        It is twice the count in texts to learn from, plus one if the n-gram is in another text too.
        """
        chosen = [v & (g >= np.uint64(low)) & (g <= np.uint64(high)) for g, v in zip(self.grams, self.valid, strict=True)]
        keys, _, place = _distinct(np.concatenate([g[c] for g, c in zip(self.grams, chosen, strict=True)]))
        learnt = np.concatenate([self.learnt[c] for c in chosen])
        other = np.zeros(len(keys), np.int64)
        other[place[~learnt]] = 1
        return keys, 2 * np.bincount(place[learnt], minlength=len(keys)) + other


class _Automaton:
    """The states and arcs of the model that the texts of one pack can reach.

    Each n-gram that was counted is an arc from the state of its first words, and a state itself if
    it is shorter than ``ORDER``.  Where a state has no arc for the next word, its failure arc leads
    to the state of one word less.  The last state is the root; it has an arc for every word.

    By n-gram: ``order`` (its words), ``context`` and ``shorter`` (without its last or first word),
    ``weight`` (its probability after the context; for words their count plus one), ``exists``, and
    ``onward`` (the state that its arc leads to).  ``arcs[k, i]`` is the arc for token ``i`` from a
    state of ``k`` words.
    """

    def __init__(self, pack: _Pack, counts: np.ndarray):
        valid = [np.flatnonzero(v) for v in pack.valid]
        self.keys, one, place = _distinct(np.concatenate([g[v] for g, v in zip(pack.grams, valid, strict=True)]))
        bounds = np.cumsum([0, *map(len, valid)])
        self.arcs = np.full((ORDER, len(pack.learnt)), -1)
        for k, v in enumerate(valid):
            self.arcs[k, v] = place[bounds[k] : bounds[k + 1]]
        k, token = np.searchsorted(bounds, one, side="right") - 1, np.concatenate(valid)[one]
        self.root = root = len(self.keys)
        self.context = np.where(k > 0, self.arcs[k - 1, token - 1], root)
        self.shorter = np.where(k > 0, self.arcs[k - 1, token], root)
        self.order = np.append(k + 1, 0)
        before = np.append(counts, 1)[self.context]
        self.weight = np.where(k > 0, np.maximum(counts - DISCOUNT, DISCOUNT) / np.maximum(before, 1), counts + 1.0)
        self.exists = (counts > 0) | (k == 0)
        self.onward = np.where(counts > 0, np.where(k + 1 < ORDER, np.arange(root), self.shorter), root)

    def walk(self, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Reads the texts of ``n`` tokens from ``first`` on once, from left to right.

        Returns the sum of the logarithms of the weights and the number of arcs from the root, by
        text, and each failure arc taken, as its text and state.

        Strips of texts are read side by side.  The state depends on the last words only, so a strip
        finds it by reading as many tokens before its own.
        """
        strips = -(-n // STRIP)
        text = np.repeat(np.arange(len(n)), strips)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(strips) - strips, strips)) * STRIP
        lead = np.minimum(start, ORDER - 1)
        steps = np.minimum(n[text] - start, STRIP) + lead
        longest = np.argsort(-steps, kind="stable")
        text, lead, steps, begin = (x[longest] for x in (text, lead, steps, first[text] + start - lead))
        reading = len(steps) - np.searchsorted(steps[::-1], np.arange(steps[0]), side="right")
        logs = np.log10(self.weight)
        # A text begins in the state after an end, which the last token is.
        state = np.where(lead > 0, self.root, self.onward[self.arcs[0, -1]])
        total, single = np.zeros(len(text)), np.zeros(len(text), np.int64)
        failed = []
        for step, m in enumerate(reading):
            token, at, own = begin[:m] + step, state[:m], step >= lead[:m]
            arc = self.arcs[self.order[at], token]
            while len(lost := np.flatnonzero(~self.exists[arc])):
                paying = lost[own[lost]]
                failed.append((text[paying], at[paying]))
                at[lost] = self.shorter[at[lost]]
                arc[lost] = self.arcs[self.order[at[lost]], token[lost]]
            total[:m] += own * logs[arc]
            single[:m] += own & (self.order[arc] == 1)
            state[:m] = self.onward[arc]
        owner, states = (np.concatenate(x) for x in zip((text[:0], text[:0]), *failed, strict=True))
        return np.bincount(text, total, len(n)), np.bincount(text, single, len(n)).astype(np.int64), owner, states


def _scored(pack: _Pack, replies: np.ndarray) -> pa.RecordBatch:
    """The texts' other columns and their sums; the pack's own sums are in the first row."""
    total, mine, asked = replies >> 2, (replies & 2) > 0, (replies & 1) > 0
    model = _Automaton(pack, total)
    size, n_texts = model.root, len(pack.n)
    score, single, owner, states = model.walk(pack.first, pack.n)
    wanted, times = np.unique(owner * size + states, return_counts=True)

    # What follows each state, from the n-grams that this pack answers for.
    arcs = np.flatnonzero(mine & (total > 0) & (model.order[:-1] > 1))
    types = np.bincount(model.context[arcs], minlength=size)
    mass = np.bincount(model.context[arcs], model.weight[model.shorter[arcs]], minlength=size)
    kept = asked & (types > 0)
    facts = total, types, mass, (model.order[:-1] == 1).astype(np.int64)
    contexts = {
        "size": int(kept.sum()), "keys": _squeezed(np.diff(model.keys[kept], prepend=np.uint64(0))),
        **{name: _squeezed(x[kept]) for name, x in zip(("n", "types", "mass", "of_word"), facts, strict=True)},
    }
    count = total[model.arcs[0]]
    only_first = [None] * (n_texts - 1)
    n_wanted = np.bincount(wanted // size, minlength=n_texts)
    columns = {
        "n_tokens": pa.array(pack.n.astype(np.int64)),
        "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64), pack.first)),
        "logs": pa.array(np.add.reduceat(np.log10(count + 1.0), pack.first)),
        "score": pa.array(score),
        "n_single": pa.array(single),
        "keys": lists(pa.array(model.keys.view(np.int64)[wanted % size]), n_wanted),
        "times": lists(pa.array(times.astype(np.int64)), n_wanted),
        "learnt_tokens": pa.array([int(pack.learnt.sum()), *only_first], pa.int64()),
        "learnt_words": pa.array([int((mine & (total > 0) & (model.order[:-1] == 1)).sum()), *only_first], pa.int64()),
        "contexts": pa.array([contexts, *only_first], _CONTEXTS),
    }
    rows = pack.rows.drop_columns(["text", "learnt"])
    return pa.RecordBatch.from_arrays([*rows.columns, *columns.values()], [*rows.schema.names, *columns])


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        start = 0
        for block in text_blocks(batch["text"], PACK_BYTES) if batch.num_rows else ():
            data = _stored(batch.slice(start, len(block)))
            yield pa.RecordBatch.from_pydict({"pack": [number], "size": [len(block.data)], "data": [data]})
            start += len(block)
            number += 1


def _summed(requests: pa.Table) -> pa.Table:
    """By key of each request: four times its total count, plus two in one request only, plus one if asked for."""
    sizes = requests["n"].to_pylist()
    keys = np.concatenate([np.cumsum(_unsqueezed(k, n)) for k, n in zip(requests["keys"].to_pylist(), sizes, strict=True)])
    values = np.concatenate([_unsqueezed(v, n) for v, n in zip(requests["counts"].to_pylist(), sizes, strict=True)]).view(np.int64)
    distinct, one, place = _distinct(keys)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, values >> 1)
    asked = np.zeros(len(distinct), np.int64)
    asked[place[(values & 1) > 0]] = 1
    replies = (4 * total + asked)[place]
    replies[one] += 2
    parts = np.split(replies, np.cumsum(sizes)[:-1])
    return pa.table({
        "pack": requests["pack"], "bucket": requests["bucket"], "n": requests["n"],
        "counts": pa.array([_squeezed(part) for part in parts], pa.binary()),
    })


@contextmanager
def _exchanges_removed(spark: SparkSession) -> Iterator[None]:
    """Has Spark remove the files of each query's exchanges when the query ends."""
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEAN_UP) if before is None else spark.conf.set(_CLEAN_UP, before)


def _remove(written: DataFrame) -> None:
    """Removes the files of a table that ``checkpoint`` wrote and that is no longer read."""
    spark = written.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(written._jdf.queryExecution().logical().rdd().getCheckpointFile().get())
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def text_scores(documents: DataFrame, learnt: Column) -> DataFrame:
    """All columns of ``documents`` but the text, with ``lm``, from a model of the texts where ``learnt`` holds.

    ``lm`` has the number of tokens, of known ones and of all tokens learnt from, and two log10
    probabilities: ``base`` is that of single words with every count raised by one, ``score`` the
    model's.  A missing or empty text has its end as the only token.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c not in ("text", "lm")]
    # Under names of their own, as columns may have any name.
    names = [f"own_{k}" for k in range(len(kept))]
    own = [F.col(f"`{c}`").alias(name) for c, name in zip(kept, names, strict=True)]
    texts = documents.select(*own, "text", learnt.alias("learnt"))
    packs = texts.mapInArrow(_packs, "pack bigint, size bigint, data binary").checkpoint()
    size = packs.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = size // PACK_BYTES + int(spark.conf.get("spark.sql.shuffle.partitions"))

    def ask(portion: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        first, end = (buckets * k // PORTIONS for k in (portion, portion + 1))
        edges = [(k << 64) // buckets for k in range(first, end + 1)]

        def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, data in zip(batch["pack"].to_pylist(), batch["data"], strict=True):
                    keys, counts = _Pack(data.as_py()).requests(edges[0], edges[-1] - 1)
                    cuts = [0, *np.searchsorted(keys, np.array(edges[1:-1], np.uint64)).tolist(), len(keys)]
                    parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False), first) if a < b]
                    yield pa.RecordBatch.from_pydict({
                        "pack": [number] * len(parts), "bucket": [k for k, _, _ in parts], "n": [b - a for _, a, b in parts],
                        "keys": [_squeezed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts],
                        "counts": [_squeezed(counts[a:b]) for _, a, b in parts],
                    }, schema=_REQUESTS)

        return requests

    def score(pack: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("bucket")
        counts = [_unsqueezed(c, n) for c, n in zip(replies["counts"].to_pylist(), replies["n"].to_pylist(), strict=True)]
        return pa.Table.from_batches([_scored(_Pack(pack["data"][0].as_py()), np.concatenate(counts).view(np.int64))])

    schema = StructType([StructField(n, documents.schema[c].dataType) for c, n in zip(kept, names, strict=True)])
    schema = StructType([*schema, *StructType.fromDDL(_PARTS)])
    with _exchanges_removed(spark):
        replies = [
            packs.mapInArrow(ask(k), "pack bigint, bucket bigint, n bigint, keys binary, counts binary")
            .groupBy("bucket").applyInArrow(_summed, "pack bigint, bucket bigint, n bigint, counts binary").checkpoint()
            for k in range(PORTIONS)
        ]
        parts = packs.groupBy("pack").cogroup(reduce(DataFrame.union, replies).groupBy("pack")).applyInArrow(score, schema).checkpoint()
    for table in (packs, *replies):
        _remove(table)
    total, distinct = parts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("learnt_tokens", "learnt_words"))).first()
    events = float(total + distinct + 1)  # one more for all unseen words, as every count is raised by one

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in batch["contexts"].to_pylist():
                n, types, mass, of_word = (_unsqueezed(c[name], c["size"]) for name in ("n", "types", "mass", "of_word"))
                yield pa.RecordBatch.from_pydict({
                    "key": np.cumsum(_unsqueezed(c["keys"], c["size"])).view(np.int64), "n": n.view(np.int64),
                    "types": types.view(np.int64), "mass": mass.view(np.float64), "of_word": of_word > 0,
                })

    contexts = parts.select("contexts").filter("contexts IS NOT NULL").mapInArrow(
        unpack, "key bigint, n bigint, types bigint, mass double, of_word boolean"
    )
    # What the context leaves to unseen words, over what the shorter one gives to them.
    below = 1 - F.sum("mass") / F.when(F.first("of_word"), events).otherwise(1.0)
    prices = contexts.groupBy("key").agg(F.log10(DISCOUNT * F.sum("types") / F.first("n") / below).alias("price"))
    # The numbers of rows hold in both uses of the table, as it is written first.
    parts = parts.withColumn("at", F.monotonically_increasing_id())
    wanted = parts.select("at", F.explode(F.arrays_zip("keys", "times")).alias("w")).select("at", "w.*")
    paid = wanted.join(prices, F.col("keys") == F.col("key")).groupBy(F.col("at").alias("paid_at")).agg(
        F.sum(F.col("price") * F.col("times")).alias("paid")
    )
    return parts.join(paid, F.col("at") == F.col("paid_at"), "left").select(
        *(F.col(name).alias(c) for c, name in zip(kept, names, strict=True)),
        F.struct(
            "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
            (F.col("logs") - F.col("n_tokens") * float(np.log10(events))).alias("base"),
            (F.col("score") - F.col("n_single") * float(np.log10(events)) + F.coalesce("paid", F.lit(0.0))).alias("score"),
        ).alias("lm"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model that never saw the held-out seventh."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    return text_scores(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lm.n_tokens", "lm.n_known", "lm.train_tokens",
        F.col("lm.base").alias("base_score"), "lm.score",
    )
