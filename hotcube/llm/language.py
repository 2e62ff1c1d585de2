"""The language of texts, by character n-gram models with Kneser-Ney smoothing.

One model per language is learnt from labelled texts: how likely each letter is after the
letters before it, interpolated over all orders up to ``ORDER``.  The n-grams of all languages
share sorted arrays of 64-bit hashes, with a column of log-probabilities per language, so a
text is scored in all languages by one binary search per letter.  The language of the lowest
cross-entropy per letter wins.  Texts that fit their best language no better than texts of other
languages do are rejected.  Of two languages that fit a text equally well the first by name wins, and
rows that repeat a text count each.

Case, digits, signs and the kind of white space do not matter.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.folds import in_fold, share_of
from hotcube.llm.text_arrays import BLOCK_BYTES, give_back_memory, lists, mix
from hotcube.sources.tables import read_table

ORDER = 5
# Labelled texts per language that the models are learnt from, at most (about).
TRAINING_TEXTS = 1_500
# As a share of those: further texts that set the limits of rejection.
CALIBRATION_SHARE = 0.25
# Languages with fewer texts put none of them aside.
LEAST_TEXTS = 20
# Texts with fewer letters are never rejected: their cross-entropy says too little.
LEAST_LETTERS = 100
# A language's rejection limit lies halfway between the farthest 1% of its labelled texts and the
# middle one of other languages' texts.  It is never nearer than ``MARGIN`` times as far from the mean
# as the former, and never farther than that or, if more, ``OPEN_MARGIN`` nats: letters in random
# order lie beyond.
MARGIN = 2.0
OPEN_MARGIN = 1.5
# Letters that count as evidence in the score; more would put nearly every score at 1.
EVIDENCE = 30.0

UNKNOWN = "und"
_SPACE = 32
# Powers of an odd number, by which the code points of an n-gram are weighted in its hash.
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(ORDER)], dtype=np.uint64)
PREDICTION = "struct<lang:string,score:double,cross_entropy:double,letters:bigint,rejected:boolean>"


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts' lower-case letters, with one space for all that stands between.

    Each text begins with ``ORDER - 1`` spaces.  Also returns the texts' offsets.
    """
    lead = " " * (ORDER - 1)
    lowered = [lead + (text or "").lower() for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(text) for text in lowered], dtype=np.int64)])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[(offsets[:-1, None] + np.arange(ORDER - 1)).ravel()] = True
    # White space right after the lead adds nothing, as the letter before it is in another text.
    after = offsets[:-1] + ORDER - 1
    after = after[after < offsets[1:]]
    keep[after] = letter[after]
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, codes, _SPACE)[keep].astype(np.uint64), kept[offsets]


def _suffix_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For ``k`` from 0 to ``ORDER``, hashes of the ``k`` code points that end at each position."""
    total = np.zeros(len(codes), dtype=np.uint64)
    hashes = [total.copy()]
    for k in range(ORDER):
        total[k:] += codes[: len(codes) - k] * _FACTORS[k]
        hashes.append(mix(total + np.uint64(k + 1)))
    return hashes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which were found."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Models of all languages.

    ``grams[k]`` has the sorted hashes of n-grams of order ``k + 1`` and their log-probabilities
    by language; ``contexts[k]`` likewise the weights of the shorter order after a context.
    """

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    unseen: np.ndarray | None = None
    limits: np.ndarray | None = None

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text and language the mean surprise (nats) per letter or gap; symbols scored; letters."""
        codes, offsets = letter_sequences(texts)
        hashes = _suffix_hashes(codes)
        scored = np.ones(len(codes), dtype=bool)
        scored[(offsets[:-1, None] + np.arange(ORDER - 1)).ravel()] = False
        places = np.flatnonzero(scored)
        logs = np.zeros((len(codes), len(self.languages)), dtype=np.float32)
        for k in range(ORDER, 0, -1):
            keys, values = self.grams[k - 1]
            at, found = _find(keys, hashes[k][places])
            logs[places[found]] += values[at[found]]
            places = places[~found]
            if k == 1:
                logs[places] += self.unseen
                break
            keys, values = self.contexts[k - 1]
            at, found = _find(keys, hashes[k - 1][places - 1])
            logs[places[found]] += values[at[found]]
        n = np.diff(offsets) - (ORDER - 1)
        sums = np.add.reduceat(logs, offsets[:-1], axis=0, dtype=np.float64)
        letters = np.add.reduceat((codes != _SPACE).astype(np.int64), offsets[:-1])
        return -sums / np.maximum(n, 1)[:, None], n, letters


def count_ngrams(labelled: DataFrame) -> pa.Table:
    """How often each n-gram of order ``ORDER`` occurs, by language; from columns ``lang``, ``text``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                for part in _portions(texts):
                    codes, offsets = letter_sequences(part)
                    scored = np.ones(len(codes), dtype=bool)
                    scored[(offsets[:-1, None] + np.arange(ORDER - 1)).ravel()] = False
                    ends = np.flatnonzero(scored)
                    _, first, counts = np.unique(
                        _suffix_hashes(codes)[ORDER][ends], return_index=True, return_counts=True
                    )
                    grams = codes.astype("<u4")[ends[first][:, None] + np.arange(1 - ORDER, 1)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([lang] * len(first), pa.string()),
                            pa.array([gram.tobytes() for gram in grams], pa.binary()),
                            pa.array(counts, pa.int64()),
                        ],
                        ["lang", "gram", "n"],
                    )

    counted = labelled.select("lang", "text").mapInArrow(partial, "lang string, gram binary, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, together as long as they stay below a block's size."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES // 2:
            yield part
            part, size = [], 0
    if part:
        yield part


def fit_models(counted: pa.Table) -> LanguageModels:
    """Interpolated Kneser-Ney models from the counts of n-grams of the highest order."""
    languages = sorted(set(counted["lang"].to_pylist()))
    models = LanguageModels(languages)
    if not languages:
        return models
    column = {lang: k for k, lang in enumerate(languages)}
    grams = np.frombuffer(b"".join(counted["gram"].to_pylist()), dtype="<u4").reshape(-1, ORDER).astype(np.uint64)
    which = np.array([column[lang] for lang in counted["lang"].to_pylist()])
    counts = counted["n"].to_numpy().astype(np.float64)
    levels = []
    for k in range(ORDER, 0, -1):
        keys, first, place = np.unique(_row_hashes(grams[:, -k:]), return_index=True, return_inverse=True)
        table = np.zeros((len(keys), len(languages)))
        np.add.at(table, (place, which), counts)
        levels.append((k, keys, grams[first][:, -k:], table))
        # In lower orders an n-gram counts once for each symbol that stands before it.
        rows, which = np.nonzero(table)
        grams, counts = grams[first][rows], np.ones(len(rows))
    lower_keys, lower_values = np.zeros(0, np.uint64), None
    for k, keys, symbols, table in reversed(levels):
        once, twice = (table == 1).sum(0), (table == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        context_keys, context = np.unique(_row_hashes(symbols[:, : k - 1]), return_inverse=True)
        total = np.zeros((len(context_keys), len(languages)))
        kinds = np.zeros_like(total)
        np.add.at(total, context, table)
        np.add.at(kinds, context, table > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if k == 1:
            below = np.full((1, len(languages)), 1.0 / (len(keys) + 1))
            models.unseen = np.log(weight * below)[0].astype(np.float32)
        else:
            below = np.exp(lower_values[np.searchsorted(lower_keys, _row_hashes(symbols[:, 1:]))].astype(np.float64))
        own = np.maximum(table - discount, 0) / np.maximum(total[context], 1)
        lower_keys, lower_values = keys, np.log(own + weight[context] * below).astype(np.float32)
        models.grams.append((keys, lower_values))
        models.contexts.append((context_keys, np.log(weight).astype(np.float32)))
    return models


def _row_hashes(symbols: np.ndarray) -> np.ndarray:
    """The hashes that ``_suffix_hashes`` gives for the same symbols."""
    total, k = np.zeros(len(symbols), dtype=np.uint64), symbols.shape[1]
    for j in range(k):
        total += symbols[:, k - 1 - j] * _FACTORS[j]
    return mix(total + np.uint64(k)) if k else total


def learn_languages(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModels:
    """Models and rejection limits from labelled texts (columns ``lang`` and ``text``).

    Of each language about ``texts_per_language`` texts are learnt from, and a quarter as many
    more set its limit; they are chosen by a hash of the text.  Rows without a language or a
    text do not count.  Without any labelled text no language is known.
    """
    labelled = labelled.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModels([])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, texts_per_language / n)])[F.col("lang")]
    # Of a language with few texts all are learnt from; it rejects nothing.
    few = F.col("lang").isin([lang for lang, n in sizes.items() if n < LEAST_TEXTS])
    place = F.when(few, F.lit(0.0)).otherwise(share_of(F.col("text")) * (1 + CALIBRATION_SHARE))
    drawn = labelled.withColumn("share", F.least(share, F.lit(1.0))).withColumn("place", place)
    models = fit_models(count_ngrams(drawn.filter("place < share")))
    if not models.languages:
        return models
    rest = drawn.filter(f"place >= share AND place < share * {1 + CALIBRATION_SHARE}")
    return replace(models, limits=_rejection_limits(rest, models))


def _rejection_limits(labelled: DataFrame, models: LanguageModels) -> np.ndarray:
    """The highest cross-entropy that a text of each language may have; infinite without labelled texts."""
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<letters:bigint,entropies:array<double>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        width = len(shared.value.languages)
        for batch in batches:
            parts = [shared.value.cross_entropies(part) for part in _portions(batch.to_pylist())]
            entropies = np.concatenate([part[0].ravel() for part in parts] or [np.zeros(0)])
            letters = np.concatenate([part[2] for part in parts] or [np.zeros(0, np.int64)])
            columns = [pa.array(letters, pa.int64()), lists(pa.array(entropies), np.full(len(batch), width))]
            yield pa.StructArray.from_arrays(columns, ["letters", "entropies"])
            give_back_memory()

    languages = F.array(*map(F.lit, models.languages))
    best = F.element_at(languages, F.array_position("e.entropies", F.array_min("e.entropies")).cast("int"))
    sure = labelled.select("lang", judge(F.col("text")).alias("e")).filter(F.col("e.letters") >= LEAST_LETTERS)
    each = sure.filter(best == F.col("lang")).select("lang", F.posexplode("e.entropies").alias("model", "entropy"))
    rows = each.groupBy("lang", "model").agg(
        F.avg("entropy").alias("mean"), F.percentile_approx("entropy", F.array(F.lit(0.5), F.lit(0.99))).alias("ends")
    ).collect()
    limits = np.full(len(models.languages), np.inf)
    for own in rows:
        if own["lang"] != models.languages[own["model"]]:
            continue
        far = own["ends"][1]
        near = min((row["ends"][0] for row in rows if row["model"] == own["model"] and row is not own), default=np.inf)
        least = MARGIN * (far - own["mean"])
        between = (far + near) / 2 - own["mean"]
        limits[own["model"]] = own["mean"] + max(least, min(between, OPEN_MARGIN))
    return limits


def predict_language(spark: SparkSession, text: Column, models: LanguageModels) -> Column:
    """The best language of a text, and how sure that is.

    ``lang`` is ``und`` with score 0 for a missing text, one without letters, or if no language
    is known.  ``rejected`` holds for texts without letters and for texts that fit no language.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        limits = np.full(len(known.languages), np.inf) if known.limits is None else known.limits
        for batch in batches:
            parts = [_judge(known, names, limits, part) for part in _portions(batch.to_pylist())]
            columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [[]] * 5
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.bool_())
            yield pa.StructArray.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                ["lang", "score", "cross_entropy", "letters", "rejected"],
            )
            give_back_memory()

    return predict(text)


def _judge(known: LanguageModels, names: np.ndarray, limits: np.ndarray, texts: list[str | None]) -> tuple:
    if not known.languages:
        letters = np.array([sum(map(str.isalpha, text or "")) for text in texts])
        zeros = np.zeros(len(texts))
        return np.full(len(texts), UNKNOWN, dtype=object), zeros, zeros, letters, letters == 0
    entropies, n, letters = known.cross_entropies(texts)
    best = entropies.argmin(1)
    least = entropies[np.arange(len(texts)), best]
    score = 1 / np.exp((least[:, None] - entropies) * np.minimum(n, EVIDENCE)[:, None]).sum(1)
    blank = letters == 0
    rejected = blank | ((least > limits[best]) & (letters >= LEAST_LETTERS))
    return names[np.where(blank, -1, best)], np.where(blank, 0.0, score), np.where(blank, 0.0, least), letters, rejected


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts each document's language with models that never saw the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    models = learn_languages(documents.filter(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), predict_language(spark, F.col("text"), models).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.cross_entropy", "p.rejected")
