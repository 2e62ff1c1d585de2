"""Byte-level byte-pair encoding of texts into token ids, and back.

A text is split by a pattern, and each piece is encoded by itself.  Most pieces are tokens of
the vocabulary: a minimal perfect hash finds those with one probe.  Any other piece starts as
single bytes in a linked list; a heap gives the adjacent pair of the lowest rank, which is
joined, until no pair is a token.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.text_arrays import give_back_memory, lists
from hotcube.sources.tables import read_table

# How the vocabulary's authors split texts: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Letters and numbers that Unicode has had since version 17 only, as ranges of code points.  Public encoders
# go by version 16, where they are neither.
NEWER_LETTERS = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
3D000-3FC3F
"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Encoded pieces that a task remembers before it starts afresh.
REMEMBERED_PIECES = 150_000
# Texts that a task encodes before it hands over their ids.
TEXTS_AT_ONCE = 500
_MASK = (1 << 64) - 1


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank per line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} are not 0, 1, 2, ...")
    return [ranks[k] for k in range(len(ranks))]


class PerfectHash:
    """A minimal perfect hash of a vocabulary: each token has a slot of its own, none is empty.

    Tokens are dealt to small buckets.  Beginning with the largest bucket, each gets the first
    displacement that sends all of its tokens to free slots.  A bucket of one token names its
    slot directly, as a negative number.
    """

    def __init__(self, tokens: list[bytes]):
        self.size = len(tokens)
        self.buckets = self.size // 3 + 1
        members: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for rank, token in enumerate(tokens):
            h = xxhash.xxh3_64_intdigest(token)
            members[h % self.buckets].append((h, rank))
        self.shift = [0] * self.buckets
        self.ranks = [-1] * self.size
        free = iter(range(self.size))
        for k in sorted(range(self.buckets), key=lambda k: -len(members[k])):
            shift = 0
            if len(members[k]) == 1:
                shift = -1 - next(s for s in free if self.ranks[s] < 0)
            while members[k]:
                slots = [self._slot(h, shift) for h, _ in members[k]]
                if len(set(slots)) == len(slots) and all(self.ranks[s] < 0 for s in slots):
                    break
                shift += 1
            self.shift[k] = shift
            for h, rank in members[k]:
                self.ranks[self._slot(h, shift)] = rank
        self.keys = [tokens[rank] for rank in self.ranks]

    def _slot(self, h: int, shift: int) -> int:
        if shift < 0:
            return -1 - shift
        return ((((h >> 20) ^ (shift * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9 & _MASK) >> 24) % self.size

    def rank(self, token: bytes) -> int | None:
        """The token's rank, or None if it is not in the vocabulary."""
        h = xxhash.xxh3_64_intdigest(token)
        slot = self._slot(h, self.shift[h % self.buckets])
        return self.ranks[slot] if self.keys[slot] == token else None


class PieceEncoder(dict):
    """Maps a piece of text to its token ids; pieces met before are looked up directly.

    It is sent to the executors empty; each worker keeps one copy through all of its tasks.
    """

    def __init__(self, vocabulary: PerfectHash):
        super().__init__()
        self.whole = vocabulary.rank
        self.ranks = dict(zip(vocabulary.keys, vocabulary.ranks, strict=True))

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        data = piece.encode()
        whole = self.whole(data)
        self[piece] = ids = self.merge(data) if whole is None else (whole,)
        return ids

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Joins the adjacent pair of the lowest rank, leftmost first, until none is a token."""
        rank, n = self.ranks.get, len(data)
        end = list(range(1, n + 1))  # of the part that begins at a byte; 0 once it was joined to its left one
        before = list(range(-1, n))
        ids = [self.ranks[data[i : i + 1]] for i in range(n)]
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i : i + 2])) is not None]
        heapify(pairs)
        while pairs:
            joined, left, stop = heappop(pairs)
            right = end[left]
            if not right or right >= n or end[right] != stop:
                continue  # one of the two parts has changed since
            end[left], end[right], ids[left] = stop, 0, joined
            if stop < n:
                before[stop] = left
                if (r := rank(data[left : end[stop]])) is not None:
                    heappush(pairs, (r, left, end[stop]))
            if left and (r := rank(data[before[left] : stop])) is not None:
                heappush(pairs, (r, before[left], stop))
        return tuple([i for i, e in zip(ids, end, strict=True) if e])


class Splitter:
    """Splits texts by a pattern.

    The standard library matches faster than the one that knows Unicode's classes, so texts
    of characters below U+0100 take the same pattern with those classes written out.  Newer letters
    are split as a code point without a meaning is.
    """

    UNASSIGNED = 0x378

    def __init__(self, pattern: str):
        self.general = regex.compile(pattern)
        self.newer = np.zeros(0x110000, dtype=bool)
        for part in NEWER_LETTERS.split():
            ends = [int(end, 16) for end in part.split("-")]
            self.newer[ends[0] : ends[-1] + 1] = True
        below = "".join(map(chr, range(256)))
        for name in ("L", "N", "White_Space"):
            listed = "".join(f"\\x{ord(c):02x}" for c in regex.findall(rf"\p{{{name}}}", below))
            pattern = re.sub(rf"\[([^]]*)\\p{{{name}}}", lambda m, x=listed: f"[{m[1]}{x}", pattern)
            pattern = pattern.replace(rf"\p{{{name}}}", f"[{listed}]").replace(rf"\P{{{name}}}", f"[^{listed}]")
        self.latin = re.compile(pattern).findall

    def __call__(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
            newer = self.newer[codes]
            if newer.any():
                older = np.where(newer, self.UNASSIGNED, codes).astype("<u4").tobytes().decode("utf-32-le")
                return [text[slice(*piece.span())] for piece in self.general.finditer(older)]
            return self.general.findall(text)
        return self.latin(text)


def _encoder(tokens: list[bytes]) -> PieceEncoder:
    """The vocabulary must hold all 256 single bytes, so that every text can be encoded."""
    if len({t for t in tokens if len(t) == 1}) < 256:
        raise ValueError("the vocabulary lacks single bytes")
    return PieceEncoder(PerfectHash(tokens))


def _portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fewer texts at a time, as their pieces, ids and bytes take several times their room."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)
            give_back_memory()


def _ids_of(texts: pa.Array, pieces: PieceEncoder, split: Splitter) -> pa.ListArray:
    ids, ends = array("i"), [0]
    for value in texts:
        ids.extend(chain.from_iterable(map(pieces.__getitem__, split(value.as_py() or ""))))
        ends.append(len(ids))
    return lists(pa.array(np.frombuffer(ids, dtype=np.int32)), np.diff(ends))


def _bytes_of(ids: pa.ListArray, token: Callable[[int], bytes]) -> pa.Array:
    values = ids.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    return pa.array([b"".join(map(token, values[a:b].tolist())) for a, b in zip([0, *ends], ends, strict=False)], pa.binary())


def encode(spark: SparkSession, text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text, as an array; empty for a missing or empty text.  Equal texts have equal ids.

    The vocabulary must hold all 256 single bytes, so that every text can be encoded.
    """
    encoder = spark.sparkContext.broadcast(_encoder(tokens))

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split = Splitter(pattern)
        for texts in _portions(batches):
            yield _ids_of(texts, encoder.value, split)

    return ids_of(text)


def decode(spark: SparkSession, ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that an array of token ids stands for; empty for a missing or empty array.

    An id outside the vocabulary, or a missing one, fails the job: its text is unknown.
    """
    vocabulary = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = dict(enumerate(vocabulary.value)).__getitem__
        for batch in batches:
            yield _bytes_of(batch, token)

    return bytes_of(ids)


def encode_and_decode(spark: SparkSession, text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """``ids`` as :func:`encode` gives them, and ``decoded``, the bytes that :func:`decode` makes of these ids.

    Spark runs the two functions in a Python worker each, at the same time; this one needs a single worker.
    """
    encoder = spark.sparkContext.broadcast(_encoder(tokens))

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, split = encoder.value, Splitter(pattern)
        token = {rank: token for token, rank in pieces.ranks.items()}.__getitem__
        for texts in _portions(batches):
            ids = _ids_of(texts, pieces, split)
            yield pa.StructArray.from_arrays([ids, _bytes_of(ids, token)], ["ids", "decoded"])
            del ids

    return both(text)


def vocabulary_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_documents(spark: SparkSession, documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``doc_id``, the token ids of each text, and the text's bytes decoded from them."""
    return documents.select("doc_id", encode_and_decode(spark, F.col("text"), tokens).alias("e")).select("doc_id", "e.*")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document its number of tokens and digests of the ids and of the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and returns digests of both."""
    tokens = read_vocabulary(vocabulary_path())
    return token_digests(encode_documents(spark, read_table(spark, folder, "documents"), tokens))
