"""Words and hashes of many texts at once, as NumPy arrays over their UTF-8 bytes.

Texts arrive in Arrow batches.  A ``TextBlock`` holds a run of them as one byte array with
the offsets of the texts, so that finding words, lower-casing and hashing take a fixed
number of array operations per block instead of a step per word.  A missing text counts as
an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are taken together up to this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1_000_000

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

# Bytes that belong to words: digits, letters and everything outside ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
# Bytes that belong to words when only ASCII white space separates them.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


_LIBC = ctypes.CDLL(None)


def give_back_memory() -> None:
    """Returns freed memory to the system.

    Python workers live on between tasks, and what their allocators keep counts against the executor.
    """
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        grown = []
        for factor in (_BASE, _BASE_INVERSE):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            grown.append(np.multiply.accumulate(table))
        if size > BLOCK_BYTES + 1:
            return grown[0], grown[1]  # for one very long text: not kept
        _powers, _inverses = grown
    return _powers, _inverses


class TextBlock:
    """The bytes of consecutive texts: ``offsets[i]`` to ``offsets[i + 1]`` is text ``i``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> TextBlock:
        """With the letters A to Z in lower case."""
        return TextBlock(LOWER[self.data], self.offsets)

    def words(self, belongs: np.ndarray) -> Words:
        """Longest runs of bytes for which ``belongs`` (256 booleans) holds; none crosses texts."""
        inside = np.zeros(len(self.data) + 1, dtype=bool)
        inside[:-1] = belongs[self.data]
        edge = np.empty(len(self.data) + 1, dtype=bool)
        edge[0] = True
        np.not_equal(inside[1:], inside[:-1], out=edge[1:])
        cuts = self.offsets[:-1]
        first = edge.copy()
        first[cuts] = True
        first &= inside
        starts = np.flatnonzero(first)
        edge[cuts[cuts > 0]] |= inside[cuts[cuts > 0] - 1]
        edge[1:] &= inside[:-1]
        edge[0] = False
        ends = np.flatnonzero(edge)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


class Words:
    """Word ``w`` is ``data[starts[w]:ends[w]]``; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray):
        self.data, self.starts, self.ends, self.bounds = data, starts, ends, bounds

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for equal words on every machine."""
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, from one running polynomial sum over the bytes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words, and each run's text.

    A text of fewer words has one run of all its words; a text without words has none.
    """
    hashes, counts = words.hashes(), words.counts
    n = len(hashes)
    runs = hashes.copy()
    reach = np.repeat(words.bounds[1:], counts) - np.arange(n)  # words up to the text's end
    for step in range(1, size):
        here = np.flatnonzero(reach > step)
        runs[here] = runs[here] * np.uint64(0xD6E8FEB86659FD93) + hashes[here + step]
    keep = reach >= size
    short = (counts > 0) & (counts < size)
    keep[words.bounds[:-1][short]] = True
    return mix(runs[keep]), words.owners()[keep]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow string or binary array, in order, as blocks of about ``limit`` bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield TextBlock(data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        start = stop
    give_back_memory()


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """An Arrow array of lists that take ``counts[i]`` consecutive ``values`` each."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
