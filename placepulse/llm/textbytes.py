"""Vectorised text primitives on the raw UTF-8 bytes of Arrow string columns.

A column is cut into :class:`Slab` objects of bounded size (whole texts; a
longer text is a slab of its own).  Words are found and hashed with numpy on
the whole slab at once, so a task never loops over words in Python.  Null texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64

# Byte classes: white space (space, tab to carriage return), and bytes of letters or digits
# (ASCII letters and digits, and every byte of a non-ASCII character).
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


@lru_cache(1)
def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit code for each byte, and the same with A-Z taken as a-z."""
    codes = mix(np.arange(1, 257, dtype=_U64) * _U64(0xA0761D6478BD642F))
    folded = np.arange(256)
    folded[0x41:0x5B] += 0x20
    return codes, codes[folded]


_powers: list[np.ndarray] = [np.ones(1, _U64), np.ones(1, _U64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        n = max(n, SLAB_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, _U64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=_U64)
    return _powers[0], _powers[1]


class Slab:
    """Consecutive texts of one column: ``data`` holds their bytes, text i is data[offsets[i]:offsets[i+1]]."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        self._prefix = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def index(self, fold: bool) -> None:
        """Prepare substring hashes; with ``fold``, A-Z and a-z count as equal."""
        n = len(self.data)
        powers, _ = _power_tables(n + 1)
        self._prefix = np.zeros(n + 1, _U64)
        np.cumsum(_byte_codes()[fold][self.data] * powers[:n], out=self._prefix[1:], dtype=_U64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of data[start:end]; equal strings have equal hashes wherever they stand."""
        _, inverse = _power_tables(len(self._prefix))
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts] + (ends - starts).astype(_U64))

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of maximal runs of bytes of the class ``inside``, and where each text's words begin."""
        if not len(self.data):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(self.offsets), np.int64)
        member = inside[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], member[:-1]))
        starts = np.flatnonzero(member & (~before | edge[:-1]))
        after = np.concatenate((member[1:], [False]))
        ends = np.flatnonzero(member & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def slabs(column: pa.Array | pa.ChunkedArray, most: int = SLAB_BYTES) -> Iterator[Slab]:
    """Cut an Arrow string or binary column into slabs of about ``most`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        to = min(to, len(column))
        yield Slab(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words of one text; of the whole sequence if it is shorter; none without words."""
    k = min(k, len(words))
    if not k:
        return words
    n = len(words) - k + 1
    out = np.full(n, k, _U64)
    for j in range(k):
        out = out * _U64(_BASE) + words[j:j + n]
    return mix(out)
