"""Vectorised views of Arrow text columns: bytes, words and word shingles.

A column of texts is handled as one byte array with document offsets, so that
hashing words and shingles is a handful of numpy passes instead of a Python
loop per word. Words are maximal runs of bytes other than ASCII white space and
control bytes; ASCII letters compare without case. Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64) | _U(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IS_WORD = np.arange(256) > 32
#: Bytes of letters and digits; all bytes of non-ASCII characters count as letters.
LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.large_binary()
    column = column.cast(pa.large_string()).cast(large) if pa.types.is_string(column.type) else column.cast(large)
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]] if data is not None and len(ends) else np.zeros(0, np.uint8)
    return raw, ends - ends[0] if len(ends) else np.zeros(1, np.int64)


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``most`` bytes together; one longer document is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), _U(base % 2**64))
    out[0] = _U(1)
    return np.multiply.accumulate(out)[:n]


class Words:
    """The words of some documents: ``start``, ``end`` (bytes), ``doc`` and ``hash`` per word.

    ``kinds`` says of each byte whether it belongs to words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = _IS_WORD):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = kinds[data]
        edge = np.empty(len(data) + 1, bool)
        edge[:1] = inside[:1]
        np.not_equal(inside[1:], inside[:-1], out=edge[1:])
        cut = offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(data))]
        both = cut[inside[cut] & inside[cut - 1]]  # two documents meet inside a run of word bytes
        marks = np.flatnonzero(edge)
        if len(both):
            marks = np.sort(np.concatenate([marks, np.repeat(np.unique(both), 2)]))
        self.start, self.end = marks[0::2], marks[1::2]
        self.doc = np.searchsorted(offsets, self.start, side="right") - 1
        self.hash = np.empty(len(self.start), np.uint64)
        for a, b in slices(np.append(self.start, len(data)), 1 << 20) if len(self.start) else ():
            first, last = self.start[a], self.end[b - 1]
            scale, back = _scales(max(20, int(last - first).bit_length()))
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum(_VALUES[data[first:last]] * scale[:last - first], out=sums[1:])
            start = self.start[a:b] - first
            self.hash[a:b] = mix((sums[self.end[a:b] - first] - sums[start]) * back[start])


@lru_cache(maxsize=2)
def _scales(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse for runs of fewer than 2**bits bytes."""
    return powers(_MULTIPLIER, 1 << bits), powers(pow(_MULTIPLIER, -1, 2**64), 1 << bits)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first shingle of each document): runs of ``width`` words; a shorter text is one shingle, an empty one has none."""
    words = Words(data, offsets)
    docs = len(offsets) - 1
    first = np.searchsorted(words.doc, np.arange(docs + 1))
    count = np.diff(first)
    n = len(words.hash)
    rolled = np.zeros(n, np.uint64)
    position = np.arange(n) - first[words.doc] if n else np.zeros(0, np.int64)
    left = count[words.doc] - position if n else np.zeros(0, np.int64)
    for k in range(width):
        end = max(n - k, 0)
        here = left[:end] > k
        rolled[:end][here] += mix(words.hash[k:] + _U(k))[here]
    keep = (left >= width) | (position == 0)
    starts = np.concatenate([[0], np.cumsum(np.where(count == 0, 0, np.maximum(count - width + 1, 1)))])
    return mix(rolled[keep]), starts


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, .. of every run, one run after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
