"""Words and shingles of whole Arrow text columns as numpy arrays, a chunk of texts at a time.

Texts are hashed straight from their UTF-8 bytes, so no Python object is made per word.  Memory
stays bounded by the chunk size; only a single longer text makes a longer chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_ORDER_SALT = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

# ASCII upper case to lower case; every other byte stays.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table of the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


WHITESPACE = byte_set((0x20, 0x20), (0x09, 0x0D))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Yield ``(first, last, data, bounds)`` for consecutive texts ``first:last``.

    ``data`` holds their bytes with one blank after each text; text ``i`` of the chunk is
    ``data[bounds[i]:bounds[i + 1] - 1]``.  A null text has no bytes.
    """
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    body = texts.buffers()[2]
    raw = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    sizes = np.diff(offsets)
    if texts.null_count:
        sizes = np.where(np.asarray(texts.is_null()), 0, sizes)
    first = 0
    while first < n:
        total, last = 0, first
        while last < n and (last == first or total + sizes[last] < chunk_bytes):
            total += int(sizes[last])
            last += 1
        bounds = np.zeros(last - first + 1, dtype=np.int64)
        np.cumsum(sizes[first:last] + 1, out=bounds[1:])
        data = np.full(int(bounds[-1]), 0x20, dtype=np.uint8)
        for i in range(first, last):
            at = bounds[i - first]
            data[at : at + sizes[i]] = raw[offsets[i] : offsets[i] + sizes[i]]
        yield first, last, data, bounds
        first = last


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every maximal run of bytes outside ``separators``."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


class WordHasher:
    """64-bit hashes of words, by a polynomial over scrambled byte values."""

    def __init__(self) -> None:
        self._powers = np.ones(1, dtype=np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(starts) == 0:
            return np.zeros(0, dtype=np.uint64)
        longest = int((ends - starts).max())
        if len(self._powers) < longest:
            factors = np.full(longest, _BASE, dtype=np.uint64)
            factors[0] = 1
            self._powers = np.cumprod(factors)
        out = np.empty(len(starts), dtype=np.uint64)
        step = 25_000  # words hashed together, which bounds the arrays below
        for a in range(0, len(starts), step):
            s, e = starts[a : a + step], ends[a : a + step]
            sizes = e - s
            first = np.cumsum(sizes) - sizes
            place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
            terms = _BYTE_VALUE[data[np.repeat(s, sizes) + place]] * self._powers[place]
            out[a : a + step] = np.add.reduceat(terms, first) + sizes.astype(np.uint64)
        return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words, or of all words if there are fewer."""
    n = len(words)
    if n == 0:
        return words
    size = min(size, n)
    total = np.full(n - size + 1, size, dtype=np.uint64)
    for j in range(size):
        total += words[j : n - size + 1 + j] * _ORDER_SALT[j % 64] * np.uint64(2 * (j // 64) + 1)
    return mix(total)
