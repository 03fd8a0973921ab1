"""Texts of an Arrow batch as NumPy arrays: words, hashes and sliding windows without per-word Python.

A batch's texts lie end to end in one byte array. A *symbol* is either a byte
or a word; ``offsets[d]:offsets[d + 1]`` are the symbols of text ``d``. Hashes
are polynomial in 64-bit arithmetic over scrambled symbols, so the hash of any
window follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# The six white-space bytes that separate words.
SPACE_BYTES = b" \t\n\x0b\x0c\r"
# Text bytes handled at once; a longer single text is one piece of its own.
PIECE_BYTES = 2 << 20

_IS_SPACE = np.isin(np.arange(256), list(SPACE_BYTES))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``PIECE_BYTES`` of text, and whole texts only."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        first = 0
        while first < batch.num_rows:
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + PIECE_BYTES, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset of each text; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    body = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.empty(0, np.uint8)
    return body, offsets - offsets[0]


def word_bounds(body: np.ndarray, offsets: np.ndarray, separates: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offset of each text in words.

    ``separates`` tells for each of the 256 bytes whether it stands between words.
    """
    space = np.empty(len(body) + 2, bool)
    space[0] = space[-1] = True
    np.take(separates, body, out=space[1:-1])
    before, after = space[:-2].copy(), space[2:].copy()
    inner = offsets[(offsets > 0) & (offsets < len(body))]
    before[inner] = True
    after[inner - 1] = True
    word = ~space[1:-1]
    starts, ends = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    grow = np.full(size, base, np.uint64)
    shrink = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    grow[0] = shrink[0] = 1
    return np.multiply.accumulate(grow), np.multiply.accumulate(shrink)


class RangeHash:
    """Hashes of any symbol range ``[start, end)`` of one array."""

    def __init__(self, symbols: np.ndarray, base: int = 0x5851F42D4C957F2D):
        size = max(1 << 16, 1 << len(symbols).bit_length())
        grow, self._shrink = _powers(size, base)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * grow[: len(symbols)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shrink[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hash of every ``width`` consecutive symbols, by start."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._shrink[:count] + np.uint64(width))


def byte_symbols(body: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[body]


def word_symbols(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    return RangeHash(byte_symbols(body)).ranges(starts, ends)


def lower_ascii(body: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case and everything else unchanged."""
    return np.where((body >= 65) & (body <= 90), body + 32, body).astype(np.uint8)


def owner(offsets: np.ndarray, size: int) -> np.ndarray:
    """Text index of each of ``size`` symbols."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) if size else np.empty(0, np.int64)


def whole_windows(offsets: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows of ``width`` symbols that lie inside one text."""
    size = int(offsets[-1])
    inside = np.ones(max(0, size - width + 1), bool)
    for back in range(1, width):
        at = offsets[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return np.flatnonzero(inside)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in any of the ranges ``[start, end)``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's BIGINT."""
    return x.view(np.int64)
