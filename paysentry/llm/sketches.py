"""Similarity sketches of word-shingle sets.

A set's sketch has a fixed number of coordinates. In each round every element
is thrown into a random bin with a random value, and a bin keeps the least value
of the first round that reached it. A second series of rounds visits the bins in
turn, so each coordinate is filled, however small the set. Two sets agree in a
coordinate with a probability equal to their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from paysentry.llm import text_arrays as ta

BANDS = 48
ROWS = 5
# Sets of similarity 0.8 share none of 48 bands of 5 coordinates once in 2 * 10**8 cases.
COORDINATES = BANDS * ROWS

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_VALUE_BITS = np.uint64(48)


def shingle_sets(body: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text as (text, hash), by text; A-Z count as a-z.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    body = ta.lower_ascii(body)
    starts, ends, word_offsets = ta.word_bounds(body, offsets)
    hashes = ta.RangeHash(ta.word_symbols(body, starts, ends)) if len(starts) else None
    if hashes is None:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first = ta.whole_windows(word_offsets, words)
    count = np.diff(word_offsets)
    short = np.flatnonzero((count > 0) & (count < words))
    begin = np.concatenate([first, word_offsets[short]])
    end = np.concatenate([first + words, word_offsets[short + 1]])
    text = np.searchsorted(word_offsets, begin, side="right") - 1
    shingles = hashes.ranges(begin, end)
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.append(True, (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1]))
    return text[new], shingles[new]


def _throw(shingles: np.ndarray, turn: int) -> np.ndarray:
    return ta.mix(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def sketch(text: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """One row of ``COORDINATES`` values per text; texts without shingles keep empty rows."""
    result = np.full((texts, COORDINATES), _EMPTY)
    flat = result.ravel()
    low = (np.uint64(1) << _VALUE_BITS) - np.uint64(1)
    for turn in range(COORDINATES):
        if not len(text):
            break
        drawn = _throw(shingles, turn)
        bins = ((drawn >> np.uint64(32)) * np.uint64(COORDINATES)) >> np.uint64(32)
        values = (np.uint64(turn) << _VALUE_BITS) | (ta.mix(drawn) & low)
        np.minimum.at(flat, text * COORDINATES + bins.astype(np.int64), values)
        # Texts whose bins are all full are done.
        there = np.unique(text)
        open_ = np.zeros(texts, bool)
        open_[there] = (result[there] == _EMPTY).any(axis=1)
        left = open_[text]
        text, shingles = text[left], shingles[left]
    for place in range(COORDINATES if len(text) else 0):
        values = (np.uint64(COORDINATES + place) << _VALUE_BITS) | (_throw(shingles, COORDINATES + place) & low)
        np.minimum.at(result[:, place], text, values)
    return result


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One hash per text and band of coordinates."""
    keys = np.zeros((len(sketches), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = ta.mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketches[:, row::ROWS])
    return keys
