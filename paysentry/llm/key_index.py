"""A minimal perfect hash from document keys to slots, with fingerprints.

Keys are hashed into a bit array about twice their number. Keys that fall on a
bit alone own it; the others go on to the next, smaller level. A key's slot is
the number of owned bits before its own, so ``n`` keys fill slots ``0 .. n-1``.
A fingerprint per slot tells keys that were never added.
"""

from __future__ import annotations

import numpy as np

from paysentry.llm.text_arrays import mix

BITS_PER_KEY = 2
# Owned bits are counted up to every such block, so a rank reads one count and one block.
_BLOCK = 64


def _spot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys ^ mix(np.full(1, level + 1, np.uint64))) % np.uint64(size)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype("<u4")


class KeyIndex:
    """Slots of distinct 64-bit keys. ``levels`` are the bit counts of each level; the rest follows from ``bits``."""

    def __init__(self, levels: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray):
        self.levels, self.bits, self.fingerprints = levels, bits, fingerprints
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Index distinct signed 64-bit keys."""
        keys = left = keys.astype(np.int64).view(np.uint64)
        levels, parts = [], []
        while len(left):
            size = -(-len(left) * BITS_PER_KEY // _BLOCK) * _BLOCK
            spot = _spot(left, len(levels), size).astype(np.int64)
            owned = np.bincount(spot, minlength=size) == 1
            levels.append(size)
            parts.append(np.packbits(owned, bitorder="little").view("<u8"))
            left = left[~owned[spot]]
        index = cls(np.array(levels, "<u8"), np.concatenate(parts) if parts else np.empty(0, "<u8"), np.empty(0, "<u4"))
        fingerprints = np.zeros(len(keys), "<u4")
        fingerprints[index._slots(keys)] = _fingerprints(keys)
        index.fingerprints = fingerprints
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.levels.tolist()):
            spot = _spot(keys[left], level, size).astype(np.int64) + base
            word, bit = self.bits[spot // _BLOCK], (spot % _BLOCK).astype(np.uint64)
            owned = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            slots[left[owned]] = (self._before[spot // _BLOCK] + np.bitwise_count(lower))[owned]
            left, base = left[~owned], base + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1 for a key that was not added (wrong for one unknown key in 2**32)."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == _fingerprints(keys[known])
        return np.where(known, slots, -1)
