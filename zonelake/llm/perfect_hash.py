"""Minimal perfect hashing: map n distinct keys to slots 0 to n - 1 using a few bits per key.

Keys are hashed into a bitmap. Keys with no collision set their bit, and colliding keys move on to
the next, smaller bitmap. A key's slot is its rank, the number of set bits before its own (Limasset
et al., "Fast and scalable minimal perfect hashing for massive key sets").
"""

from collections.abc import Sequence

import numpy as np

from zonelake.llm.batches import lengths_to_offsets, splitmix64

WORD_BITS = 64
BITS_PER_KEY_AND_LEVEL = 2


class PerfectHash:
    """A minimal perfect hash: level bitmaps concatenated into 64-bit ``words``, plus their sizes."""

    def __init__(self, words: np.ndarray, level_bits: Sequence[int]):
        self.words = words
        self.level_bits = list(level_bits)
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for the distinct values in the unsigned 64-bit ``keys``."""
        keys, bitmaps = np.unique(keys), []
        while len(keys):
            n_bits = (BITS_PER_KEY_AND_LEVEL * len(keys) // WORD_BITS + 1) * WORD_BITS
            positions = _hash_to_positions(keys, len(bitmaps), n_bits)
            bitmaps.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~bitmaps[-1][positions]]
        bits = np.concatenate([np.empty(0, bool), *bitmaps])
        return cls(
            np.packbits(bits, bitorder="little").view("<u8"), [len(b) for b in bitmaps]
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, n_bits in enumerate(self.level_bits):
            word_idx, bit_idx = np.divmod(
                level_start + _hash_to_positions(keys[pending], level, n_bits),
                WORD_BITS,
            )
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            bits = self.words[word_idx]
            is_set = bits & mask != 0
            ranks = self._bits_before[word_idx] + np.bitwise_count(
                bits & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_start = level_start + n_bits
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (splitmix64(keys, level) % np.uint64(n_bits)).astype(np.int64)
