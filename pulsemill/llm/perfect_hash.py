"""Minimal perfect hashing of 128-bit keys using cascaded bit arrays (Limasset et al., 2017).

At each level, keys that do not collide set their bit, and colliding keys fall through to the next
level. A key's slot is the rank of its bit, so n keys map to slots 0 to n - 1 using about 3.3 bits
per key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from pulsemill.llm.arrays import sizes_to_offsets, combine_hashes

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """Bit arrays packed into 64-bit ``words``, with each level's bit offset in ``levels``."""

    words: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build a perfect hash from distinct keys, given as their unsigned 64-bit halves."""
        levels = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            num_bits = -(-_BITS_PER_KEY * len(high) // 64) * 64
            positions = _bit_position(high, low, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            has_collision = ~levels[-1][positions]
            high = high[has_collision]
            low = low[has_collision]
        words = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls(
            words.view(np.uint64), sizes_to_offsets([len(level) for level in levels])
        )

    @cached_property
    def _ranks(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, end) in enumerate(pairwise(self.levels.tolist())):
            word, bit = np.divmod(
                start + _bit_position(high[pending], low[pending], level, end - start),
                64,
            )
            prefix_bits = self.words[word] << (63 - bit).view(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots


def _bit_position(
    high: np.ndarray, low: np.ndarray, level: int, num_bits: int
) -> np.ndarray:
    return (combine_hashes(combine_hashes(high, level), low) % num_bits).view(np.int64)
