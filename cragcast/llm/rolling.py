"""Hashes of slices of a sequence, in constant time for each slice."""

from __future__ import annotations

import numpy as np

# Odd factors, so that they have an inverse among 64-bit numbers.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


class SliceHashes:
    """``hashes(start, end)`` of any slices of ``items``, which are random-looking 64-bit numbers.

    Equal slices get equal hashes wherever they lie, in this sequence or another.
    """

    def __init__(self, items: np.ndarray, factor: int = FACTORS[0]):
        def powers(base: int) -> np.ndarray:
            steps = np.full(len(items) + 1, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        self.back = powers(pow(factor, -1, 1 << 64))
        self.sums = np.append(np.uint64(0), np.cumsum(items * powers(factor)[:-1], dtype=np.uint64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.back[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * SPREAD
        return mixed ^ (mixed >> np.uint64(29))
