"""Hashes of many ranges of one byte array at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BYTE_STEP = 0x9E3779B97F4A7C15
OTHER_STEP = 0xD6E8FEB86659FD93


def powers(step: int, n: int) -> np.ndarray:
    """``step`` to the powers 0 to ``n - 1``, modulo 2**64."""
    return _power_table(step, max(n - 1, 0).bit_length())[:n]


@lru_cache(8)
def _power_table(step: int, size_bits: int) -> np.ndarray:
    out = np.full(1 << size_bits, step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = BYTE_STEP) -> np.ndarray:
    """One 64-bit hash of ``data[start:end]`` for each pair; equal bytes give equal hashes anywhere."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(step, len(data)))))
    mixed = (sums[ends] - sums[starts]) * powers(pow(step, -1, 1 << 64), len(data) + 1)[starts]
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(OTHER_STEP)
