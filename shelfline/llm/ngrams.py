"""Rolling hashes over sequences of numbered words."""

from __future__ import annotations

import numpy as np

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX = np.uint64(0xD6E8FEB86659FD93)


def rolling_hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    """The 64-bit polynomial hash of each window of ``length`` numbers."""
    windows = max(len(numbers) - length + 1, 0)
    mixed = (numbers.astype(np.uint64) + np.uint64(2)) * HASH_MIX
    mixed ^= mixed >> np.uint64(29)
    total = np.zeros(windows, dtype=np.uint64)
    for i in range(length):
        total = total * HASH_BASE + mixed[i : i + windows]
    return total
