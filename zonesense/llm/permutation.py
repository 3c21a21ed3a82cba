"""A keyed pseudorandom permutation of ``range(size)`` that tasks can evaluate at any index without a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from zonesense.functions.hashing import mix64

_FEISTEL_ROUNDS = 6


def permute_indices(indices: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """Map each index through the permutation seeded by ``key``, a short sequence of non-negative integers.

    A Feistel network permutes a domain whose size is the smallest power of four that covers ``size``. Out-of-range
    results are permuted again until they are in range (cycle walking, Black and Rogaway 2002), which takes fewer than
    four steps on average.
    """
    values = np.array(indices, np.uint64)
    if values.size and values.max() >= size:
        raise ValueError(f"indices must lie in range({size})")
    half_bits = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.random.SeedSequence(list(key)).generate_state(
        _FEISTEL_ROUNDS, np.uint64
    )
    pending = np.arange(len(values))
    while pending.size:
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
