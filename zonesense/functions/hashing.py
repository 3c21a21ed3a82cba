"""Deterministic pseudorandom values for use inside tasks, based on SplitMix64 (Steele, Lea and Flood 2014)."""

from __future__ import annotations

import numpy as np

SIGNS_PER_WORD = 64


def mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31


def splitmix64(states: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 output for each state. Unlike ``mix64``, this does not map 0 to 0."""
    return mix64(states + np.uint64(0x9E3779B97F4A7C15))


def generate_signed_probes(ids: np.ndarray, num_probes: int) -> np.ndarray:
    """Return a ``num_probes`` by ``len(ids)`` matrix in which each column has one +1 or -1, determined only by its id.

    Each aligned block of ``num_probes`` consecutive ids uses every row once, starting from a random row.
    """
    block, offset = np.divmod(ids.astype(np.uint64), np.uint64(num_probes))
    probes = np.zeros((num_probes, len(ids)))
    row_indices = (offset + (splitmix64(splitmix64(block)) >> 1)) % num_probes
    probes[row_indices, np.arange(len(ids))] = 1.0 - 2.0 * (
        splitmix64(ids.astype(np.uint64)) & 1
    )
    return probes


def generate_random_signs(ids: np.ndarray, word_indices: range) -> np.ndarray:
    """Return a +1/-1 matrix with ``SIGNS_PER_WORD`` rows per word and one column per id, seeded only by that id."""
    bits = splitmix64(
        splitmix64(ids.astype(np.uint64))[:, None] + np.array(word_indices, np.uint64)
    )
    return 1 - 2 * np.unpackbits(bits.astype("<u8").view(np.uint8), axis=1).T.astype(
        np.int8, order="C"
    )
