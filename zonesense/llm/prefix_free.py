"""Suffix sorting of repetitive texts within a single task, using prefix-free parsing (Boucher et al. 2019).

A trigger is an eight-byte window whose rolling hash is below a threshold. A phrase extends from one trigger through
the next, so identical text produces identical phrases, and the distinct phrases (the dictionary) are much smaller than
a repetitive input. The parse encodes the texts as sequences of phrases. No phrase suffix is a proper prefix of
another, since that would put a trigger in the middle of the longer one. Two text suffixes can therefore be compared
by the suffixes of their first phrases, with ties broken by the remainder of their parses.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from zonesense.llm.texts import (
    ODD_MULTIPLIER,
    TextBuffer,
    concat_ranges,
    run_start_mask,
)

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 32

_COMPARISON_BATCH_BYTES = 2**19


def rolling_hashes(texts: TextBuffer) -> np.ndarray:
    """Return the bit-mixed, base-256 Karp-Rabin hash of the ``TRIGGER_BYTES`` window at each position."""
    return (texts.octets() ^ ODD_MULTIPLIER) * ODD_MULTIPLIER


def suffix_ranks(
    prefix_keys: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Compute each suffix's rank in the suffix array by prefix doubling. Equal suffixes share the lowest rank.

    ``prefix_keys`` orders the suffixes by their first ``depth`` symbols, and ``suffix_lengths`` gives their lengths.
    """
    ranks = np.zeros(len(prefix_keys), np.int64)
    pending = np.arange(len(prefix_keys))
    keys = prefix_keys
    while len(pending):
        order = np.argsort(keys)
        pending = pending[order]
        positions = np.arange(len(order))
        previous_ranks = ranks[pending]
        group_starts = np.flatnonzero(run_start_mask(keys[order]))
        group_sizes = np.diff(group_starts, append=len(order))
        ranks[pending] = (
            previous_ranks
            + np.repeat(group_starts, group_sizes)
            - np.maximum.accumulate(positions * run_start_mask(previous_ranks))
        )
        is_unresolved = (group_sizes > 1) & (
            np.maximum.reduceat(suffix_lengths[pending], group_starts) > depth
        )
        pending = pending[np.repeat(is_unresolved, group_sizes)]
        next_ranks = np.where(
            suffix_lengths[pending] > depth,
            ranks.take(pending + depth, mode="clip") + 1,
            0,
        )
        keys = ranks[pending] * (len(prefix_keys) + 1) + next_ranks
        depth = 2 * depth
    return ranks


def sort_by_suffix(texts: TextBuffer, positions: np.ndarray) -> np.ndarray:
    """Sort ``positions`` by the suffix starting at each one. Suffixes do not cross text boundaries."""
    triggers = np.flatnonzero(
        rolling_hashes(texts) < np.uint64(2**64 // MEAN_PHRASE_BYTES)
    )
    starts = np.union1d(
        texts.starts,
        triggers[triggers + TRIGGER_BYTES <= texts.ends[texts.owners(triggers)]],
    )
    text_indices = texts.owners(starts)
    remaining_phrases = np.searchsorted(
        text_indices, text_indices, "right"
    ) - np.arange(len(starts))
    ends = np.where(
        remaining_phrases > 1,
        np.roll(starts, -1) + TRIGGER_BYTES,
        texts.ends[text_indices],
    )

    phrase_ids = {}
    parse = [
        phrase_ids.setdefault(texts.raw[start:end], len(phrase_ids))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    dictionary = TextBuffer(list(phrase_ids))
    dictionary_offsets = dictionary.starts[parse]
    dictionary_ranks = _dictionary_suffix_ranks(dictionary)
    parse_ranks = suffix_ranks(
        dictionary_ranks[dictionary_offsets], remaining_phrases, 1
    )
    next_parse_ranks = np.where(remaining_phrases > 1, np.roll(parse_ranks, -1) + 1, 0)

    phrase_indices = np.searchsorted(starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        positions + (dictionary_offsets - starts)[phrase_indices]
    ]
    return positions[
        np.argsort(
            phrase_suffix_ranks * (len(starts) + 1) + next_parse_ranks[phrase_indices]
        )
    ]


def repeated_starts(texts: TextBuffer, length: int) -> np.ndarray:
    """Return the sorted start positions of repeated ``length``-byte substrings, each contained in a single text."""
    order = sort_by_suffix(
        texts, concat_ranges(texts.starts, np.maximum(texts.sizes - length + 1, 0))
    )
    last_bytes = texts.octets()[order + length - TRIGGER_BYTES]
    candidates = np.flatnonzero(last_bytes[1:] == last_bytes[:-1])
    is_repeated = np.zeros(len(texts.data), bool)
    batch_size = max(1, _COMPARISON_BATCH_BYTES // length)
    for batch_start in range(0, len(candidates), batch_size):
        windows = sliding_window_view(texts.data, length)
        pairs = candidates[batch_start : batch_start + batch_size]
        matches = pairs[
            (windows[order[pairs]] == windows[order[pairs + 1]]).all(axis=1)
        ]
        is_repeated[order[matches]] = is_repeated[order[matches + 1]] = True
    return np.flatnonzero(is_repeated)


def _dictionary_suffix_ranks(dictionary: TextBuffer) -> np.ndarray:
    """Rank the suffixes of the dictionary phrases.

    The initial sort key holds up to seven bytes plus their count, so a suffix sorts before any that extend it.
    """
    suffix_lengths = np.repeat(dictionary.ends, dictionary.sizes + 1) - np.arange(
        len(dictionary.data)
    )
    prefix_lengths = np.minimum(suffix_lengths, 7).astype(np.uint64)
    prefix_bytes = dictionary.octets(">") & ~(
        np.uint64(2**64 - 1) >> (np.uint64(8) * prefix_lengths)
    )
    return suffix_ranks(prefix_bytes | prefix_lengths, suffix_lengths, 7)
