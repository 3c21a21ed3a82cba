"""Word shingle sets and their MinHash labels for an LSH forest (Bawa, Condie and Ganesan 2005)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from zonesense.functions.hashing import mix64
from zonesense.llm.texts import (
    TextBuffer,
    as_bytes,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    run_start_mask,
    window_hashes,
)

TAIL_DEPTH = 8

_SKETCH_SCHEMA = "size bigint, set_sum bigint, set_xor bigint, roots array<bigint>, tails array<bigint>"


@dataclass(frozen=True)
class LSHForestConfig:
    """Parameters of the LSH forest index. In each tree, a set is labelled with a sequence of MinHash values.

    The first ``root_depth`` values form the root (the LSH bucket), and the next ``TAIL_DEPTH`` values, one byte each,
    form the tail. Two sets with Jaccard similarity s share no root with probability
    ``(1 - s ** root_depth) ** trees``, which is 3 in a million at s = 0.8 with the defaults. A bucket is split on
    successive values until each leaf holds at most ``leaf_size`` sets.
    """

    trees: int = 32
    root_depth: int = 5
    leaf_size: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.trees < 1 or self.root_depth < 1 or self.leaf_size < 2:
            raise ValueError("a forest needs a tree, a root and leaves for two sets")


def shingle_set(text: Column, width: int) -> Column:
    """Return the sorted 64-bit hashes of the distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """

    def compute_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, sizes = _hash_shingles(texts, width)
        return _to_list_array(shingles, sizes)

    return apply_text_udf(compute_shingle_lists, "array<bigint>", text)


def minhash_sketch(text: Column, width: int, forest: LSHForestConfig) -> Column:
    """Return a struct of the shingle set's ``size``, two fingerprint hashes, and per-tree ``roots`` and ``tails``."""
    return apply_text_udf(
        partial(_compute_sketches, width=width, forest=forest), _SKETCH_SCHEMA, text
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, word_counts = TextBuffer(
        [text.lower() for text in as_bytes(texts)]
    ).word_hashes()
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    padded_hashes = np.zeros(padded_counts.sum(), np.uint64)
    padded_hashes[concat_ranges(sizes_to_offsets(padded_counts)[:-1], word_counts)] = (
        word_hashes
    )
    shingles, _, text_indices = window_hashes(padded_hashes, padded_counts, width)
    for text_shingles in np.split(
        shingles, np.flatnonzero(run_start_mask(text_indices))
    ):
        text_shingles.sort()
    is_distinct = run_start_mask(text_indices, shingles)
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(word_counts)
    )


def _compute_sketches(texts: pa.Array, width: int, forest: LSHForestConfig) -> pa.Array:
    shingles, sizes = _hash_shingles(texts, width)
    non_empty = sizes > 0
    mixed_hashes = mix64(shingles)
    starts = sizes_to_offsets(sizes)[:-1][non_empty]
    fingerprints = np.zeros((2, len(sizes)), np.uint64)
    fingerprints[:, non_empty] = np.add.reduceat(
        mixed_hashes, starts
    ), np.bitwise_xor.reduceat(mix64(mixed_hashes), starts)

    shape = (forest.root_depth + TAIL_DEPTH, forest.trees)
    multipliers = np.random.SeedSequence(forest.seed).generate_state(
        shape[0] * shape[1]
    ) | np.uint32(1)
    keys = mixed_hashes.astype(np.uint32) | np.uint32(1)
    minhashes = np.array(
        [np.minimum.reduceat(keys * multiplier, starts) for multiplier in multipliers],
        np.uint64,
    )
    minhashes = minhashes.reshape(*shape, len(starts))

    roots, tails = mix64(np.arange(forest.trees, dtype=np.uint64))[:, None], np.uint64(
        0
    )
    for level in minhashes[: forest.root_depth]:
        roots = mix64(roots + level)
    for level in minhashes[forest.root_depth :]:
        tails = tails << np.uint64(8) | mix64(level) >> np.uint64(56)
    labels = (
        _to_list_array(values.T.ravel(), non_empty * forest.trees)
        for values in (roots, tails)
    )
    columns = [pa.array(sizes), *map(pa.array, fingerprints.view(np.int64)), *labels]
    return pa.StructArray.from_arrays(
        columns, ["size", "set_sum", "set_xor", "roots", "tails"]
    )


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), values.view(np.int64)
    )
