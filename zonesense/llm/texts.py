"""Shared NumPy utilities for batches of text: size-bounded slicing, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonesense.functions.hashing import mix64

SLICE_BYTES = 2**19
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ROW_BYTES = 64


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` each. An oversized text gets its own slice."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column
) -> Column:
    """Apply ``func`` to size-bounded slices of ``text_col`` as an Arrow UDF that returns ``return_type``."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in slice_by_bytes(texts)])

    return F.arrow_udf(apply_to_slices, return_type)(text_col)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each pair of ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


class TextBuffer:
    """A contiguous buffer of byte strings, each newline-terminated so that no word spans two texts."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.raw = b"\n".join([*texts, b"\n" * 8])
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = sizes_to_offsets(self.sizes + 1)
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:] - 1
        self.data = np.frombuffer(self.raw, np.uint8, self.offsets[-1])

    def octets(self, byte_order: str = "<") -> np.ndarray:
        """Return a strided view of the eight bytes starting at each position, read as a uint64."""
        return np.ndarray(len(self.data), f"{byte_order}u8", self.raw, strides=(1,))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word."""
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return boundaries[::2], boundaries[1::2]

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each full word, and the word count of each text."""
        starts, ends = self.word_bounds()
        sizes, octets = ends - starts, self.octets()

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            word_bytes = octets[positions] << (
                np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
            )
            return mix64(word_bytes + remaining * ODD_MULTIPLIER)

        hashes = hash_chunks(starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                starts[word_idx] + chunk_offsets, sizes[word_idx] - chunk_offsets
            ),
        )
        return hashes, np.diff(np.searchsorted(starts, self.offsets))


def window_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, first word index and text index of each sliding window of ``width`` words within a text."""
    window_counts = np.maximum(word_counts - width + 1, 0)
    window_starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], window_counts)
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return (
        hashes[window_starts],
        window_starts,
        np.repeat(np.arange(len(word_counts)), window_counts),
    )
