"""Pack documents into training sequences using bounded-space online best fit (Csirik and Johnson 2001)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from zonesense.llm.rows import doc_id, text_or_empty
from zonesense.llm.texts import slice_by_bytes
from zonesense.llm.tokens import Vocabulary

LOOK_AHEAD_BYTES = 2**23

_SEQUENCES_PER_BATCH = 256
_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, piece: int, start: bigint, length: bigint, offset: bigint>>"
)


class _Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, length: int = 2048, open_bins: int = 2048
) -> DataFrame:
    """Return one row per packed sequence of at most ``length`` tokens: ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` holds the token ids as little-endian uint32 values. Only documents longer than ``length`` are split: the
    first piece holds the remainder and the others are full length. Each task tokenises and packs its own partition,
    with no shuffle and at most ``open_bins`` sequences open at a time. The pieces from each ``LOOK_AHEAD_BYTES`` of
    text are packed longest first, with ties in row order. Which documents share a sequence therefore depends on how
    ``docs`` is partitioned.

    A null or empty text is encoded as just the end-of-text token. Duplicate rows are each packed, and null ids are
    preserved.
    """
    if length < 1 or open_bins < 1:
        raise ValueError("length and open_bins must be positive")
    pack = partial(
        _pack_partition, vocabulary=vocabulary, length=length, open_bins=open_bins
    )
    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        pack, _SEQUENCES_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``."""
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "substring(ids, int(4 * offset + 1), int(4 * length)) AS ids",
        "sequence_id",
        "offset",
    )


def pack_best_fit(
    items: Iterable[tuple[int, Any]], capacity: int, open_bins: int
) -> Iterator[list]:
    """Place each ``(size, item)`` in the best-fitting open bin, and yield bins as they close.

    Bit f of a bitmask is set when an open bin has exactly f free space, so the best fit is the lowest set bit at or
    above the item size. A bin closes when it is full, or when it is the fullest and is evicted to open a new bin.
    """
    bins_by_free_space, free_space_mask, open_count = defaultdict(list), 0, 0

    def pop_best_fit(min_free_space: int) -> tuple[int, list]:
        nonlocal free_space_mask, open_count
        candidate_mask = free_space_mask >> min_free_space
        free_space = (
            min_free_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        contents = bins_by_free_space[free_space].pop()
        if not bins_by_free_space[free_space]:
            free_space_mask ^= 1 << free_space
        open_count -= 1
        return free_space, contents

    for size, item in items:
        if free_space_mask >> size:
            free_space, contents = pop_best_fit(size)
        else:
            free_space, contents = capacity, []
            if size < capacity and open_count == open_bins:
                yield pop_best_fit(0)[1]
        contents.append(item)
        if free_space == size:
            yield contents
        else:
            bins_by_free_space[free_space - size].append(contents)
            free_space_mask |= 1 << (free_space - size)
            open_count += 1
    while free_space_mask:
        yield pop_best_fit(0)[1]


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    length: int,
    open_bins: int,
) -> Iterator[pa.RecordBatch]:
    sized_pieces = (
        (len(piece.ids), piece) for piece in _pieces(batches, vocabulary, length)
    )
    indexed_sequences = enumerate(
        pack_best_fit(sized_pieces, length, open_bins),
        TaskContext.get().partitionId() << 32,
    )
    for sequence_batch in batched(indexed_sequences, _SEQUENCES_PER_BATCH):
        sequence_ids, sequences = zip(*sequence_batch)
        token_ids = [
            np.concatenate([piece.ids for piece in pieces], dtype="<u4").tobytes()
            for pieces in sequences
        ]
        layouts = pa.array(
            [list(_iter_piece_offsets(pieces)) for pieces in sequences],
            pa.list_(_PIECE_TYPE),
        )
        yield pa.record_batch(
            {
                "sequence_id": pa.array(sequence_ids, pa.int64()),
                "ids": token_ids,
                "pieces": layouts,
            }
        )


def _pieces(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, length: int
) -> Iterator[_Piece]:
    encode = None
    for batch in batches:
        encode = encode or vocabulary.encoder()
        for row_slice in slice_by_bytes(batch["text"], LOOK_AHEAD_BYTES):
            buffered_pieces = []
            for document_id, text in zip(*batch[row_slice].to_pydict().values()):
                token_ids = encode(text)
                for piece_index, end in enumerate(
                    range(len(token_ids) % length or length, len(token_ids) + 1, length)
                ):
                    start = max(0, end - length)
                    # Copy the slice so that a piece in an open bin does not keep its whole document in memory.
                    buffered_pieces.append(
                        _Piece(
                            document_id, piece_index, start, token_ids[start:end].copy()
                        )
                    )
            yield from sorted(buffered_pieces, key=lambda piece: -len(piece.ids))


def _iter_piece_offsets(pieces: Sequence[_Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield piece.doc_id, piece.number, piece.start, len(piece.ids), offset
        offset += len(piece.ids)
