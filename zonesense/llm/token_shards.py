"""Shards of token ids stored in training order, so a trainer can read sequentially and resume with a single seek.

An output folder contains ``shard-<number>.bin`` files of raw ids at a fixed stride, ``manifest.json`` with the metadata
needed to read them, and the Parquet table ``index``, which describes each slot. ``_SUCCESS`` is written last.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, groupby
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonesense.cluster.checkpoints import trigger_shuffle_cleanup
from zonesense.llm.permutation import permute_indices
from zonesense.llm.rows import doc_id, text_or_empty
from zonesense.llm.scratch import ScratchDirectory
from zonesense.llm.texts import sizes_to_offsets, slice_by_bytes
from zonesense.llm.tokens import Vocabulary
from zonesense.sources import files
from zonesense.sources.tables import write_parquet

_SEQUENCES_PER_BATCH = 512
_PIECE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int32()}
)
_SEQUENCES_SCHEMA = "part int, number bigint, ids binary, pieces array<struct<doc_id: bigint, start: bigint, length: int>>"


@dataclass(frozen=True)
class Manifest:
    """Layout of a shard folder. Slot s is sequence ``s % shard_sequences`` of shard ``s // shard_sequences``."""

    sequences: int
    length: int
    shard_sequences: int
    id_type: str
    end_id: int
    seed: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.length * np.dtype(self.id_type).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return math.ceil(self.sequences / self.shard_sequences)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    length: int = 2048,
    shard_sequences: int = 8192,
    seed: int = 0,
    waves: int = 4,
) -> DataFrame:
    """Write all tokens of ``docs`` to a new ``folder`` in shuffled sequences of ``length`` ids; return the index.

    Each partition's documents are tokenised once, concatenated and split into sequences, the last of which is padded
    with the end id. A Feistel permutation keyed by ``seed`` assigns each sequence a slot, and rows are repartitioned
    by slot range so that one task writes each shard. The shards are written in ``waves`` passes, so executor disks
    hold only one pass's share of the tokens at a time. Task retries are idempotent: they rewrite the same bytes.

    The index has ``slot``, ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding), ``ids_crc32`` (checksum of the
    stored bytes) and ``pieces`` (document spans, in order). A null or empty text produces only the end id, duplicate
    rows are all written, and an empty DataFrame produces a folder with no shards.
    """
    if min(length, shard_sequences, waves) < 1:
        raise ValueError("length, shard_sequences and waves must be positive")
    spark = docs.sparkSession
    id_type = vocabulary.id_type
    folder = files.create_folder(spark, folder)
    chunker = partial(
        _chunk_partition, vocabulary=vocabulary, length=length, id_type=id_type
    )
    with ScratchDirectory(spark) as scratch:
        sequences = scratch.store(
            docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
                chunker, _SEQUENCES_SCHEMA
            )
        )
        counts = dict(sequences.groupBy("part").count().collect())
        partition_offsets = sizes_to_offsets(
            [counts.get(part, 0) for part in range(max(counts, default=0) + 1)]
        )
        manifest = Manifest(
            int(partition_offsets[-1]),
            length,
            shard_sequences,
            id_type,
            vocabulary.end_id,
            seed,
        )
        assigned_df = _assign_slots(sequences, partition_offsets, manifest)
        for wave in batched(
            range(manifest.shards), max(1, math.ceil(manifest.shards / waves))
        ):
            _write_wave(assigned_df, range(wave[0], wave[-1] + 1), folder, manifest)
            trigger_shuffle_cleanup(spark)
        index_df = assigned_df.selectExpr(
            "slot",
            "shard",
            f"slot % {shard_sequences} * {manifest.stride} AS byte_offset",
            "aggregate(pieces, 0, (total, piece) -> total + piece.length) AS n_tokens",
            "crc32(ids) AS ids_crc32",
            "pieces",
        )
        index_df = write_parquet(index_df, f"{folder}/index")
    files.write_json(spark, f"{folder}/manifest.json", asdict(manifest))
    files.mark_committed(spark, folder)
    return index_df


def read_token_shards(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Runs in the trainer and needs no Spark session."""
    file_system, root = _resolve_filesystem(folder)
    if (
        file_system.get_file_info(f"{root}/{files.SUCCESS_MARKER}").type
        == FileType.NotFound
    ):
        raise files.UnfinishedOutputError(
            f"{folder} is absent or was not written to the end"
        )
    with file_system.open_input_stream(f"{root}/manifest.json") as stream:
        manifest = Manifest(**json.loads(stream.read()))
    first_shard, sequence_offset = divmod(
        min(first_slot, manifest.sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.shards):
        with file_system.open_input_file(_shard_path(root, shard)) as stream:
            stream.seek(
                sequence_offset * manifest.stride if shard == first_shard else 0
            )
            while sequence := stream.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.id_type)


def _assign_slots(
    sequences: DataFrame, offsets: np.ndarray, manifest: Manifest
) -> DataFrame:
    def compute_slots(part: pa.Array, number: pa.Array) -> pa.Array:
        return pa.array(
            permute_indices(
                offsets[part.to_numpy()] + number.to_numpy(),
                manifest.sequences,
                [manifest.seed],
            )
        )

    assigned_df = sequences.withColumn(
        "slot", F.arrow_udf(compute_slots, "bigint")("part", "number")
    )
    return assigned_df.selectExpr(
        "*", f"int(slot DIV {manifest.shard_sequences}) AS shard"
    )


def _write_wave(
    assigned_df: DataFrame, shards: range, folder: str, manifest: Manifest
) -> None:
    wave_df = assigned_df.filter(F.col("shard").between(shards[0], shards[-1])).select(
        "shard", "slot", "ids"
    )
    sorted_df = wave_df.repartitionById(
        len(shards), F.col("shard") - shards[0]
    ).sortWithinPartitions("slot")
    bytes_written = (
        sorted_df.mapInArrow(partial(_write_shards, folder=folder), "bytes bigint")
        .agg(F.sum("bytes"))
        .first()[0]
    )
    slots = range(manifest.sequences)[
        shards.start * manifest.shard_sequences : shards.stop * manifest.shard_sequences
    ]
    if bytes_written != len(slots) * manifest.stride:
        raise OSError(f"shards {shards[0]} to {shards[-1]} of {folder} are incomplete")


def _write_shards(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(folder)
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["ids"])
    )
    for shard, sequences in groupby(rows, key=lambda row: row[0]):
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, buffer_size=2**20) as stream:
            bytes_written = sum(stream.write(ids.as_buffer()) for _, ids in sequences)
        file_system.move(temp_path, _shard_path(root, shard))
        yield pa.record_batch({"bytes": [bytes_written]})


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for ``folder``. Spark's URIs lack the percent-encoding Arrow expects."""
    return FileSystem.from_uri(
        quote(folder, safe=":/@")
        if urlsplit(folder).scheme
        else Path(folder).absolute()
    )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:07d}.bin"


def _chunk_partition(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, length: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    for group in batched(
        enumerate(_iter_sequences(batches, vocabulary, length, id_type)),
        _SEQUENCES_PER_BATCH,
    ):
        yield pa.record_batch(
            {
                "part": np.full(len(group), TaskContext.get().partitionId(), np.int32),
                "number": [number for number, _ in group],
                "ids": [ids for _, (ids, _) in group],
                "pieces": pa.array(
                    [pieces for _, (_, pieces) in group], pa.list_(_PIECE_TYPE)
                ),
            }
        )


def _iter_sequences(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, length: int, id_type: str
) -> Iterator[tuple[bytes, list]]:
    encode = None
    sequence = np.empty(length, id_type)
    write_pos = 0
    pieces = []
    for batch in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        encode = encode or vocabulary.encoder()
        for document_id, text in zip(*batch.to_pydict().values()):
            ids, start = encode(text), 0
            while piece_length := min(length - write_pos, len(ids) - start):
                sequence[write_pos : write_pos + piece_length] = ids[
                    start : start + piece_length
                ]
                pieces.append((document_id, start, piece_length))
                start = start + piece_length
                write_pos = (write_pos + piece_length) % length
                if not write_pos:
                    yield sequence.tobytes(), pieces
                    pieces = []
    if pieces:
        sequence[write_pos:] = vocabulary.end_id
        yield sequence.tobytes(), pieces
