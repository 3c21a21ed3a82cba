"""Iterative neighbour aggregation for wide tables with dozens of columns.

A join would shuffle a copy of every wide row along every edge. Instead, the edges are range-partitioned once, by
location or id, into blocks of bounded size. This keeps nearby zones together and spreads the edges of a high-degree
zone over many blocks. Each task aggregates one block in NumPy, and one shuffle per step combines the partial sums of
zones that span several blocks.

A block's rows are shuffled once and its vectors are kept out of the per-step shuffle. The only state carried between
steps is a log of the partial sums received from peer blocks. The block replays that log to recompute earlier steps:
near its border to produce the next messages, and on all zones for the final result. When the log would be larger than
the vectors, the block carries the vectors instead.
"""

from __future__ import annotations

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import aggregate_by, union_by_name, choose_partition_count

MIN_BLOCK_LINKS = 10_000
MAX_BLOCK_EDGES = 125_000
MAX_BLOCK_ISLANDS = 50_000

_STEPS_PER_CHECKPOINT = 10
_TERM_BATCH_SIZE = 2**17
_BATCH_ROWS = 2_000
_MESSAGE_SCHEMA = "block int, sender int, payload binary"


class GraphBlock:
    """One partition of the graph: its zones, sorted by id, and the edges among them that are assigned to it."""

    def __init__(self, number: int, zones: pa.Table, links: pa.Table) -> None:
        self.number = number
        self.ids = zones["gnd_id"].to_numpy()
        endpoints = np.array([links["src"].to_numpy(), links["dst"].to_numpy()])
        self.ends = np.searchsorted(
            self.ids, endpoints[:, np.isin(endpoints, self.ids).all(axis=0)]
        ).astype(np.int32)

        zone_blocks = zones["holders"].combine_chunks()
        block_ids = zone_blocks.flatten().to_numpy()
        row_indices = zone_blocks.value_parent_indices().to_numpy()
        # Each zone is owned by its lowest-numbered block. Any two blocks list their shared zones in the same order.
        self.owned = (
            np.bincount(row_indices[block_ids < number], minlength=len(self.ids)) == 0
        )
        self.shared = zone_blocks.value_lengths().to_numpy() > 1
        order = np.argsort(block_ids, kind="stable")
        peers, group_starts = np.unique(block_ids[order], return_index=True)
        self.shared_rows = dict(
            zip(peers.tolist(), np.split(row_indices[order], group_starts[1:]))
        )
        self.shared_rows.pop(number, None)

    def local_sums(self, vectors: np.ndarray, only_shared: bool = False) -> np.ndarray:
        """Sum each row of ``vectors``, which has one entry per zone, over every zone's neighbours in this block."""
        targets = self.ends.ravel().astype(np.intp)
        sources = self.ends[::-1].ravel().astype(np.intp)
        if only_shared:
            targets, sources = (
                targets[self.shared[targets]],
                sources[self.shared[targets]],
            )
        batch_size = min(len(vectors), 1 + _TERM_BATCH_SIZE // (1 + len(targets)))
        flat_indices = targets + len(self.ids) * np.arange(batch_size)[:, None]
        sums = np.empty(vectors.shape)
        for offset in range(0, len(vectors), batch_size):
            batch = vectors[offset : offset + batch_size]
            batch_sums = np.bincount(
                flat_indices[: len(batch)].ravel(),
                batch.take(sources, axis=1).ravel(),
                batch.size,
            )
            sums[offset : offset + batch_size] = batch_sums.reshape(batch.shape)
        return sums

    def border(self, depth: int) -> tuple[GraphBlock, np.ndarray]:
        """Return the subgraph within ``depth`` hops of a shared zone, and a boolean mask selecting its zones."""
        mask = self.shared.copy()
        for _ in range(depth):
            mask[self.ends[:, mask[self.ends].any(axis=0)]] = True
        subgraph = copy(self)
        new_indices = np.cumsum(mask, dtype=np.int32) - 1
        subgraph.ids, subgraph.owned, subgraph.shared = (
            self.ids[mask],
            self.owned[mask],
            self.shared[mask],
        )
        subgraph.ends = new_indices[self.ends[:, mask[self.ends].all(axis=0)]]
        subgraph.shared_rows = {
            peer: new_indices[rows] for peer, rows in self.shared_rows.items()
        }
        return subgraph, mask


class BlockRecurrence(ABC):
    """Per-block state of an iterative computation. Each step sums the rows of ``vectors`` over all neighbours.

    A zone's entries must depend only on its own id, values and sums, because steps are replayed on block subgraphs.
    """

    block: GraphBlock
    vectors: np.ndarray

    @abstractmethod
    def advance(self, sums: np.ndarray) -> None:
        """Update ``vectors`` for the next step from the fully aggregated neighbour sums."""

    @abstractmethod
    def result(self) -> pa.RecordBatch:
        """Return this block's output rows."""


@dataclass(frozen=True)
class IterationState:
    """State of a recurrence across all blocks, after each has sent its partial sums for the pending step.

    ``rows`` holds the blocks' zones and edges, and is ``None`` once the messages contain every block's state.
    """

    rows: DataFrame | None
    start: Callable[[GraphBlock, np.ndarray], BlockRecurrence]
    messages: DataFrame
    blocks: int

    def advanced(self, steps: int, keep: bool = False) -> IterationState:
        """Return the state after ``steps`` more steps. ``keep`` checkpoints it so it can be both read and resumed."""
        state = self
        for step in range(1, steps + 1):
            save_state = keep and step == steps
            messages = state._per_block(
                partial(_run_next_step, with_state=save_state), _MESSAGE_SCHEMA
            )
            if save_state or step % _STEPS_PER_CHECKPOINT == 0:
                messages = materialize(messages)
            state = replace(
                state, rows=None if save_state else state.rows, messages=messages
            )
        return state

    def results(self, schema: str) -> DataFrame:
        """Complete the pending step and return the output rows of all blocks."""
        return self._per_block(_run_last_step, schema)

    def _per_block(self, function: Callable, schema: str) -> DataFrame:
        run_step = partial(function, self.start)
        grouped_messages = self.messages.repartitionById(self.blocks, "block").groupBy(
            "block"
        )
        if self.rows is None:
            return grouped_messages.applyInArrow(
                lambda messages: run_step(None, messages), schema
            )
        return (
            self.rows.groupBy("block")
            .cogroup(grouped_messages)
            .applyInArrow(lambda rows, messages: run_step(rows, messages), schema)
        )


class BlockedGraph:
    """The adjacency graph partitioned into blocks. ``edges`` is read three times.

    Edges are range-partitioned by their ``place`` column if present, which makes a block's border length independent
    of the map size. Id ranges tend to form strips, whose borders grow with the width of the map.
    """

    def __init__(self, edges: DataFrame) -> None:
        range_keys = [name for name in ("place", "src", "dst") if name in edges.columns]
        links = edges.filter("src < dst").select(range_keys)
        self.edges = edges.drop("place")
        self._count = choose_partition_count(
            edges.sparkSession,
            links.count(),
            least=MIN_BLOCK_LINKS,
            most=MAX_BLOCK_EDGES,
        )
        partitioned = links.repartitionByRange(self._count, *range_keys)
        block_links = partitioned.selectExpr(
            "src", "dst", "spark_partition_id() AS block"
        )
        self._links = materialize(block_links.sortWithinPartitions("src", "dst"))
        endpoints = self._links.selectExpr(
            "block", "explode(array(src, dst)) AS gnd_id"
        )
        self._holders = materialize(
            aggregate_by(endpoints, ["gnd_id"], "collect_set(block) AS holders")
        )
        self._placement = f"holders_{uuid.uuid4().hex}"

    @property
    def zones(self) -> DataFrame:
        """The ``gnd_id`` of every zone that has an edge."""
        return self._holders.select("gnd_id")

    def placed(self, zones: DataFrame) -> DataFrame:
        """Add a column listing each zone's blocks, under a name unique to this graph.

        Rows with this column are routed to their blocks without a join, so add it while the table is already
        partitioned by ``gnd_id``.
        """
        if self.placement(zones):
            return zones
        return zones.join(
            self._holders.toDF("gnd_id", self._placement), "gnd_id", "left"
        )

    def placement(self, zones: DataFrame) -> list[str]:
        """Return a list with the name of the column added by ``placed``, or an empty list if ``zones`` lacks it."""
        return [name for name in zones.columns if name == self._placement]

    def joined(self, **zones_by_endpoint: DataFrame) -> DataFrame:
        """Join the edges to the DataFrames passed as ``src`` or ``dst``, matching that endpoint to ``gnd_id``.

        Zone rows are replicated to the blocks that contain their zone. The edges are therefore shuffled once for both
        endpoints and directions, and a subsequent per-zone sum is mostly completed by partial aggregation in a block.
        """
        links = self._links.repartitionById(self._count, "block")
        edges = links.selectExpr("block", "stack(2, src, dst, dst, src) AS (src, dst)")
        for endpoint, zones in zones_by_endpoint.items():
            replicated = (
                self.placed(zones)
                .selectExpr("*", f"explode({self._placement}) AS block")
                .drop(self._placement)
            )
            partitioned = replicated.repartitionById(
                self._count, "block"
            ).withColumnRenamed("gnd_id", endpoint)
            edges = edges.join(partitioned, ["block", endpoint])
        return edges.drop("block")

    def begin(
        self,
        zones: DataFrame,
        columns: Sequence[str],
        start: Callable[[GraphBlock, np.ndarray], BlockRecurrence],
        min_blocks: int = 1,
    ) -> IterationState:
        """Start a recurrence on the subgraph induced by ``zones`` and return its state with the first step pending.

        ``start`` receives a block and the ``columns`` of its zones, one row per column with NaN for null. Isolated
        zones are hash-partitioned across the graph's blocks, with extra blocks added to reach ``min_blocks``.
        """
        block_count = max(self._count, min_blocks)
        zone_rows = self.placed(zones).selectExpr(
            "gnd_id",
            f"CAST(array({', '.join(columns)}) AS ARRAY<DOUBLE>) AS values",
            f"coalesce({self._placement}, array(pmod(hash(gnd_id), {block_count}))) AS holders",
        )
        # Give edge rows empty arrays, because Spark takes quadratic time to convert a run of null arrays to Arrow.
        links = self._links.selectExpr("*", "array() AS values", "array() AS holders")
        block_rows = union_by_name(
            [zone_rows.selectExpr("*", "explode(holders) AS block"), links]
        )
        block_rows = block_rows.repartitionById(block_count, "block").selectExpr(
            "*", f"{len(columns)} AS width"
        )
        messages = block_rows.groupBy("block").applyInArrow(
            lambda rows: _run_first_step(start, rows), _MESSAGE_SCHEMA
        )
        return IterationState(block_rows, start, messages, block_count)


def compute_higher_order_lags(
    graph: BlockedGraph, zones: DataFrame, columns: Sequence[str], order: int = 1
) -> DataFrame:
    """Return ``gnd_id``, ``columns`` and their spatial lags up to ``order``: ``lag_<col>``, ``lag_lag_<col>``, ...

    W is row-standardised over ``zones``, whose columns must have no missing values. ``zones`` is read twice.
    """
    names = ["lag_" * power + name for power in range(order + 1) for name in columns]
    schema = ", ".join(["gnd_id bigint", *(f"{name} double" for name in names)])
    # The edge limit per block does not bound isolated zones, and a task holds all its zones' wide rows in memory.
    min_blocks = math.ceil(zones.count() / MAX_BLOCK_ISLANDS)
    return (
        graph.begin(zones, columns, partial(_LagRecurrence, names=names), min_blocks)
        .advanced(order - 1)
        .results(schema)
    )


class _LagRecurrence(BlockRecurrence):
    """Compute one more spatial lag per step. The first vector is all ones, so its sums are the degrees to divide by."""

    def __init__(
        self, block: GraphBlock, values: np.ndarray, names: Sequence[str]
    ) -> None:
        self.block = block
        self.names = names
        self.powers = [values.compress(block.owned, axis=1)]
        self.vectors = np.vstack([np.ones(len(block.ids)), values])

    def advance(self, sums: np.ndarray) -> None:
        self.vectors = sums / np.maximum(sums[0], 1)
        self.powers.append(self.vectors[1:].compress(self.block.owned, axis=1))

    def result(self) -> pa.RecordBatch:
        columns = (column for power in self.powers for column in power)
        return pa.record_batch(
            [self.block.ids[self.block.owned], *columns], ["gnd_id", *self.names]
        )


def _run_first_step(start: Callable, rows: pa.Table) -> pa.Table:
    return _build_messages_from_log(start, *_unpack_block(rows), [])


def _run_next_step(
    start: Callable, rows: pa.Table | None, messages: pa.Table, with_state: bool
) -> pa.Table:
    recurrence, log = _decode_messages(messages)
    if recurrence is None:
        block, values = _unpack_block(rows)
        if not with_state and len(log) * sum(
            map(len, block.shared_rows.values())
        ) <= len(block.ids):
            return _build_messages_from_log(start, block, values, log)
        recurrence = start(block, values)
    return _build_messages(_replay_log(recurrence, log), (recurrence, []))


def _run_last_step(
    start: Callable, rows: pa.Table | None, messages: pa.Table
) -> pa.Table:
    recurrence, log = _decode_messages(messages)
    result = pa.table(
        _replay_log(recurrence or start(*_unpack_block(rows)), log).result()
    )
    return pa.Table.from_batches(result.to_batches(_BATCH_ROWS), result.schema)


def _unpack_block(rows: pa.Table) -> tuple[GraphBlock, np.ndarray]:
    """Return the block, which may have no zones, and its zones' values as a matrix with one row per input column."""
    zones = rows.select(["gnd_id", "holders"]).drop_null()
    order = np.argsort(zones["gnd_id"].to_numpy(), kind="stable")
    block = GraphBlock(
        rows["block"][0].as_py(),
        zones.take(order),
        rows.select(["src", "dst"]).drop_null(),
    )
    # Copy the wide values only once, batch by batch, directly into their sorted positions.
    values = np.empty((rows["width"][0].as_py(), len(order)))
    positions = np.argsort(order)
    for batch in rows.to_batches(_BATCH_ROWS):
        value_lists = batch["values"].filter(batch["gnd_id"].is_valid())
        batch_positions, positions = np.split(positions, [len(value_lists)])
        values[:, batch_positions] = (
            value_lists.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch_positions), len(values))
            .T
        )
    # Python workers are reused across tasks and would otherwise retain the memory that Arrow has freed.
    pa.default_memory_pool().release_unused()
    return block, values


def _replay_log(
    recurrence: BlockRecurrence, log: Sequence[Mapping[int, np.ndarray]]
) -> BlockRecurrence:
    """Advance the recurrence in place by one step per log entry. Each entry maps senders to their partial sums."""
    for partial_sums in log:
        sums = recurrence.block.local_sums(recurrence.vectors)
        for sender in sorted(partial_sums):
            sums[:, recurrence.block.shared_rows[sender]] += partial_sums[sender]
        recurrence.advance(sums)
    return recurrence


def _build_messages_from_log(
    start: Callable, block: GraphBlock, values: np.ndarray, log: list
) -> pa.Table:
    # Errors from truncating the subgraph propagate one hop per step, so at this depth they never reach a shared sum.
    border, mask = block.border(len(log) + 1)
    return _build_messages(
        _replay_log(start(border, values[:, mask]), log), (None, log)
    )


def _build_messages(
    recurrence: BlockRecurrence, saved_state: tuple[BlockRecurrence | None, list]
) -> pa.Table:
    """Build a block's outgoing messages: its state or log to itself, and shared zones' partial sums to each peer."""
    block = recurrence.block
    sums = block.local_sums(recurrence.vectors, only_shared=True)
    payloads = {block.number: saved_state} | {
        peer: sums[:, rows] for peer, rows in block.shared_rows.items()
    }
    return pa.table(
        {
            "block": pa.array(payloads, pa.int32()),
            "sender": pa.array([block.number] * len(payloads), pa.int32()),
            "payload": [cloudpickle.dumps(payload) for payload in payloads.values()],
        }
    )


def _decode_messages(messages: pa.Table) -> tuple[BlockRecurrence | None, list]:
    """Return a block's saved state (``None`` if it must be recomputed) and its peers' partial sums per later step."""
    payloads = (
        cloudpickle.loads(payload.as_buffer()) for payload in messages["payload"]
    )
    payloads_by_sender = dict(zip(messages["sender"].to_pylist(), payloads))
    recurrence, log = payloads_by_sender.pop(messages["block"][0].as_py())
    return recurrence, [*log, payloads_by_sender]
