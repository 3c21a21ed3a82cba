"""Size-balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom 2013)."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from zonesense.cluster.checkpoints import materialize_as_parquet
from zonesense.cluster.frames import aggregate_by, create_small_dataframe
from zonesense.cluster.ranking import with_rank
from zonesense.cluster.skew import lookup
from zonesense.llm.rows import (
    ROW_KEY,
    doc_id,
    attach_documents,
    select_with_row_key,
    shuffle_order_sql,
    text_or_empty,
)
from zonesense.llm.scratch import ScratchDirectory

ROW_OVERHEAD_BYTES = 8
# Collected and broadcast data grows only with the shard count: for every log bin, one quota per shard pair and
# NUM_HASH_BUCKETS cells per shard.
MAX_SHARDS = 256
NUM_LOG_BINS = 4
NUM_HASH_BUCKETS = 256
# Propagation stops when the moves allowed by the quotas would make at most this fraction of the edges shard-local.
BALANCE_TOLERANCE = 1e-3

_CELL_KEYS = ["shard", "bond", "clan", "lot"]
_CELL_ASSIGNMENT_SCHEMA = "shard int, bond int, clan int, lot int, home int"


def build_shard_manifest(
    docs: DataFrame, shards: int, links: DataFrame | None = None, max_steps: int = 20
) -> DataFrame:
    """Return ``ROW_KEY``, ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row of ``docs``.

    A document's size is its UTF-8 byte length plus ``ROW_OVERHEAD_BYTES``. ``links`` holds id pairs ``(src, dst)``; by
    default each document is linked to the lowest id with the same text. Linked documents move to the shard with most
    of their neighbours, subject to capacity, and the remaining documents then balance the shards by bytes. These are
    assigned in small hash buckets, and no shard deviates from the mean by more than one bucket. A group that exceeds a
    shard's capacity is split. Slots are numbered from 0 in shuffled order.

    Null and empty texts are treated as equal. Links to missing or null ids are ignored. Duplicate rows share a shard
    and get one slot each. Ties are broken by hash, so the result does not depend on partitioning.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must lie between 1 and {MAX_SHARDS}")
    text_bytes = text_or_empty().cast("binary")
    metadata_df = select_with_row_key(
        docs,
        doc_id(),
        (F.length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        rows_df = scratch.store(metadata_df)
        capacity = np.full(
            shards, rows_df.selectExpr("coalesce(sum(size), 0)").first()[0] / shards
        )
        sizes_df = aggregate_by(
            rows_df.selectExpr("doc_id AS src", "size"), ["src"], "sum(size) AS size"
        )
        edges_df = scratch.store(
            _symmetrize_edges(
                _duplicate_text_edges(rows_df)
                if links is None
                else _filter_edges_to_nodes(links, sizes_df)
            )
        )
        assignments_df = propagate_shard_labels(
            sizes_df, edges_df, capacity, max_steps, scratch
        )
        order_sql, bucket_sql = shuffle_order_sql(docs.sparkSession)
        ranked_df = with_rank(
            _balance_shards(rows_df, assignments_df, capacity, scratch),
            ["shard"],
            [order_sql],
            "place",
            bucket_sql,
        )
        return materialize_as_parquet(
            ranked_df.selectExpr(
                *ROW_KEY, "doc_id", "size", "text_crc32", "shard", "place - 1 AS slot"
            )
        )


def shard_documents(
    docs: DataFrame, shards: int, links: DataFrame | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot`` from ``build_shard_manifest`` to ``docs``, ready to be written partitioned by shard."""
    return attach_documents(
        docs,
        build_shard_manifest(docs, shards, links).select(*ROW_KEY, "shard", "slot"),
    )


def propagate_shard_labels(
    sizes_df: DataFrame,
    edges_df: DataFrame,
    capacity: np.ndarray,
    max_steps: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Assign a ``shard`` to each node ``src`` that has an edge, using balanced label propagation.

    The result includes ``at_home``, the number of neighbours in the same shard, and ``seed``, the lowest id among the
    node and its neighbours.

    Nodes start in random shards. To stop two neighbours from swapping shards indefinitely, only a subset may move in
    each step, alternating between nodes that follow a higher-degree neighbour and a random half.
    """
    shards = len(capacity)
    edge_count = edges_df.count()
    node_aggs = (
        "struct(count(*) AS degree, xxhash64(src) AS tie) AS standing",
        "least(src, min(dst)) AS seed",
    )
    nodes_df = scratch.store(
        sizes_df.join(aggregate_by(edges_df, ["src"], *node_aggs), "src")
    )
    assignments_df = nodes_df.selectExpr(
        "*", f"int(pmod(xxhash64(src), {shards})) AS shard"
    )
    for step in count():
        proposals_df = scratch.store(_propose_moves(assignments_df, edges_df))
        demand, gains = np.zeros((2, NUM_LOG_BINS, shards, shards))
        for *move_key, size, gain in (
            proposals_df.groupBy("grade", "shard", "wanted")
            .sum("size", "gain")
            .collect()
        ):
            demand[*move_key], gains[*move_key] = size, gain
        # Allocate each quota to the highest-gain nodes first.
        remaining_quota = compute_migration_quotas(demand.sum(axis=0), capacity) - (
            demand.sum(axis=0) - demand.cumsum(axis=0)
        )
        move_probs = np.clip(remaining_quota / np.maximum(demand, 1), 0, 1) * (
            gains > 0
        )
        if (
            step == max_steps
            or np.sum(gains * move_probs) <= BALANCE_TOLERANCE * edge_count
        ):
            return proposals_df
        assignments_df = _apply_moves(proposals_df, move_probs, step).select(
            assignments_df.columns
        )


def compute_migration_quotas(demand: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Compute the bytes allowed to move between each pair of shards. The diagonal of ``demand`` holds the bytes that stay.

    Opposite flows cancel out and are granted in full. The remaining flows share their destination's free capacity
    proportionally.
    """
    free_capacity = np.maximum(capacity - demand.sum(axis=1), 0)
    outflow = demand - np.diag(np.diag(demand))
    swapped = np.minimum(outflow, outflow.T)
    unmatched = outflow - swapped
    return swapped + unmatched * np.minimum(
        1, free_capacity / np.maximum(unmatched.sum(axis=0), 1)
    )


def _duplicate_text_edges(rows_df: DataFrame) -> DataFrame:
    text_key = ["size", "text_crc32", "text_hash"]
    canonical_df = aggregate_by(
        rows_df, text_key, "min(doc_id) AS dst", "max(doc_id) AS last"
    ).filter("dst < last")
    return lookup(rows_df, canonical_df, text_key, "inner").selectExpr(
        "doc_id AS src", "dst"
    )


def _filter_edges_to_nodes(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    edges_df = edges_df.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
    for endpoint in ("src", "dst"):
        edges_df = lookup(
            edges_df, nodes_df.select("src").toDF(endpoint), [endpoint], "left_semi"
        )
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("src != dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        .distinct()
    )


def _log_bin_sql(value_sql: str) -> str:
    return f"int(least(log2(greatest({value_sql}, 1)), {NUM_LOG_BINS - 1}))"


def _propose_moves(assignments_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``at_home``, the target shard ``wanted`` that has most of the node's neighbours, and the ``gain`` of moving."""
    neighbours_df = lookup(
        edges_df,
        assignments_df.selectExpr("src AS dst", "shard AS there", "standing"),
        ["dst"],
        "inner",
    )
    votes_df = aggregate_by(
        neighbours_df, ["src", "there"], "count(*) AS votes", "max(standing) AS leader"
    ).join(assignments_df, "src")
    best_shard_df = aggregate_by(
        votes_df,
        assignments_df.columns,
        "max(if(there = shard, votes, 0)) AS at_home",
        "max(struct(votes, there = shard, leader, there)) AS best",
    )
    return best_shard_df.selectExpr(
        *assignments_df.columns,
        "at_home",
        "best.there AS wanted",
        "best.leader > standing AS follows",
        "best.votes - at_home AS gain",
        f"{_log_bin_sql('best.votes - at_home')} AS grade",
    )


def _apply_moves(
    proposals_df: DataFrame, move_probs: np.ndarray, step: int
) -> DataFrame:
    prob_rows = [
        (*move_key, float(move_probs[*move_key]))
        for move_key in np.argwhere(move_probs).tolist()
    ]
    probs_df = create_small_dataframe(
        proposals_df.sparkSession,
        prob_rows,
        "grade int, shard int, wanted int, chance double",
    )
    uniform_sql = f"pmod(xxhash64(src, {step}), 1048576) / 1048576"
    should_move_sql = (
        f"2 * {uniform_sql} < chance"
        if step % 2
        else f"follows AND {uniform_sql} < chance"
    )
    joined_df = proposals_df.join(
        F.broadcast(probs_df), ["grade", "shard", "wanted"], "left"
    )
    return joined_df.withColumn(
        "shard", F.expr(f"if({should_move_sql}, wanted, shard)")
    )


def _balance_shards(
    rows_df: DataFrame,
    assignments_df: DataFrame,
    capacity: np.ndarray,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Assign every row a final shard. Rows are grouped into cells, so ``_assign_cells_to_shards`` needs only cell sizes.

    For a row with neighbours in its shard, ``bond`` is the log-binned count of those neighbours. A row whose neighbours
    are all in other shards gets ``clan``, a hash bucket of its ``seed``, instead. Unlinked rows have -1 for both.
    """
    shards = len(capacity)
    rows_df = lookup(
        rows_df,
        assignments_df.selectExpr("src AS doc_id", "shard", "at_home", "seed"),
        ["doc_id"],
    ).selectExpr(
        *rows_df.columns,
        "if(at_home > 0, shard, -1) AS shard",
        f"if(at_home > 0, {_log_bin_sql('at_home')}, -1) AS bond",
        f"if(at_home = 0, int(pmod(xxhash64(seed), {NUM_LOG_BINS * shards})), -1) AS clan",
        f"int(pmod(xxhash64(doc, digest), if(at_home IS NULL, {NUM_HASH_BUCKETS * shards}, {NUM_HASH_BUCKETS}))) AS lot",
    )
    rows_df = scratch.store(rows_df)
    cells = aggregate_by(rows_df, _CELL_KEYS, "sum(size) AS size").collect()
    cell_assignments_df = create_small_dataframe(
        rows_df.sparkSession,
        _assign_cells_to_shards(cells, capacity),
        _CELL_ASSIGNMENT_SCHEMA,
    )
    return rows_df.join(F.broadcast(cell_assignments_df), _CELL_KEYS).withColumn(
        "shard", F.col("home")
    )


def _assign_cells_to_shards(cells: list[Row], capacity: np.ndarray) -> list[tuple]:
    """Greedily bin-pack cells into shards and return each cell's key with its target shard.

    Cells that already have a shard stay there while they fit; the rest go, largest group first, to the shard with the
    most free capacity. Cells that share a ``clan``, or that overflowed the same shard, stay together while they fit.
    """
    free_capacity = capacity.copy()
    assignments = []
    pending_groups = defaultdict(list)

    def assign_cell(cell: Row, target_shard: int) -> None:
        free_capacity[target_shard] -= cell.size
        assignments.append((*cell[: len(_CELL_KEYS)], target_shard))

    for cell in sorted(cells, key=lambda cell: (-cell.bond, -cell.size, *cell)):
        if cell.shard >= 0 and cell.size <= free_capacity[cell.shard]:
            assign_cell(cell, cell.shard)
        else:
            pending_groups[
                cell.shard, cell.clan, cell.lot if cell.shard == cell.clan == -1 else -1
            ].append(cell)
    for group in sorted(
        pending_groups.values(), key=lambda group: -sum(cell.size for cell in group)
    ):
        target_shard = int(free_capacity.argmax())
        for cell in group:
            target_shard = (
                target_shard
                if cell.size <= free_capacity[target_shard]
                else int(free_capacity.argmax())
            )
            assign_cell(cell, target_shard)
    return assignments
