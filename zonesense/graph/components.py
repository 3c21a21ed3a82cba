"""Connected components of the adjacency graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize, materialize_step
from zonesense.cluster.frames import aggregate_by, union_by_name, choose_partition_count
from zonesense.cluster.skew import lookup, with_group_totals

MIN_TASK_LINKS = 4_000
MAX_TASK_EDGES = 2_000_000


def find_connected_components(
    edges: DataFrame, min_task_links: int | None = None
) -> DataFrame:
    """Return ``(gnd_id, component_id)`` for every zone with an edge, labelling each component by its smallest id.

    The graph diameter can be thousands of zones, so label propagation would take thousands of joins. Instead, each task
    contracts a bounded range of edges to its local components. Zones that appear in several partitions connect those
    components into a much smaller graph, which is contracted in turn. ``edges`` is read several times.
    """
    links = edges.filter("src < dst").select("src", "dst")
    levels = []
    min_links = min_task_links or MIN_TASK_LINKS
    for step in count():
        num_partitions = choose_partition_count(
            edges.sparkSession, links.count(), least=min_links, most=MAX_TASK_EDGES
        )
        partitioned = (
            links.repartitionByRange(num_partitions, "src", "dst")
            if num_partitions > 1
            else links.repartition(1)
        )
        local_roots = materialize_step(
            partitioned.mapInArrow(_find_local_roots, "gnd_id bigint, root bigint"),
            step,
        )
        levels.append(
            aggregate_by(local_roots, ["gnd_id"], "min(root) AS component_id")
        )
        if num_partitions == 1:
            break
        conflicting_roots = local_roots.join(levels[-1], "gnd_id").filter(
            "root != component_id"
        )
        links = materialize(
            conflicting_roots.selectExpr(
                "component_id AS src", "root AS dst"
            ).distinct()
        )

    labels = levels.pop()
    for level_labels in reversed(levels):
        labels = lookup(
            level_labels, labels.toDF("component_id", "merged_id"), ["component_id"]
        ).selectExpr("gnd_id", "coalesce(merged_id, component_id) AS component_id")
    return labels


def zone_components(zones: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the component id, component size and neighbour count for every ``gnd_id`` in ``zones``."""
    combined = union_by_name(
        [
            zones.select("gnd_id"),
            find_connected_components(edges),
            edges.selectExpr("src AS gnd_id", "dst"),
        ]
    )
    labelled = aggregate_by(
        combined,
        ["gnd_id"],
        "coalesce(min(component_id), gnd_id) AS component_id",
        "count(dst) AS neighbour_count",
    )
    with_sizes = with_group_totals(
        materialize(labelled),
        ["component_id"],
        spread_by="gnd_id",
        component_size="count(*)",
    )
    return with_sizes.select(
        "gnd_id", "component_id", "component_size", "neighbour_count"
    )


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on this partition's edges and yield the smallest id reachable from each zone."""
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)
    ids, endpoints = np.unique(
        [links["src"].to_numpy(), links["dst"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"gnd_id": ids, "root": ids[parent]})
