"""Imputation of missing zone values from neighbouring zones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize, materialize_step
from zonesense.cluster.frames import union_by_name
from zonesense.cluster.skew import lookup
from zonesense.graph.blocks import GraphBlock, BlockedGraph, BlockRecurrence

_HOPS_PER_PASS = 8


def fill_gaps(
    zones: DataFrame, values: DataFrame, edges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each ``gnd_id`` in ``zones`` with imputed ``columns`` and the ``hops`` to the nearest complete zone.

    Gaps are filled breadth-first from their boundary, with no depth limit: each zone takes the mean of its neighbours
    that are one hop closer to a complete zone. Zones unreachable from any complete zone stay null. Only edges incident
    to a gap are used. ``values`` is read several times.
    """
    known = values.dropna(subset=list(columns)).selectExpr(
        "gnd_id", "0D AS hops", *columns
    )
    edges_from_gaps = lookup(
        edges, known.selectExpr("gnd_id AS src"), ["src"], "left_anti"
    )
    gap_edges = materialize(
        edges_from_gaps.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        ).distinct()
    )
    graph = BlockedGraph(gap_edges)
    names = known.columns[1:]
    schema = ", ".join(["gnd_id bigint", *(f"{name} double" for name in names)])

    filled_dfs = [known]
    active = graph.zones.join(known, "gnd_id", "left")
    for step in count():
        pass_result = (
            graph.begin(active, names, partial(_GapFillRecurrence, names=names))
            .advanced(_HOPS_PER_PASS - 1)
            .results(schema)
        )
        imputed = materialize_step(pass_result, step)
        filled_dfs.append(imputed.filter("hops IS NOT NULL"))
        on_frontier = f"hops = {(step + 1) * _HOPS_PER_PASS}"
        if imputed.filter(on_frontier).isEmpty():
            break
        active = imputed.filter(f"{on_frontier} OR hops IS NULL")
    all_zones = zones.select("gnd_id").join(union_by_name(filled_dfs), "gnd_id", "left")
    return all_zones.selectExpr("gnd_id", "int(hops) AS hops", *columns)


class _GapFillRecurrence(BlockRecurrence):
    """Propagate values from the frontier to its neighbours, one hop per step. Row 0 of ``values`` is the hop count."""

    def __init__(
        self, block: GraphBlock, values: np.ndarray, names: Sequence[str]
    ) -> None:
        self.block = block
        self.values = values.copy()
        self.names = names
        self.was_empty = np.isnan(values[0])
        self._offer(~self.was_empty)

    def advance(self, sums: np.ndarray) -> None:
        frontier = np.isnan(self.values[0]) & (sums[0] > 0)
        self.values[:, frontier] = sums[1:, frontier] / sums[0, frontier]
        self.values[0, frontier] += 1
        self._offer(frontier)

    def result(self) -> pa.RecordBatch:
        output_mask = self.was_empty & self.block.owned
        columns = (
            pa.array(row, mask=np.isnan(self.values[0, output_mask]))
            for row in self.values[:, output_mask]
        )
        return pa.record_batch(
            [self.block.ids[output_mask], *columns], ["gnd_id", *self.names]
        )

    def _offer(self, frontier: np.ndarray) -> None:
        self.vectors = np.vstack([frontier, np.where(frontier, self.values, 0)])
