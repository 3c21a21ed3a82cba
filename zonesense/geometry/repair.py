"""Topology repair for a zone layer, so that neighbours share exact boundaries and no ring self-intersects.

Digitised boundaries can be misaligned by centimetres, which creates sliver overlaps and gaps and hides adjacency
between zones. Three steps repair the layer without moving any vertex by more than a tolerance:

1. Snap nearly coincident vertices of different zones together.
2. Fix T-junctions: insert a vertex that lies near another zone's edge, away from its endpoints, into that edge.
3. Remove self-intersections by reversing the path between two crossing edges. This preserves every vertex, and
   therefore the boundaries shared with neighbours.

Gaps and overlaps wider than the tolerance are left unchanged, since the layer does not say which zone they belong to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import aggregate_by, union_by_name
from zonesense.cluster.skew import lookup
from zonesense.functions import rings
from zonesense.geometry.joins import find_pairs_within_distance, join_bounding_boxes
from zonesense.geometry.measures import (
    polygon_areas,
    filter_usable_zones,
    explode_zone_rings,
)
from zonesense.geometry.planar import Rings

SNAP_TOLERANCE = 0.1

_RING_KEYS = ("gnd_id", "polygon_no", "ring_no")
_REPAIR_COUNT_COLUMNS = ("moved_vertices", "added_vertices", "removed_crossings")
_TILE_METRES = 100


def repair_layer(layer: DataFrame, tolerance: float = SNAP_TOLERANCE) -> DataFrame:
    """Return the repaired layer, with ``moved_vertices``, ``added_vertices`` and ``removed_crossings`` per zone.

    Output rings are closed and have no consecutive duplicate vertices. Exterior rings are clockwise and holes are
    counter-clockwise. Zero-area rings are dropped, and a zone with no remaining rings or an unusable input geometry
    gets a null geometry.
    """
    edges = materialize(_explode_edges(layer))
    snapped_edges = materialize(
        _snap_edges(edges, materialize(_find_snap_targets(edges, tolerance)))
    )
    vertices = snapped_edges.selectExpr(
        *_RING_KEYS, "at", "0D AS along", "x", "y", "moved"
    )
    zones = _assemble_zones(
        _assemble_rings(
            union_by_name([vertices, _find_t_junctions(snapped_edges, tolerance)])
        )
    )
    return (
        layer.select("code_7")
        .join(zones, "code_7", "left")
        .fillna(0, list(_REPAIR_COUNT_COLUMNS))
    )


def build_repair_report(layer: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return the repaired geometries as WKT for GIS tools, with each zone's repair counts and area before and after."""
    areas_before = polygon_areas(layer).selectExpr(
        "gnd_id AS code_7", "zone_area AS area_before"
    )
    return repaired.join(areas_before, "code_7").selectExpr(
        "code_7",
        *_REPAIR_COUNT_COLUMNS,
        "area_before",
        f"{rings.geometry_area('geometry')} AS area_after",
        f"{rings.to_wkt('geometry')} AS geometry_wkt",
    )


def _explode_edges(layer: DataFrame) -> DataFrame:
    """Return one row per edge of non-zero length, from ``(x, y)`` to ``(to_x, to_y)``, with its index ``at``."""
    next_vertex = rings.next_vertex("ring")
    edges_expr = f"transform(ring, (p, _i) -> struct(_i AS at, p.x AS x, p.y AS y, {next_vertex}.x AS to_x, {next_vertex}.y AS to_y))"
    return (
        explode_zone_rings(filter_usable_zones(layer))
        .selectExpr(*_RING_KEYS, f"inline({edges_expr})")
        .filter("x != to_x OR y != to_y")
    )


def _find_snap_targets(edges: DataFrame, tolerance: float) -> DataFrame:
    """Map each position ``(x, y)`` to be snapped to the nearest higher-ranked ``target`` that does not move itself.

    Positions are ranked by how many zones use them, so a misaligned zone snaps to its neighbours.
    """
    positions = aggregate_by(
        edges,
        ["x", "y"],
        "count(*) AS uses",
        "min(gnd_id) AS first_zone",
        "max(gnd_id) AS last_zone",
    )
    snap_candidates = materialize(
        find_pairs_within_distance(positions, tolerance)
        .filter(
            "least(a.first_zone, b.first_zone) < greatest(a.last_zone, b.last_zone)"
        )
        .filter("(a.uses, a.x, a.y) < (b.uses, b.x, b.y)")
        .selectExpr("a.x", "a.y", "b.x AS to_x", "b.y AS to_y")
    )
    movable_positions = snap_candidates.selectExpr("x AS to_x", "y AS to_y").distinct()
    return aggregate_by(
        lookup(snap_candidates, movable_positions, ["to_x", "to_y"], "left_anti"),
        ["x", "y"],
        "min(struct(hypot(to_x - x, to_y - y), to_x AS x, to_y AS y)) AS target",
    )


def _snap_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    with_targets = lookup(
        lookup(edges, targets, ["x", "y"]),
        targets.toDF("to_x", "to_y", "to_target"),
        ["to_x", "to_y"],
    )
    return with_targets.selectExpr(
        *_RING_KEYS,
        "at",
        *(
            f"coalesce({prefix}target.{axis}, {prefix}{axis}) AS {prefix}{axis}"
            for prefix in ("", "to_")
            for axis in "xy"
        ),
        "target IS NOT NULL AS moved",
    ).filter("x != to_x OR y != to_y")


def _find_t_junctions(edges: DataFrame, tolerance: float) -> DataFrame:
    """Return the vertices to insert, each with its distance ``along`` the edge. Only unshared edges are searched."""
    endpoints_expr = "array(struct(x, y), struct(to_x AS x, to_y AS y))"
    edge_counts = aggregate_by(
        edges.selectExpr(
            "*",
            f"array_min({endpoints_expr}) AS low",
            f"array_max({endpoints_expr}) AS high",
        ),
        ["low", "high"],
        "count(*) AS uses",
        *(
            f"min({name}) AS {name}"
            for name in (*_RING_KEYS, "at", "x", "y", "to_x", "to_y")
        ),
    )
    unshared_edges = materialize(
        edge_counts.filter("uses = 1").drop("low", "high", "uses")
    )
    buffered_edges = unshared_edges.selectExpr(
        "*",
        *(f"least({axis}, to_{axis}) - {tolerance}D AS min_{axis}" for axis in "xy"),
        *(f"greatest({axis}, to_{axis}) + {tolerance}D AS max_{axis}" for axis in "xy"),
    )
    vertices = unshared_edges.selectExpr(
        "gnd_id AS corner_zone", f"explode({endpoints_expr}) AS corner"
    ).selectExpr(
        "*",
        *(
            f"corner.{axis} AS {bound}_{axis}"
            for bound in ("min", "max")
            for axis in "xy"
        ),
    )
    length_expr = "hypot(to_x - x, to_y - y)"
    projections = join_bounding_boxes(
        buffered_edges, vertices, _TILE_METRES
    ).selectExpr(
        *_RING_KEYS,
        "at",
        "corner_zone",
        "corner.x AS corner_x",
        "corner.y AS corner_y",
        f"((corner.x - x) * (to_x - x) + (corner.y - y) * (to_y - y)) / {length_expr} AS ahead",
        f"((corner.y - y) * (to_x - x) - (corner.x - x) * (to_y - y)) / {length_expr} AS aside",
        f"{length_expr} AS length",
    )
    near_edge = projections.filter(
        f"abs(aside) <= {tolerance}D AND ahead > {tolerance}D AND length - ahead > {tolerance}D"
    )
    candidates = aggregate_by(
        near_edge,
        [*_RING_KEYS, "at", "corner_x", "corner_y"],
        "min(ahead) AS along",
        "bool_or(corner_zone = gnd_id) AS own",
    )
    return candidates.filter("NOT own").selectExpr(
        *_RING_KEYS, "at", "along", "corner_x AS x", "corner_y AS y"
    )


def _assemble_rings(vertices: DataFrame) -> DataFrame:
    """Collect vertices into ordered rings and remove self-intersections.

    Collecting is safe because each group is one ring, which already fit in a single value of the input.
    """
    rebuilt_rings = aggregate_by(
        vertices,
        _RING_KEYS,
        "sort_array(collect_list(struct(at, along, struct(x, y) AS vertex))).vertex AS ring",
        "count_if(moved) AS moved_vertices",
        "count_if(along > 0) AS added_vertices",
    )
    return rebuilt_rings.mapInArrow(
        _fix_self_intersections_in_batches,
        f"{rebuilt_rings.schema.toDDL()}, removed_crossings bigint",
    )


def _assemble_zones(zone_rings: DataFrame) -> DataFrame:
    count_aggs = [f"sum({name}) AS {name}" for name in _REPAIR_COUNT_COLUMNS]
    polygons = aggregate_by(
        zone_rings.repartition("gnd_id"),
        ["gnd_id", "polygon_no"],
        "CASE WHEN min(ring_no) = 1 THEN sort_array(collect_list(struct(ring_no, ring))).ring END AS polygon",
        *count_aggs,
    )
    sorted_polygons_expr = (
        "sort_array(collect_list(struct(polygon_no, polygon))).polygon"
    )
    zones = aggregate_by(
        polygons, ["gnd_id"], f"{sorted_polygons_expr} AS parts", *count_aggs
    )
    normalised = zones.selectExpr(
        "*", f"{rings.normalise_geometry('parts')} AS standard"
    )
    return normalised.selectExpr(
        "gnd_id AS code_7",
        "if(size(standard) > 0, standard, NULL) AS geometry",
        *_REPAIR_COUNT_COLUMNS,
    )


def _fix_self_intersections_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ring_batch = Rings.from_arrow(batch["ring"])
        reversal_counts = _fix_self_intersections(ring_batch)
        field_index = batch.schema.get_field_index("ring")
        repaired = batch.set_column(
            field_index,
            batch.schema.field(field_index),
            ring_batch.to_arrow().cast(batch["ring"].type),
        )
        yield repaired.append_column("removed_crossings", pa.array(reversal_counts))


def _fix_self_intersections(ring_batch: Rings) -> np.ndarray:
    """Remove self-intersections in place with 2-opt reversals, and return the number of reversals per ring.

    Each reversal shortens the ring, so the loop terminates. An intersection is left in place if reversing it would not
    shorten the ring at floating-point precision.
    """
    points = ring_batch.points
    reversal_counts = np.zeros(len(ring_batch.sizes), dtype=np.int64)
    pending_indices = np.arange(len(ring_batch.sizes))
    while len(pending_indices):
        pending_rings = ring_batch.take(pending_indices)
        crossings = pending_rings.crossings()
        has_crossing = crossings[:, 0] >= 0
        crossings += (ring_batch.starts[pending_indices] - pending_rings.starts)[
            :, None
        ]
        changed_indices = []
        for ring_index, (first, second) in zip(
            pending_indices[has_crossing], crossings[has_crossing]
        ):
            a, b, c, d = points[
                [first, first + 1, second, ring_batch.following[second]]
            ]
            if abs(a - c) + abs(b - d) < abs(a - b) + abs(c - d):
                points[first + 1 : second + 1] = points[second:first:-1].copy()
                changed_indices.append(ring_index)
        pending_indices = np.array(changed_indices, dtype=np.int64)
        reversal_counts[pending_indices] += 1
    return reversal_counts
