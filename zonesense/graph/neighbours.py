"""Zone contiguity, spatial weights and spatial lags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonesense.cluster.frames import aggregate_by
from zonesense.cluster.skew import lookup, with_group_totals
from zonesense.functions.numeric import is_finite
from zonesense.geometry.joins import find_pairs_within_distance
from zonesense.graph.blocks import BlockedGraph

# A graph already partitioned into blocks gives the same results as its edge list, with less shuffling.
Edges = DataFrame | BlockedGraph

# Vertices within this distance, in metres, are treated as the same point to absorb floating-point error.
VERTEX_TOLERANCE = 1.5e-8
# Side length, in metres, of the grid tiles used to order edges spatially.
_PLACE_TILE_SIZE = 512


def queen_neighbours(layer: DataFrame, snap: float = VERTEX_TOLERANCE) -> DataFrame:
    """Return the edges between zones whose boundaries share a vertex. Invalid rings are included."""
    return queen_neighbours_with_place(layer, snap).drop("place")


def queen_neighbours_with_place(
    layer: DataFrame, snap: float = VERTEX_TOLERANCE
) -> DataFrame:
    """Return ``queen_neighbours`` with ``place``, the Z-order key of the tile where the two zones touch.

    A range of keys covers a compact region.
    """
    points_expr = (
        "sort_array(flatten(array_compact(flatten(array_compact(geometry))))) AS points"
    )
    distinct_points_expr = "filter(points, (p, at) -> NOT p <=> get(points, at - 1))"
    vertices = (
        layer.selectExpr("code_7", points_expr)
        .selectExpr("code_7", f"inline({distinct_points_expr})")
        .filter(f"{is_finite('x')} AND {is_finite('y')}")
    )
    shared_vertices = find_pairs_within_distance(vertices, snap).filter(
        "a.code_7 < b.code_7"
    )
    # Parsing binary digits as base 4 spaces the bits out, so the two axes interleave into a Z-order key.
    x_bits, y_bits = (
        f"bigint(conv(bin(floor(a.{axis} / {_PLACE_TILE_SIZE}) & 65535), 4, 10))"
        for axis in "xy"
    )
    adjacent_pairs = shared_vertices.selectExpr(
        "a.code_7 AS low", "b.code_7 AS high", f"{x_bits} + 2 * {y_bits} AS place"
    )
    undirected_edges = aggregate_by(
        adjacent_pairs, ["low", "high"], "min(place) AS place"
    )
    return undirected_edges.selectExpr(
        "stack(2, low, high, high, low) AS (src, dst)", "place"
    )


def filter_edges_to_zones(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the edges whose endpoints both match a ``gnd_id`` in ``zones``."""
    for endpoint in ("dst", "src"):
        edges = lookup(
            edges, zones.selectExpr(f"gnd_id AS {endpoint}"), [endpoint], "left_semi"
        )
    return edges


def join_edges_to_endpoints(edges: Edges, **endpoints: DataFrame) -> DataFrame:
    """Inner-join the edges to each DataFrame, matching its ``gnd_id`` to the named endpoint (``src`` or ``dst``)."""
    if isinstance(edges, BlockedGraph):
        return edges.joined(**endpoints)
    for endpoint, zones in endpoints.items():
        edges = lookup(
            edges, zones.withColumnRenamed("gnd_id", endpoint), [endpoint], "inner"
        )
    return edges


def placement(edges: Edges, zones: DataFrame) -> list[str]:
    """Return the columns of ``zones`` that, if retained, let ``join_edges_to_endpoints`` skip the block lookup."""
    return edges.placement(zones) if isinstance(edges, BlockedGraph) else []


def spatial_weights(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-zero entries of W: each edge with the ``neighbour_count`` of its ``src`` and its ``weight``."""
    edges_with_counts = with_group_totals(
        edges, [*by, "src"], spread_by="dst", neighbour_count="count(*)"
    )
    return edges_with_counts.selectExpr("*", "1 / neighbour_count AS weight")


def with_spatial_lags(
    zones: DataFrame, edges: Edges, columns: Sequence[str], isolated: str = "0D"
) -> DataFrame:
    """Add ``neighbour_count`` and ``lag_<column>``, the column's mean over the neighbours that are in ``zones``.

    The lag is W times the column, with W row-standardised over these zones. Nulls are ignored, and the lag defaults to
    ``isolated`` when there are no values to average. ``zones`` is read twice.
    """
    neighbours = join_edges_to_endpoints(
        edges, dst=zones.selectExpr("gnd_id", *columns, *placement(edges, zones))
    )
    means = aggregate_by(
        neighbours.withColumnRenamed("src", "gnd_id"),
        ["gnd_id"],
        "count(*) AS _neighbours",
        *(f"avg({name}) AS _mean_{name}" for name in columns),
    )
    return zones.join(means, "gnd_id", "left").selectExpr(
        *(name for name in zones.columns if name != "neighbour_count"),
        "coalesce(_neighbours, 0) AS neighbour_count",
        *(f"coalesce(_mean_{name}, {isolated}) AS lag_{name}" for name in columns),
    )
