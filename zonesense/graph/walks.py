"""Exact traces of low powers of W, computed by counting closed walks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import aggregate_by, union_by_name
from zonesense.cluster.skew import lookup


def weight_traces(edges: DataFrame) -> DataFrame:
    """Return ``tr(W^k)`` and the number of closed walks of length k, for k from 1 to 4.

    The weight of a closed walk is the product of 1 / degree over its vertices. A walk either backtracks, which
    per-zone aggregates cover, or follows a triangle or a 4-cycle. Cycles are enumerated from their highest-degree
    vertex (Chiba and Nishizeki 1985), which avoids generating all pairs of a hub's neighbours.
    """
    edges_with_degrees = materialize(_with_degrees(edges))
    total_exprs = (
        f"struct({k} AS k, coalesce(sum(trace_{k}), 0D) AS trace, coalesce(sum(walks_{k}), 0) AS closed_walks)"
        for k in (2, 3, 4)
    )
    report_expr = f"array(struct(1 AS k, 0D AS trace, 0L AS closed_walks), {', '.join(total_exprs)}) AS report"
    return (
        union_by_name(
            [
                _sum_backtracking_walks(edges_with_degrees),
                _sum_cycle_walks(edges_with_degrees),
            ]
        )
        .selectExpr(report_expr)
        .selectExpr("inline(report)")
    )


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Add ``src_degree`` and ``dst_degree`` to each edge. ``edges`` is read twice."""
    degrees = aggregate_by(edges, ["src"], "count(*) AS degree")
    for endpoint in ("dst", "src"):
        edges = lookup(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint], "inner"
        )
    return edges


def _sum_backtracking_walks(edges: DataFrame) -> DataFrame:
    """Return each zone's contribution to the weights and counts of backtracking walks of length 2 and 4."""
    zone_totals = aggregate_by(
        edges.selectExpr("src", "1 / src_degree / dst_degree AS weight"),
        ["src"],
        "count(*) AS degree",
        "sum(weight) AS returns",
        "sum(weight * weight) AS repeats",
    )
    return zone_totals.selectExpr(
        "returns AS trace_2",
        "degree AS walks_2",
        "2 * returns * returns - repeats AS trace_4",
        "2 * degree * degree - degree AS walks_4",
    )


def _sum_cycle_walks(edges: DataFrame) -> DataFrame:
    """Sum the walks around triangles and 4-cycles, grouped by highest-degree vertex and two-hop endpoint."""
    oriented_edges = edges.filter(
        "src_degree > dst_degree OR (src_degree = dst_degree AND src > dst)"
    )
    first_hops = oriented_edges.selectExpr(
        "src AS top", "src_degree AS top_degree", "dst AS src"
    )
    two_hop_paths = (
        first_hops.join(edges, "src")
        .filter("top_degree > dst_degree OR (top_degree = dst_degree AND top > dst)")
        .selectExpr(
            "top",
            "dst",
            "1 / top_degree / dst_degree AS ends",
            "1 / src_degree AS middle",
        )
    )
    # An edge between the endpoints closes each path into a triangle, and any two paths between them form a 4-cycle.
    pair_totals = aggregate_by(
        union_by_name(
            [
                two_hop_paths,
                oriented_edges.selectExpr("src AS top", "dst", "1 AS direct"),
            ]
        ),
        ["top", "dst"],
        "max(ends) AS ends",
        "count(direct) AS direct",
        "count(middle) AS paths",
        "sum(middle) AS middles",
        "sum(middle * middle) AS same_middles",
    )
    return pair_totals.selectExpr(
        "3 * direct * ends * middles AS trace_3",
        "3 * direct * paths AS walks_3",
        "4 * ends * (middles * middles - same_middles) AS trace_4",
        "4 * paths * (paths - 1) AS walks_4",
    )
