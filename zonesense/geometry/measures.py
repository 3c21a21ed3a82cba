"""Area, perimeter and bounding box calculations for zones, and ring validation."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from zonesense.functions import rings
from zonesense.geometry.planar import Rings


def filter_usable_zones(layer: DataFrame) -> DataFrame:
    """Return ``(gnd_id, geometry)`` for the zones whose geometry can be measured."""
    return layer.filter(rings.is_usable_geometry("geometry")).selectExpr(
        "code_7 AS gnd_id", "geometry"
    )


def explode_zone_rings(zones: DataFrame) -> DataFrame:
    """Explode the output of ``filter_usable_zones`` to one row per ring.

    ``polygon_no`` and ``ring_no`` are 1-based, so ring 1 is the exterior ring.
    """
    polygons = zones.selectExpr(
        "gnd_id", "posexplode(geometry) AS (polygon_at, polygon)"
    )
    return polygons.selectExpr(
        "gnd_id", "polygon_at", "posexplode(polygon) AS (ring_at, ring)"
    ).selectExpr(
        "gnd_id", "polygon_at + 1 AS polygon_no", "ring_at + 1 AS ring_no", "ring"
    )


def polygon_areas(layer: DataFrame) -> DataFrame:
    """Return each zone's area (excluding holes), perimeter, and polygon and hole counts; all null if unusable."""
    ring_lengths_expr = (
        f"transform(flatten(geometry), ring -> {rings.ring_length('ring')})"
    )
    return _nullify_unusable_geometries(layer).selectExpr(
        "code_7 AS gnd_id",
        f"{rings.geometry_area('geometry')} AS zone_area",
        f"{rings.array_sum(ring_lengths_expr)} AS perimeter",
        "array_size(geometry) AS polygon_count",
        f"{rings.hole_count('geometry')} AS hole_count",
    )


def layer_summary(layer: DataFrame) -> DataFrame:
    """Return each zone's polygon, hole and vertex counts, bounding box and area, to check a newly loaded layer."""
    return (
        _nullify_unusable_geometries(layer)
        .selectExpr("*", f"{rings.flatten_vertices('geometry')} AS points")
        .selectExpr(
            "code_7",
            "coalesce(array_size(geometry), 0) AS polygon_count",
            f"coalesce({rings.hole_count('geometry')}, 0) AS hole_count",
            "coalesce(array_size(points), 0) AS vertex_count",
            *rings.bounding_box("points"),
            f"{rings.geometry_area('geometry')} AS area",
        )
    )


def ring_faults(layer: DataFrame) -> DataFrame:
    """Validate rings and return one row per ring and fault: degenerate, open, doubled_vertex, reversed, self_crossing.

    A degenerate ring (fewer than three distinct vertices) reports no other fault. A geometry that cannot be measured
    reports the single fault ``unusable``, with ``polygon_no`` and ``ring_no`` set to 0.
    """
    polygons = _nullify_unusable_geometries(layer).selectExpr(
        "code_7", "posexplode_outer(geometry) AS (polygon_at, polygon)"
    )
    exploded_rings = polygons.selectExpr(
        "code_7", "polygon_at", "posexplode_outer(polygon) AS (ring_at, ring)"
    )
    checked_rings = exploded_rings.withColumns(
        {
            "others": F.expr("filter(ring, p -> p != ring[0])"),
            "crosses": _is_self_intersecting("ring"),
        }
    )
    faults_expr = f"""CASE WHEN polygon_at IS NULL THEN array('unusable')
        WHEN NOT exists(others, p -> p != others[0]) THEN array('degenerate')
        WHEN ring IS NOT NULL THEN array(
            CASE WHEN ring[0] != element_at(ring, -1) THEN 'open' END,
            CASE WHEN size(filter(ring, (p, at) -> p = get(ring, at + 1))) > 0 THEN 'doubled_vertex' END,
            CASE WHEN if(ring_at = 0, 1, -1) * {rings.signed_area('ring')} > 0 THEN 'reversed' END,
            CASE WHEN crosses THEN 'self_crossing' END)
        END"""
    return checked_rings.selectExpr(
        "code_7",
        "coalesce(polygon_at + 1, 0) AS polygon_no",
        "coalesce(ring_at + 1, 0) AS ring_no",
        f"explode({faults_expr}) AS fault",
    ).filter("fault IS NOT NULL")


@F.arrow_udf(BooleanType())
def _is_self_intersecting(ring: pa.Array) -> pa.Array:
    return pa.array(Rings.from_arrow(ring).crossings()[:, 0] >= 0)


def _nullify_unusable_geometries(layer: DataFrame) -> DataFrame:
    return layer.selectExpr(
        "code_7",
        f"CASE WHEN {rings.is_usable_geometry('geometry')} THEN geometry END AS geometry",
    )
