"""Spatial overlay of zones with tower service areas and tower positions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.concurrency import run_concurrently
from zonesense.cluster.frames import aggregate_by, union_by_name
from zonesense.functions import rings
from zonesense.functions.zones import province
from zonesense.geometry.joins import join_bounding_boxes
from zonesense.geometry.measures import explode_zone_rings
from zonesense.geometry.planar import Rings

# In square metres. Smaller overlaps are treated as boundaries that only touch.
MIN_OVERLAP_AREA = 1.0

_TILE_METRES = 4000
_MAX_PIECE_VERTICES = 64


def overlay_areas(zones: DataFrame, service_areas: DataFrame) -> DataFrame:
    """Return ``intersection_area`` for each zone and tower service area that overlap by at least ``MIN_OVERLAP_AREA``.

    Signed areas are additive, so concave zones, holes and self-intersecting rings need no special handling: each ring
    piece is clipped against every nearby convex service area, and the results are summed.
    """
    cells = service_areas.selectExpr(
        "tower_id", "boundary", *rings.bounding_box("boundary")
    )
    candidate_pairs = join_bounding_boxes(
        materialize(_split_rings_into_pieces(zones)), cells, _TILE_METRES
    )
    clipped = candidate_pairs.withColumn(
        "area", _intersection_area("piece", "boundary")
    )
    overlaps = aggregate_by(
        clipped, ["gnd_id", "tower_id"], "sum(sign * area) AS intersection_area"
    )
    return overlaps.filter(f"intersection_area >= {MIN_OVERLAP_AREA}")


def towers_in_zones(towers: DataFrame, zones: DataFrame) -> DataFrame:
    """Return, per tower, the number of zones containing it, and the smallest of their ids with its province.

    A zone contains a point that lies on one of its rings, or inside an exterior ring and outside its holes by the
    even-odd rule.
    """
    points = towers.selectExpr(
        "tower_id", "x", "y", "x AS min_x", "y AS min_y", "x AS max_x", "y AS max_y"
    )
    points, paths = run_concurrently(
        towers.sparkSession,
        lambda: materialize(points),
        lambda: materialize(_split_rings_into_paths(zones)),
    )
    ray_tests = join_bounding_boxes(points, paths, _TILE_METRES).selectExpr(
        "tower_id",
        "gnd_id",
        "polygon_no",
        "ring_no",
        f"{rings.is_point_on_path('stretch', 'x', 'y')} AS on_ring",
        f"{rings.count_ray_crossings('stretch', 'x', 'y')} AS crossings",
    )
    pair_keys = ["tower_id", "gnd_id"]
    by_ring = aggregate_by(
        ray_tests.repartition(*pair_keys),
        [*pair_keys, "polygon_no", "ring_no"],
        "bool_or(on_ring) AS on_ring",
        "sum(crossings) % 2 = 1 AS inside",
    )
    by_polygon = aggregate_by(
        by_ring,
        [*pair_keys, "polygon_no"],
        "bool_or(on_ring) OR max(CASE WHEN inside THEN ring_no END) = 1 AS holds",
    )
    return aggregate_by(
        union_by_name(
            [
                points.select("tower_id"),
                by_polygon.filter("holds").select(pair_keys).distinct(),
            ]
        ),
        ["tower_id"],
        "min(gnd_id) AS gnd_id",
        f"{province('min(gnd_id)')} AS province",
        "int(count(gnd_id)) AS zone_count",
    )


def _split_rings_into_paths(zones: DataFrame) -> DataFrame:
    """Split rings into short open paths, each with its bounding box extended west to the ring's ``min_x``.

    A ray cast east from a tower is then tested only against the few paths that span its y coordinate, rather than an
    entire coastline.
    """
    closed_rings = (
        explode_zone_rings(zones)
        .filter("size(ring) > 0")
        .selectExpr(
            "*", "array_append(ring, ring[0]) AS path", "array_min(ring.x) AS min_x"
        )
    )
    starts_expr = f"sequence(1, size(ring), {_MAX_PIECE_VERTICES})"
    paths = closed_rings.selectExpr(
        "gnd_id",
        "polygon_no",
        "ring_no",
        "min_x",
        f"explode(transform({starts_expr}, first -> slice(path, first, {_MAX_PIECE_VERTICES + 1}))) AS stretch",
    )
    return paths.selectExpr(
        "*",
        "array_min(stretch.y) AS min_y",
        "array_max(stretch.x) AS max_x",
        "array_max(stretch.y) AS max_y",
    )


def _split_rings_into_pieces(zones: DataFrame) -> DataFrame:
    """Split rings into short pieces, with a ``sign`` that makes exterior rings add area and holes subtract it.

    A long ring is decomposed into paths, each closed by a chord, plus the ring formed by those chords. Each service
    area then joins only to the nearby paths of a long coastline.
    """
    signed_rings = explode_zone_rings(zones).selectExpr(
        "gnd_id",
        "ring",
        f"if(ring_no = 1, 1, -1) * signum({rings.signed_area('ring')}) AS sign",
        f"greatest({_MAX_PIECE_VERTICES}, int(sqrt(size(ring)))) AS stride",
    )
    paths_expr = "transform(sequence(1, size(ring) - 1, stride), first -> slice(ring, first, stride + 1))"
    chords_expr = "filter(ring, (p, at) -> at % stride = 0 OR at = size(ring) - 1)"
    pieces = signed_rings.filter("size(ring) >= 3").selectExpr(
        "gnd_id",
        "sign",
        f"explode(if(size(ring) <= stride, array(ring), array_append({paths_expr}, {chords_expr}))) AS piece",
    )
    return pieces.selectExpr("*", *rings.bounding_box("piece"))


@F.arrow_udf(DoubleType())
def _intersection_area(piece: pa.Array, boundary: pa.Array) -> pa.Array:
    return pa.array(Rings.from_arrow(piece).areas_inside(Rings.from_arrow(boundary)))
