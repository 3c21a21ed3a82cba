"""SQL expressions for polygon geometries.

A ring is an array of ``struct<x, y>`` vertices, a polygon is an exterior ring followed by its holes, and a geometry is
an array of polygons. A ring that does not end on its first vertex is implicitly closed.
"""

from __future__ import annotations

from zonesense.functions.numeric import is_finite

RING_TYPE = "array<struct<x: double, y: double>>"


def array_sum(values: str) -> str:
    """Sum a numeric array as a double."""
    return f"aggregate({values}, 0D, (_sum, _value) -> _sum + _value)"


def flatten_vertices(geometry: str) -> str:
    """Flatten a geometry into one array of vertices; null if any polygon or ring is null."""
    return f"flatten(flatten({geometry}))"


def is_usable_geometry(geometry: str) -> str:
    """Check that a geometry has at least one vertex and no null or non-finite values at any level. Never null."""
    vertices = flatten_vertices(geometry)
    all_finite = (
        f"forall({vertices}, _p -> {is_finite('_p.x')} AND {is_finite('_p.y')})"
    )
    return f"coalesce(size({vertices}) > 0 AND {all_finite}, false)"


def bounding_box(vertices: str) -> list[str]:
    """Return the ``min_x``, ``min_y``, ``max_x`` and ``max_y`` column expressions for an array of vertices."""
    return [
        f"array_{bound}({vertices}.{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in "xy"
    ]


def next_vertex(ring: str, index: str = "_i") -> str:
    """Return the vertex after the 0-based ``index``, wrapping around at the end of the ring."""
    return f"{ring}[({index} + 1) % size({ring})]"


def signed_area(ring: str) -> str:
    """Return the signed area by the shoelace formula, positive for a counter-clockwise ring."""
    return f"({_sum_over_edges(ring, _fan_cross_product(ring))} / 2)"


def ring_length(ring: str) -> str:
    """Return the perimeter of a ring."""
    edge_end = next_vertex(ring)
    return _sum_over_edges(ring, f"hypot({edge_end}.x - _p.x, {edge_end}.y - _p.y)")


def centroid(ring: str, axis: str) -> str:
    """Return the ``x`` or ``y`` coordinate of the centroid of the area enclosed by a ring."""
    origin = f"{ring}[0].{axis}"
    moment = _sum_over_edges(
        ring,
        f"{_fan_cross_product(ring)} * (_p.{axis} + {next_vertex(ring)}.{axis} - 2 * {origin})",
    )
    return f"({origin} + try_divide({moment}, 6 * {signed_area(ring)}))"


def geometry_area(geometry: str) -> str:
    """Return the area of all exterior rings minus that of all holes, regardless of winding order."""
    ring_areas = f"transform(_polygon, (_ring, _no) -> if(_no = 0, 1, -1) * abs({signed_area('_ring')}))"
    return array_sum(f"transform({geometry}, _polygon -> {array_sum(ring_areas)})")


def hole_count(geometry: str) -> str:
    """Count the interior rings of all polygons in a geometry."""
    return f"aggregate({geometry}, 0, (_count, _polygon) -> _count + greatest(size(_polygon) - 1, 0))"


def is_point_on_path(path: str, x: str, y: str) -> str:
    """Check whether a point lies on an open path of vertices."""
    edge_end = f"get({path}, _i + 1)"
    in_edge_bbox = f"(_p.x - {x}) * ({edge_end}.x - {x}) <= 0 AND (_p.y - {y}) * ({edge_end}.y - {y}) <= 0"
    return f"size(filter({path}, (_p, _i) -> {in_edge_bbox} AND {_point_orientation(edge_end, x, y)} = 0)) > 0"


def count_ray_crossings(path: str, x: str, y: str) -> str:
    """Count how many times an open path crosses a ray cast east from a point."""
    edge_end = f"get({path}, _i + 1)"
    crosses_ray = f"(_p.y > {y}) != ({edge_end}.y > {y}) AND ({_point_orientation(edge_end, x, y)} > 0) = ({edge_end}.y > _p.y)"
    return f"size(filter({path}, (_p, _i) -> {crosses_ray}))"


def normalise_geometry(geometry: str, min_area: float = 0.01) -> str:
    """Close the rings of a usable geometry and orient exterior rings clockwise and holes counter-clockwise.

    Rings smaller than ``min_area`` have no reliable orientation and are dropped. Dropping an exterior ring also drops
    its holes.
    """
    rings_with_area = f"transform(_polygon, _ring -> named_struct('ring', _ring, 'area', {signed_area('_ring')}))"
    has_exterior = f"abs(get(_rings, 0).area) >= {min_area}D"
    polygons = f"filter(transform({geometry}, _polygon -> {rings_with_area}), _rings -> {has_exterior})"
    closed_ring = "if(_r.ring[0] = element_at(_r.ring, -1), _r.ring, array_append(_r.ring, _r.ring[0]))"
    oriented_ring = (
        f"if((_r.area < 0) = (_no = 0), {closed_ring}, reverse({closed_ring}))"
    )
    rings = f"transform(filter(_rings, _r -> abs(_r.area) >= {min_area}D), (_r, _no) -> {oriented_ring})"
    return f"transform({polygons}, _rings -> {rings})"


def to_wkt(geometry: str) -> str:
    """Format a geometry as WKT, ``MULTIPOLYGON (((x y, ...)))``, for GIS tools."""

    def format_list(items: str, lambda_var: str, item_expr: str) -> str:
        return f"concat('(', array_join(transform({items}, {lambda_var} -> {item_expr}), ', '), ')')"

    ring_wkt = format_list("_ring", "_p", "concat(_p.x, ' ', _p.y)")
    return f"concat('MULTIPOLYGON ', {format_list(geometry, '_polygon', format_list('_polygon', '_ring', ring_wkt))})"


def _sum_over_edges(ring: str, term: str) -> str:
    return array_sum(f"transform({ring}, (_p, _i) -> {term})")


def _fan_cross_product(ring: str) -> str:
    """Return twice the signed area between an edge and the first vertex. A distant origin would lose precision."""
    origin, edge_end = f"{ring}[0]", next_vertex(ring)
    return f"((_p.x - {origin}.x) * ({edge_end}.y - {origin}.y) - (_p.y - {origin}.y) * ({edge_end}.x - {origin}.x))"


def _point_orientation(edge_end: str, x: str, y: str) -> str:
    """Return a cross product that is positive if a point is to the left of an edge and 0 if it is collinear."""
    return (
        f"(({edge_end}.x - _p.x) * ({y} - _p.y) - ({edge_end}.y - _p.y) * ({x} - _p.x))"
    )
