"""Tests that compare geometry operations with brute-force Python implementations on edge-case layouts."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_data_folder,
    run_reference_sql,
    create_dataframe,
    make_ring,
    make_square,
)
from zonesense.cluster import skew
from zonesense.functions.geodesy import with_lat_lon, with_utm
from zonesense.geometry import grid, joins, measures, overlay, repair, voronoi
from zonesense.graph.neighbours import queen_neighbours
from zonesense.plans import mapping
from zonesense.queries import maps
from zonesense.sources import schemas


def get_ring_edges(points: list[complex]) -> list[tuple[complex, complex]]:
    return list(zip(points, points[1:] + points[:1]))


def cross_product(a: complex, b: complex, c: complex) -> float:
    return ((b - a).conjugate() * (c - a)).imag


def shoelace_area(points: list[complex]) -> float:
    return sum(cross_product(points[0], a, b) for a, b in get_ring_edges(points)) / 2


def clip_to_voronoi_cell(
    points: list[complex], site: complex, sites: list[complex]
) -> list[complex]:
    """Clip a ring to the Voronoi cell of ``site``, the region closer to it than to any other site."""
    for other_site in set(sites) - {site}:
        clipped = []
        for a, b in get_ring_edges(points):
            offset_a, offset_b = (
                ((p - (site + other_site) / 2) * (other_site - site).conjugate()).real
                for p in (a, b)
            )
            clipped += [a] if offset_a <= 0 else []
            clipped += (
                [a + (b - a) * offset_a / (offset_a - offset_b)]
                if offset_a * offset_b < 0
                else []
            )
        points = clipped
    return points


def get_square_centres(squares) -> list[complex]:
    return [complex(1000 * x + 500, 1000 * y + 500) for x, y in sorted(set(squares))]


def create_towers_df(spark, sites: list[complex]):
    return create_dataframe(
        spark,
        [(str(i), site.real, site.imag) for i, site in enumerate(sites)],
        "tower_id string, x double, y double",
    )


def create_layer_df(spark, geometries: dict):
    return create_dataframe(spark, geometries.items(), schemas.ZONE_POLYGONS)


def generate_random_points(seed: int, count: int, span: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(-span, span), rng.randrange(-span, span)) for _ in range(count)
    ]


def test_utm_projection_matches_known_points_and_round_trips(spark):
    rows = [
        (0, 0.0, 81.0),
        (1, 0.0, 84.0),
        (2, 45.0, 81.0),
        (3, 84.0, 66.0),
        (4, 1.5, 96.0),
    ]
    projected = with_utm(
        create_dataframe(spark, rows, "id int, latitude double, longitude double"), 44
    ).select("id", "x", "y")
    utm_coords = collect_by_key(projected)
    assert [*utm_coords[0], *utm_coords[1], *utm_coords[2]] == pytest.approx(
        [500000, 0, 833978.557, 0, 500000, 4982950.400], abs=1e-3
    )
    round_tripped = with_lat_lon(projected, 44).drop("x", "y")
    assert collect_by_key(round_tripped) == {
        point_id: pytest.approx(tuple(lat_lon), abs=1e-9) for point_id, *lat_lon in rows
    }


def test_cells_in_same_grid_square_share_tower(spark):
    sites = [
        ("a", 0.001, 81.001),
        ("a", 0.001, 81.001),
        ("b", 0.002, 81.002),
        ("b", 0.0, 76.0),
        ("c", 81.0, 0.1),
        ("d", None, 81.0),
    ]
    towers = grid.grid_towers(
        grid.grid_cells(create_dataframe(spark, sites, schemas.CELL_SITES))
    )
    assert collect_by_key(towers.select("tower_id", "x", "y", "cell_count")) == {
        "500_0": (500500, 500, 2),
        "-58_0": (-57500, 500, 1),
    }


TOWER_LAYOUTS = {
    "alone": [(3, 4)],
    "on a line": [(x, x) for x in (0, 1, 2, 30, 400)],
    "on a circle": [
        (x, y) for x, y in product(range(-65, 66), repeat=2) if x * x + y * y == 65 * 65
    ],
    "town, country and outposts": [
        *product(range(7), repeat=2),
        *generate_random_points(1, 60, 40),
        *generate_random_points(2, 8, 900),
    ],
}


@pytest.mark.parametrize("layout", TOWER_LAYOUTS)
def test_service_areas_match_brute_force(spark, layout):
    sites = get_square_centres(TOWER_LAYOUTS[layout])
    xs = [-7000, *(site.real + offset for site in sites for offset in (-500, 500))]
    ys = [-3000, *(site.imag + offset for site in sites for offset in (-500, 500))]
    bbox = [
        complex(min(xs), min(ys)),
        complex(max(xs), min(ys)),
        complex(max(xs), max(ys)),
        complex(min(xs), max(ys)),
    ]
    zones = measures.filter_usable_zones(
        create_layer_df(
            spark,
            {1: [[make_square(-7000, -3000, 10)]], 2: [[make_ring((1e9, math.nan))]]},
        )
    )
    actual = collect_by_key(
        voronoi.measure_service_areas(
            voronoi.service_areas(create_towers_df(spark, sites), zones)
        )
    )
    assert len(actual) == len(sites)
    for i, site in enumerate(sites):
        cell = clip_to_voronoi_cell(bbox, site, sites)
        centroid = sum(
            cross_product(site, a, b) * (site + a + b) for a, b in get_ring_edges(cell)
        ) / (6 * shoelace_area(cell))
        expected = (
            shoelace_area(cell),
            sum(abs(b - a) for a, b in get_ring_edges(cell)),
            centroid.real,
            centroid.imag,
        )
        assert actual[str(i)] == pytest.approx(expected, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("far", [(2e13, 0), (-3e19, 7e40)])
def test_outlier_vertex_expands_bounding_box_without_local_precision_loss(spark, far):
    sites = get_square_centres(
        [
            *product(range(3), repeat=2),
            (3, 3),
            (4, 4),
            *generate_random_points(4, 20, 9),
        ]
    )
    zone_ring = [-8000 - 8000j, 8000 - 8000j, 8000 + 8000j, -8000 + 8000j]
    zones = measures.filter_usable_zones(
        create_layer_df(
            spark, {1: [[make_square(-8000, -8000, 16_000)]], 2: [[make_ring(far)]]}
        )
    )
    cells = voronoi.service_areas(create_towers_df(spark, sites), zones)
    points = np.array(
        [
            complex(*far),
            *zone_ring,
            *(site + offset * (1 + 1j) for site in sites for offset in (-500, 500)),
        ]
    )
    total_area = voronoi.measure_service_areas(cells).selectExpr("sum(area)").first()[0]
    assert total_area == pytest.approx(
        np.ptp(points.real) * np.ptp(points.imag), rel=1e-9
    )
    overlap_areas = {
        str(i): shoelace_area(clip_to_voronoi_cell(zone_ring, site, sites))
        for i, site in enumerate(sites)
    }
    expected = {
        (1, tower): pytest.approx((area,), rel=1e-8)
        for tower, area in overlap_areas.items()
        if area >= 1
    }
    assert collect_by_key(overlay.overlay_areas(zones, cells), 2) == expected


def test_vertices_near_double_limits_do_not_affect_other_zones(spark):
    extreme_ring = make_ring((-1.7e308, -1.7e308), (1.7e308, 1.7e308))
    towers = create_towers_df(spark, [5 + 7j])
    zones = measures.filter_usable_zones(
        create_layer_df(spark, {1: [[make_square(0, 0, 10)]], 2: [[extreme_ring]]})
    )
    assert collect_by_key(
        overlay.overlay_areas(zones, voronoi.service_areas(towers, zones)), 2
    ) == {(1, "0"): (100,)}
    assert overlay.towers_in_zones(towers, zones).first().gnd_id == 1


def test_overlay_matches_brute_force(spark):
    sites = get_square_centres([*generate_random_points(3, 25, 6), (300, 200)])
    concave_ring = [
        (3000 + 1500 * math.sin(9 * angle)) * complex(math.cos(angle), math.sin(angle))
        for angle in np.linspace(0, 6.2, 322)
    ]
    geometries = {
        1: [
            [
                make_ring(*((point.real, point.imag) for point in concave_ring)),
                make_square(-400, -400, 900),
            ]
        ],
        2: [
            [make_square(-5000, 1000, 1000)[:-1]],
            [make_square(4000, -6000, 2500)[::-1]],
        ],
        3: [[make_ring((0, 0), (5000, 4000), (5000, 0), (0, 2000))]],
        4: [[make_square(-200_000, -200_000, 700_000)]],
        5: [[make_ring((0, 0), (4000, 4000), (0, 0))]],
        6: [[make_ring((0, 0), (4000, 4000), (4000, 0), (0, 4000))]],
    }
    zones = measures.filter_usable_zones(create_layer_df(spark, geometries))
    expected = {}
    for (zone, polygons), (i, site) in product(geometries.items(), enumerate(sites)):
        overlap_area = 0
        for ring_index, points in (
            entry for polygon in polygons for entry in enumerate(polygon)
        ):
            points = [complex(point["x"], point["y"]) for point in points]
            overlap_area += (
                (-1 if ring_index else 1)
                * np.sign(shoelace_area(points))
                * shoelace_area(clip_to_voronoi_cell(points, site, sites))
            )
        if overlap_area >= 1:
            expected[zone, str(i)] = pytest.approx((overlap_area,), rel=1e-8)
    assert (
        collect_by_key(
            overlay.overlay_areas(
                zones, voronoi.service_areas(create_towers_df(spark, sites), zones)
            ),
            2,
        )
        == expected
    )


def test_towers_in_zones_handles_holes_enclaves_and_boundaries(spark):
    geometries = {
        31: [
            [
                make_square(0, 0, 100),
                make_square(10, 10, 20),
                make_square(50, 50, 20)[:-1],
            ]
        ],
        42: [[make_square(50, 50, 20)[::-1]], [make_square(1e5, 1e5, 9e5)]],
        20: [[make_ring((100, 0), (200, 100), (200, 0), (100, 100))]],
    }
    expected = {
        5 + 10j: (31, "3", 1),
        20 + 20j: (None, None, 0),
        60 + 60j: (42, "4", 1),
        60 + 50j: (31, "3", 2),
        100 + 100j: (20, "2", 2),
        175 + 75j: (20, "2", 1),
        150 + 90j: (None, None, 0),
        5e5 + 5e5j: (42, "4", 1),
    }
    actual = overlay.towers_in_zones(
        create_towers_df(spark, list(expected)),
        measures.filter_usable_zones(create_layer_df(spark, geometries)),
    )
    assert collect_by_key(actual) == {
        str(i): values for i, values in enumerate(expected.values())
    }


def test_towers_in_zones_handles_boundary_with_many_segments(spark):
    comb_vertices = [
        point
        for x in range(0, 2000, 20)
        for point in ((x, 10), (x, 90), (x + 10, 90), (x + 10, 10))
    ]
    zones = measures.filter_usable_zones(
        create_layer_df(spark, {7: [[make_ring(*comb_vertices, (1990, 0), (0, 0))]]})
    )
    sites = [complex(x, y) for x in range(-5, 2005, 10) for y in (5, 10, 50, 90, 95)]
    actual = collect_by_key(
        overlay.towers_in_zones(create_towers_df(spark, sites), zones).select(
            "tower_id", "zone_count"
        )
    )
    inside_flags = (
        0 < site.real < 1990 and site.imag <= (90 if site.real % 20 < 10 else 10)
        for site in sites
    )
    assert actual == {
        str(i): (int(is_inside),) for i, is_inside in enumerate(inside_flags)
    }


def test_bounding_box_join_returns_each_pair_once_for_mixed_box_sizes(spark):
    rng = random.Random(5)

    def generate_boxes() -> list[tuple]:
        corners = [(rng.uniform(-300, 300), rng.uniform(-300, 300)) for _ in range(80)]
        return [
            (i, x, y, x + 10 ** rng.uniform(-1, 5), y + 10 ** rng.uniform(-1, 3))
            for i, (x, y) in enumerate(corners)
        ]

    left = generate_boxes()
    right = generate_boxes()
    bbox_schema = "min_x double, min_y double, max_x double, max_y double"
    pairs = joins.join_bounding_boxes(
        create_dataframe(spark, left, f"a int, {bbox_schema}"),
        create_dataframe(spark, right, f"b int, {bbox_schema}"),
        tile=2,
    )
    expected = {
        (a[0], b[0])
        for a, b in product(left, right)
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    }
    assert collect_by_key(pairs, 2).keys() == expected


def test_large_bounding_box_does_not_cause_join_key_skew(spark):
    bbox_schema = "min_x double, min_y double, max_x double, max_y double"
    small_boxes = create_dataframe(
        spark,
        [(i, 3.0 * i, 0.5, 3.0 * i + 1, 1.0) for i in range(600)],
        f"a int, {bbox_schema}",
    )
    mixed_boxes = create_dataframe(
        spark,
        [(0, 0.0, 0.0, 1e8, 1e8), (1, 0.0, 0.0, 1.0, 1.0)],
        f"b int, {bbox_schema}",
    )
    for side in joins.tile_join_sides(small_boxes, mixed_boxes, tile=2):
        assert (
            side.groupBy(*joins.TILE_COLUMNS, "_slice")
            .count()
            .selectExpr("max(count)")
            .first()[0]
            <= 3 * skew.SLICE_ROWS
        )
    assert collect_by_key(
        joins.join_bounding_boxes(small_boxes, mixed_boxes, tile=2), 2
    ).keys() == {(0, 1), *product(range(600), [0])}


def test_repair_snaps_and_inserts_vertices_and_removes_self_intersections(spark):
    geometries = {
        1: [[make_square(0, 0, 10)]],
        2: [[make_square(10.03, 0.04, 10)]],
        3: [[make_ring((0, 10), (10, 20), (0, 20), (10, 10), (10, 10))]],
        4: [
            [make_square(2, -2.97, 3)[::-1]],
            [make_ring((50, 50), (60, 60), (50, 50))],
        ],
        5: [[make_square(-10.5, 0, 10)]],
        6: None,
    }
    repaired = repair.repair_layer(create_layer_df(spark, geometries)).checkpoint()
    assert measures.ring_faults(repaired).select("code_7", "fault").collect() == [
        (6, "unusable")
    ]
    assert collect_by_key(queen_neighbours(repaired).where("src < dst"), 2).keys() == {
        (1, 2),
        (1, 3),
        (2, 3),
        (1, 4),
    }
    report = {
        row.code_7: row
        for row in repair.build_repair_report(
            create_layer_df(spark, geometries), repaired
        ).collect()
    }
    assert (report[1].added_vertices, report[3].removed_crossings) == (2, 1)
    assert [report[zone].area_after for zone in (1, 2, 3, 4)] == pytest.approx(
        [100, 100, 100, 9], abs=0.5
    )
    assert (
        report[5].geometry_wkt
        == "MULTIPOLYGON (((-10.5 0.0, -10.5 10.0, -0.5 10.0, -0.5 0.0, -10.5 0.0)))"
    )


def test_layer_repair_fixes_faults_preserves_neighbours_and_is_idempotent(
    spark, tmp_path
):
    source_path = f"{get_data_folder('sf0.01')}/zone_polygons.parquet"
    repaired = mapping.repair_zone_topology(spark, source_path, str(tmp_path / "once"))
    assert {row.fault for row in measures.ring_faults(repaired).collect()} == {
        "unusable"
    }
    assert (
        collect_by_key(queen_neighbours(spark.read.parquet(source_path)), 2).keys()
        < collect_by_key(queen_neighbours(repaired), 2).keys()
    )
    assert (
        repair.repair_layer(repaired)
        .where("moved_vertices + added_vertices + removed_crossings > 0")
        .isEmpty()
    )


def test_zone_features_from_coordinates_match_reference_sql_on_derived_lookups(
    spark, tables, tmp_path
):
    sites_path = f"{tables}/cell_sites.parquet"
    zones_path = f"{tables}/zone_polygons.parquet"
    cells = maps.grid_towers(spark, tables)
    mapping.voronoi_cells(spark, sites_path, zones_path, str(tmp_path / "cells"))
    overlaps = mapping.overlay_areas(
        spark, str(tmp_path / "cells"), zones_path, str(tmp_path / "overlay")
    )
    lookups = {
        "cell_map": cells.selectExpr("cellid", "tower_id AS cell_1k"),
        "tower_locations": cells.selectExpr(
            "tower_id AS location_id", "string(latitude)", "string(longitude)"
        ).distinct(),
        "intersection_areas": overlaps,
        "gnd_areas": spark.read.parquet(str(tmp_path / "overlay/gnd_areas")),
    }
    actual = maps.zone_features_from_coordinates(spark, tables)
    expected = run_reference_sql(
        "zone_features", tables, **{name: df.toArrow() for name, df in lookups.items()}
    )
    assert_same_rows(actual.drop("tower_count", "empty_towers"), expected)
    assert collect_by_key(actual.select("gnd_id", "tower_count")) == collect_by_key(
        overlaps.groupBy("gnd_id").count()
    )
    assert actual.where("empty_towers > 0 AND call_count IS NOT NULL").isEmpty()


@pytest.fixture(scope="module")
def given_map(spark):
    """Return the smallest dataset's folder, its grid tower positions by ID, and its usable zone polygons by ID.

    Each polygon is a list of rings, and each ring is a list of points.
    """
    folder = get_data_folder("sf0.001")
    towers = grid.grid_towers(
        grid.grid_cells(spark.read.parquet(f"{folder}/cell_sites.parquet"))
    ).collect()
    zones = {
        row.code_7: [
            [[complex(*point) for point in ring] for ring in polygon]
            for polygon in row.geometry
        ]
        for row in spark.read.parquet(f"{folder}/zone_polygons.parquet")
        .where("geometry IS NOT NULL")
        .collect()
    }
    return folder, {row.tower_id: complex(row.x, row.y) for row in towers}, zones


def test_voronoi_and_overlay_queries_match_brute_force(spark, given_map):
    folder, towers, zones = given_map
    sites = list(towers.values())
    rings_by_zone = {
        zone: sum(map(list, map(enumerate, polygons)), [])
        for zone, polygons in zones.items()
    }
    points = [
        point for rings in rings_by_zone.values() for _, ring in rings for point in ring
    ]
    points = np.array(
        points + [site + offset * (1 + 1j) for site in sites for offset in (-500, 500)]
    )
    bbox = [
        complex(x_agg(points.real), y_agg(points.imag))
        for x_agg, y_agg in ((min, min), (max, min), (max, max), (min, max))
    ]
    assert collect_by_key(
        maps.voronoi_cells(spark, folder).select("tower_id", "area")
    ) == {
        tower: pytest.approx((shoelace_area(clip_to_voronoi_cell(bbox, site, sites)),))
        for tower, site in towers.items()
    }
    expected = {}
    for (zone, rings), (tower, site) in product(rings_by_zone.items(), towers.items()):
        signed_areas = (
            (-1 if ring_index else 1)
            * np.sign(shoelace_area(ring))
            * shoelace_area(clip_to_voronoi_cell(ring, site, sites))
            for ring_index, ring in rings
        )
        if (overlap_area := sum(signed_areas)) >= 1:
            expected[zone, tower] = pytest.approx((overlap_area,))
    assert collect_by_key(maps.overlay_areas(spark, folder), 2) == expected


def test_towers_in_zones_query_matches_brute_force(spark, given_map):
    folder, towers, zones = given_map

    def is_in_ring(site: complex, points: list[complex]) -> bool:
        crossing_edges = (
            (a, b)
            for a, b in get_ring_edges(points)
            if (a.imag > site.imag) != (b.imag > site.imag)
        )
        return (
            sum(
                (cross_product(a, b, site) > 0) == (b.imag > a.imag)
                for a, b in crossing_edges
            )
            % 2
            == 1
        )

    def find_containing_zones(site: complex) -> list[int]:
        polygons = (
            (zone, polygon)
            for zone, multipolygon in zones.items()
            for polygon in multipolygon
        )
        return [
            zone
            for zone, rings in polygons
            if is_in_ring(site, rings[0])
            > any(is_in_ring(site, hole) for hole in rings[1:])
        ]

    assert collect_by_key(maps.towers_in_zones(spark, folder).drop("province")) == {
        tower: (
            min(find_containing_zones(site), default=None),
            len(set(find_containing_zones(site))),
        )
        for tower, site in towers.items()
    }


def test_repair_query_reports_all_zones_and_preserves_valid_zone_areas(
    spark, given_map
):
    folder = given_map[0]
    report = (
        maps.repair_zone_topology(spark, folder)
        .toPandas()
        .set_index("code_7")
        .sort_index()
    )
    original_areas = (
        run_reference_sql("polygon_areas", folder)
        .to_pandas()
        .set_index("gnd_id")
        .zone_area.sort_index()
    )
    np.testing.assert_allclose(report.area_before, original_areas, atol=1e-3)
    valid_zones = report[(report.removed_crossings == 0) & (report.area_before > 1)]
    assert len(valid_zones) > 0.9 * len(report)
    np.testing.assert_allclose(
        valid_zones.area_after, valid_zones.area_before, rtol=1e-3
    )


def test_zone_components_query_matches_label_propagation(spark, tables):
    edges = run_reference_sql("queen_neighbours", tables).to_pandas()
    labels = {
        zone: zone
        for zone in run_reference_sql("polygon_areas", tables)["gnd_id"].to_pylist()
    }
    while label_updates := {
        src: labels[dst]
        for src, dst in zip(edges.src, edges.dst)
        if labels[dst] < labels[src]
    }:
        labels |= label_updates
    sizes = Counter(labels.values())
    degrees = Counter(edges.src)
    expected = {
        zone: (label, sizes[label], degrees[zone]) for zone, label in labels.items()
    }
    assert collect_by_key(maps.zone_components(spark, tables)) == expected
