"""Geospatial jobs that process antenna positions and zone boundaries, replacing a desktop GIS tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.concurrency import run_concurrently
from zonesense.cluster.skew import lookup
from zonesense.geometry import grid as grids
from zonesense.geometry import measures, overlay, repair, voronoi
from zonesense.geometry.grid import Grid
from zonesense.operators.areal import overlap_weights, transfer_to_zones
from zonesense.operators.calls import prepare_calls
from zonesense.operators.subscribers import subscriber_features
from zonesense.operators.towers import tower_profile
from zonesense.period import Period
from zonesense.plans.ingest import read_zone_layer
from zonesense.sources import files, schemas
from zonesense.sources.tables import read_input, write_csv, write_parquet


def grid_towers(
    spark: SparkSession, cell_sites: str, output: str, grid: Grid = Grid()
) -> DataFrame:
    """Write ``cell_map`` and ``tower_locations`` with one tower per grid square, and return their join."""
    files.require_absent(spark, output)
    cells = materialize(
        grids.grid_cells(read_input(spark, cell_sites, schemas.CELL_SITES), grid)
    )
    locations = grids.grid_towers(cells, grid).withColumnRenamed(
        "tower_id", "location_id"
    )
    cell_map, locations = run_concurrently(
        spark,
        lambda: write_parquet(_as_cell_map(cells), f"{output}/cell_map"),
        lambda: write_parquet(locations, f"{output}/tower_locations"),
    )
    files.mark_committed(spark, output)
    towers = locations.withColumnRenamed("location_id", "tower_id")
    return lookup(
        cell_map.toDF("cellid", "tower_id"), towers, ["tower_id"], "inner"
    ).select("cellid", *towers.columns)


def voronoi_cells(
    spark: SparkSession,
    cell_sites: str,
    zone_polygons: str,
    output: str,
    grid: Grid = Grid(),
) -> DataFrame:
    """Write the Voronoi service area of every grid tower as a polygon table."""
    files.require_absent(spark, output)
    cells = grids.grid_cells(read_input(spark, cell_sites, schemas.CELL_SITES), grid)
    zones = measures.filter_usable_zones(read_zone_layer(spark, zone_polygons))
    return write_parquet(
        voronoi.service_areas(grids.grid_towers(cells, grid), zones, grid), output
    )


def overlay_areas(
    spark: SparkSession, service_areas: str, zone_polygons: str, output: str
) -> DataFrame:
    """Write ``intersection_areas`` and ``gnd_areas`` for tower-to-zone areal interpolation, and return the former."""
    files.require_absent(spark, output)
    layer = read_zone_layer(spark, zone_polygons)
    cells = read_input(spark, service_areas, schemas.SERVICE_AREAS)
    zones = measures.filter_usable_zones(layer)
    overlaps, _ = run_concurrently(
        spark,
        lambda: write_parquet(
            overlay.overlay_areas(zones, cells), f"{output}/intersection_areas"
        ),
        lambda: write_parquet(_zone_areas(layer), f"{output}/gnd_areas"),
    )
    files.mark_committed(spark, output)
    return overlaps


def zone_features_from_coordinates(
    spark: SparkSession,
    voice_records: str,
    cell_sites: str,
    zone_polygons: str,
    output: str,
    start: str,
    end: str,
    grid: Grid = Grid(),
) -> DataFrame:
    """Derive towers, service areas and overlaps from coordinates, then write the 13 zone features as CSV.

    ``tower_count`` counts a zone's towers and ``empty_towers`` those without residents, which make its features null.
    """
    period = Period(start, end)
    files.require_absent(spark, output)
    records = read_input(spark, voice_records, schemas.CALL_RECORDS, period)
    layer = read_zone_layer(spark, zone_polygons)
    cells = materialize(
        grids.grid_cells(read_input(spark, cell_sites, schemas.CELL_SITES), grid)
    )
    towers = grids.grid_towers(cells, grid)
    zones = measures.filter_usable_zones(layer)
    calls = prepare_calls(records, _as_cell_map(cells), period)
    overlaps, profile, areas = run_concurrently(
        spark,
        lambda: materialize(
            overlay.overlay_areas(zones, voronoi.service_areas(towers, zones, grid))
        ),
        lambda: materialize(tower_profile(subscriber_features(calls, towers))),
        lambda: materialize(_zone_areas(layer)),
    )
    features = transfer_to_zones(profile, overlap_weights(overlaps, areas))
    piece_to_tower_columns = {
        "piece_count": "tower_count",
        "empty_pieces": "empty_towers",
    }
    return write_csv(features.withColumnsRenamed(piece_to_tower_columns), output)


def repair_zone_topology(
    spark: SparkSession,
    zone_polygons: str,
    output: str,
    tolerance: float = repair.SNAP_TOLERANCE,
) -> DataFrame:
    """Write the zone layer with edge crossings removed and gaps and overlaps up to ``tolerance`` metres closed."""
    files.require_absent(spark, output)
    return write_parquet(
        repair.repair_layer(read_zone_layer(spark, zone_polygons), tolerance), output
    )


def _zone_areas(layer: DataFrame) -> DataFrame:
    return measures.polygon_areas(layer).selectExpr("gnd_id", "zone_area AS gnd_area")


def _as_cell_map(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("cellid", "tower_id AS cell_1k")
