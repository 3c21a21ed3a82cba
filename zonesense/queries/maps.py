"""Spatial queries on towers, service areas, zone geometries and the neighbour graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import allocate_work_folder
from zonesense.cluster.concurrency import run_concurrently
from zonesense.cluster.frames import create_small_dataframe, union_by_name
from zonesense.columns import MOBILE_FEATURES, SATELLITE_FEATURES, TARGET_COLUMN
from zonesense.functions.numeric import is_finite
from zonesense.geometry import grid, measures, overlay, repair, voronoi
from zonesense.graph import autocorrelation, components, gaps, neighbours, walks
from zonesense.graph.blocks import BlockedGraph
from zonesense.graph.spectrum import (
    estimate_spectrum,
    steps_for_lambda,
    steps_for_power,
)
from zonesense.models.predictors import attach_target
from zonesense.period import Period
from zonesense.plans import mapping
from zonesense.plans.study import STUDY_PERIOD, Study

ESTIMATED_POWERS = range(5, 61)
LAMBDA_GRID_PERCENTS = range(-90, 91, 10)


def grid_towers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cell with the tower of its 1 km grid square and that tower's position."""
    return mapping.grid_towers(
        spark,
        Study(spark, folder).path("cell_sites"),
        allocate_work_folder(spark, "grid-towers"),
    )


def voronoi_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the area, perimeter and centre of each grid tower's service area (Voronoi cell)."""
    input_paths = map(Study(spark, folder).path, ("cell_sites", "zone_polygons"))
    return voronoi.measure_service_areas(
        mapping.voronoi_cells(
            spark, *input_paths, allocate_work_folder(spark, "service-areas")
        )
    )


def polygon_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the planar area, excluding holes, and the perimeter of every zone."""
    return measures.polygon_areas(Study(spark, folder).table("zone_polygons"))


def overlay_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the intersection area of each zone with each grid tower's service area."""
    towers, zones = _load_towers_and_zones(Study(spark, folder))
    return overlay.overlay_areas(zones, voronoi.service_areas(towers, zones))


def towers_in_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zone and province that contain each grid tower."""
    return overlay.towers_in_zones(*_load_towers_and_zones(Study(spark, folder)))


def zone_features_from_coordinates(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the 13 zone features from voice records, antenna positions and boundaries, without precomputed lookups."""
    study = Study(spark, folder, period)
    output = allocate_work_folder(spark, "zone-features")
    input_paths = map(study.path, ("voice_records", "cell_sites", "zone_polygons"))
    return mapping.zone_features_from_coordinates(
        spark, *input_paths, output, period.start, period.end
    )


def repair_zone_topology(spark: SparkSession, folder: str) -> DataFrame:
    """Return every zone's repaired boundary, the changes made, and its area before and after the repair."""
    study = Study(spark, folder)
    repaired = mapping.repair_zone_topology(
        spark,
        study.path("zone_polygons"),
        allocate_work_folder(spark, "repaired-zones"),
    )
    return repair.build_repair_report(study.table("zone_polygons"), repaired)


def queen_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ordered pairs of zones whose boundaries share a vertex (queen contiguity)."""
    return neighbours.queen_neighbours(Study(spark, folder).table("zone_polygons"))


def spatial_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row-standardised spatial weights separately for ``all`` zones and for the ``train`` zones."""
    study = Study(spark, folder).keep("edges", "split")
    edges_by_scope = {
        "all": study.edges,
        "train": neighbours.filter_edges_to_zones(
            study.edges, study.split.filter("is_train")
        ),
    }
    edges = union_by_name(
        df.selectExpr(f"'{scope}' AS scope", "src", "dst")
        for scope, df in edges_by_scope.items()
    )
    return neighbours.spatial_weights(edges, by=["scope"])


def spatial_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spatial lag (neighbour mean) of every satellite feature, using only zones where all are finite."""
    complete_zones = (
        Study(spark, folder)
        .table("satellite_features")
        .filter(" AND ".join(map(is_finite, SATELLITE_FEATURES)))
    )
    return neighbours.with_spatial_lags(
        complete_zones, queen_neighbours(spark, folder), SATELLITE_FEATURES
    ).drop(*SATELLITE_FEATURES)


def weight_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact traces of the first four powers of the weight matrix."""
    return walks.weight_traces(Study(spark, folder).keep("edges").edges)


def approx_weight_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the traces of powers 5 to 60 of the weight matrix, to within a small fraction of sqrt(zone count)."""
    graph, zone_count = _build_graph_and_count_zones(Study(spark, folder))
    num_steps = steps_for_power(
        max(ESTIMATED_POWERS), error_per_zone=0.1 / math.sqrt(max(zone_count, 1))
    )
    spectrum = estimate_spectrum(graph, graph.zones, num_steps, min_probes=64)
    rows = [
        (power, zone_count, spectrum.power_trace(power)) for power in ESTIMATED_POWERS
    ]
    return create_small_dataframe(spark, rows, "k int, zone_count bigint, trace double")


def log_determinant(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ``ln det(I - lambda W)``, the spatial likelihood term that needs the full graph, on a grid of lambdas."""
    graph, zone_count = _build_graph_and_count_zones(Study(spark, folder))
    spectrum = estimate_spectrum(
        graph, graph.zones, steps_for_lambda(max(LAMBDA_GRID_PERCENTS) / 100)
    )
    rows = [
        (percent, zone_count, spectrum.log_determinant(percent / 100))
        for percent in LAMBDA_GRID_PERCENTS
    ]
    return create_small_dataframe(
        spark, rows, "lambda_percent int, zone_count bigint, log_det double"
    )


def zone_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the neighbour graph, including isolated zones."""
    study = Study(spark, folder).keep("edges")
    return components.zone_components(study.mapped_zones, study.edges)


def fill_zone_gaps(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the 13 mobile features of every mapped zone, imputing missing values from neighbouring zones."""
    study = Study(spark, folder, period).keep("zone_features", "edges")
    return gaps.fill_gaps(
        study.mapped_zones, study.zone_features, study.edges, MOBILE_FEATURES
    )


def global_morans_i(spark: SparkSession, folder: str) -> DataFrame:
    """Compute global Moran's I (spatial autocorrelation) for the census index and each satellite feature."""
    study = Study(spark, folder).keep("census_index", "edges")
    zones_with_satellite = study.mapped_zones.join(
        study.table("satellite_features"), "gnd_id", "left"
    )
    zones = attach_target(zones_with_satellite, study.census_index)
    return autocorrelation.global_morans_i(
        zones, study.edges, [*SATELLITE_FEATURES, TARGET_COLUMN]
    )


def local_index_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Identify local clusters of high and low census index values, and spatial outliers."""
    study = Study(spark, folder).keep("census_index", "edges")
    return autocorrelation.local_clusters(
        study.census_index.join(study.mapped_zones, "gnd_id"),
        study.edges,
        TARGET_COLUMN,
    )


def _load_towers_and_zones(study: Study) -> tuple[DataFrame, DataFrame]:
    towers = grid.grid_towers(grid.grid_cells(study.table("cell_sites")))
    return towers, measures.filter_usable_zones(study.table("zone_polygons"))


def _build_graph_and_count_zones(study: Study) -> tuple[BlockedGraph, int]:
    graph, zone_count = run_concurrently(
        study.spark, lambda: study.graph, study.mapped_zones.count
    )
    return graph, zone_count
