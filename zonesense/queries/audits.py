"""Data quality checks on the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import allocate_work_folder
from zonesense.geometry.measures import ring_faults
from zonesense.models import reports
from zonesense.operators import audits, census
from zonesense.period import Period
from zonesense.plans import ingest
from zonesense.plans.study import STUDY_PERIOD, Study


def record_quality_report(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report per load date the voice records that will be dropped, misparsed or double-counted; quarantine invalid ones."""
    study = Study(spark, folder, period)
    input_paths = study.path("voice_records"), study.path("cell_map")
    return ingest.check_records(
        spark,
        *input_paths,
        allocate_work_folder(spark, "record-quality"),
        period.start,
        period.end,
    )


def cell_map_faults(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the cells whose mapping drops calls, duplicates them or leaves them without a tower."""
    study = Study(spark, folder, period)
    return audits.cell_map_faults(
        study.table("voice_records"), study.table("cell_map"), period
    )


def tower_coverage_report(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Reconcile towers across lookup tables and calls, flagging those that lack a location or cause null zone features."""
    study = Study(spark, folder, period)
    overlaps = study.table("intersection_areas")
    return audits.tower_coverage(
        study.calls, study.table("cell_map"), study.positions, overlaps
    )


def overlap_cover_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each zone's tower overlap areas sum to its total area."""
    study = Study(spark, folder)
    return audits.overlap_cover_check(
        study.table("intersection_areas"), study.table("gnd_areas")
    )


def census_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's census categories whose counts are missing, inconsistent or unusable for computing shares."""
    return census.census_total_check(Study(spark, folder).table("census_features"))


def polygon_ring_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid polygon rings in the zone layer."""
    return ring_faults(Study(spark, folder).table("zone_polygons"))


def zone_attrition(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report whether each known zone gets an estimate and, if not, which input causes it to be dropped."""
    study = Study(spark, folder, period).keep("zone_features", "split", "census_index")
    return reports.zone_attrition(
        scorable=study.scorable,
        layer=study.table("zone_polygons"),
        mobile=study.zone_features,
        satellite=study.table("satellite_features"),
        census_index=study.census_index,
        other_tables=[study.table("intersection_areas"), study.table("gnd_areas")],
    )
