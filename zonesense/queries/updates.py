"""Incremental queries that update results as voice records arrive, in batch deliveries or from a file stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import materialize, allocate_work_folder
from zonesense.cluster.concurrency import run_concurrently
from zonesense.operators.subscribers import subscriber_features
from zonesense.operators.towers import tower_profile
from zonesense.period import Period
from zonesense.plans.incremental import FeatureTable, ProfileTable
from zonesense.plans.study import STUDY_PERIOD, Study
from zonesense.plans.workflow import backfill_tower_features
from zonesense.streaming import jobs
from zonesense.streaming.landing import Landing


def split_into_deliveries(study: Study) -> dict[int, DataFrame]:
    """Split the calls by load time into one delivery per half of the period, plus one for late-arriving records."""
    remaining_df = study.table("voice_records")
    deliveries = []
    for half in study.period.halves():
        deliveries.append(remaining_df.filter(_loaded_before_sql(half.end)))
        remaining_df = remaining_df.filter(f"NOT {_loaded_before_sql(half.end)}")
    return dict(enumerate(map(study.calls_from, [*deliveries, remaining_df]), 1))


def upsert_subscriber_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Upsert each delivery in order into the table of home towers and features, and return the final table."""
    study = Study(spark, folder, period)
    table = FeatureTable(
        spark, allocate_work_folder(spark, "subscriber-features"), study.positions
    )
    for delivery_id, calls_df in split_into_deliveries(study).items():
        table.apply(delivery_id, calls_df)
    return table.read()


def merge_late_tower_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Merge late-arriving records into the tower profile published at the end of the period and return the changes."""
    study = Study(spark, folder, period)
    table = ProfileTable(spark, allocate_work_folder(spark, "tower-profile"))
    on_time_calls_df = study.calls_from(
        study.table("voice_records").filter(_loaded_before_sql(period.end))
    )
    _, final_profile_df = run_concurrently(
        spark,
        lambda: table.apply(
            1, tower_profile(subscriber_features(on_time_calls_df, study.positions))
        ),
        lambda: materialize(study.tower_profile),
    )
    table.apply(2, final_profile_df)
    return table.changes(2)


def backfill_weekly_tower_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Backfill an independent tower profile for each week in a single run, writing one output per week."""
    study = Study(spark, folder, period)
    input_paths = map(study.path, ("voice_records", "cell_map", "tower_locations"))
    return backfill_tower_features(
        spark,
        *input_paths,
        allocate_work_folder(spark, "weekly-profiles"),
        period.split(7),
    )


def stream_prepare_calls(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Append to the call table as voice record files arrive, and return the table."""
    return _run_streaming_job(jobs.stream_prepare_calls, Study(spark, folder, period))


def stream_usage_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Stream the voice records and return each subscriber's latest usage features."""
    return _run_streaming_job(jobs.stream_usage_features, Study(spark, folder, period))


def stream_home_towers(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Stream the voice records and return each subscriber's latest home tower and its margin over the runner-up."""
    return _run_streaming_job(jobs.stream_home_towers, Study(spark, folder, period))


def stream_social_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Stream the voice records and return each subscriber's latest contact-network features."""
    return _run_streaming_job(jobs.stream_social_features, Study(spark, folder, period))


def stream_zone_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Stream the voice records and return the latest values of each zone's 13 features."""
    lookup_tables = "tower_locations", "intersection_areas", "gnd_areas"
    return _run_streaming_job(
        jobs.stream_zone_features, Study(spark, folder, period), *lookup_tables
    )


def stream_tower_traffic(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Aggregate hourly traffic per tower, excluding late-arriving records. Outages appear as missing hours."""
    return _run_streaming_job(jobs.stream_tower_traffic, Study(spark, folder, period))


def stream_first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the landed voice records, dropping copies resent by the network operator."""
    source = Landing(Study(spark, folder).path("voice_records"))
    return jobs.stream_first_deliveries(
        spark, source, allocate_work_folder(spark, "stream")
    )


def _run_streaming_job(
    job: Callable[..., DataFrame], study: Study, *lookup_tables: str
) -> DataFrame:
    inputs = Landing(study.path("voice_records")), *map(
        study.path, ("cell_map", *lookup_tables)
    )
    return job(
        study.spark,
        *inputs,
        allocate_work_folder(study.spark, "stream"),
        study.period.start,
        study.period.end,
    )


def _loaded_before_sql(day: str) -> str:
    return f"(loaded_at < to_timestamp_ntz('{day}', 'yyyyMMdd'))"
