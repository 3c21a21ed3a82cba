"""Subscriber queries: features, home towers and contacts, computed exactly or approximated with sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import allocate_work_folder
from zonesense.functions.calltime import NIGHT_HOURS, TimeOfDayRange
from zonesense.operators import contacts, homes, sketches
from zonesense.operators.calls import calls_by_period
from zonesense.period import Period
from zonesense.plans.study import STUDY_PERIOD, Study
from zonesense.sources.tables import write_parquet

CANDIDATE_NIGHT_WINDOWS = (
    TimeOfDayRange(1900, 700),
    TimeOfDayRange(2000, 600),
    NIGHT_HOURS,
    TimeOfDayRange(2200, 400),
    TimeOfDayRange(0, 400),
)
REPORTED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def subscriber_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return one row per subscriber with the home tower and all 13 features."""
    return Study(spark, folder, period).subscribers


def home_tower(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Infer each subscriber's home tower from night calls only, omitting subscribers without one."""
    return homes.home_towers(Study(spark, folder, period).calls)


def night_tower_ranking(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Rank each subscriber's towers by the number of dates with a night call. The top one is the home tower."""
    return homes.night_tower_ranking(Study(spark, folder, period).calls)


def centre_of_mass(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the mean position of each subscriber's calls."""
    study = Study(spark, folder, period)
    return homes.centre_of_mass(study.calls, study.positions)


def tower_duration_shares(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Break down each subscriber's calls and talk time by tower, with each tower's distance from the home tower."""
    study = Study(spark, folder, period)
    return homes.tower_duration_shares(study.calls, study.positions)


def home_changes(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count the subscribers who kept or changed their home tower between the two halves of the period."""
    study = Study(spark, folder, period)
    calls_df = calls_by_period(
        study.table("voice_records"), study.table("cell_map"), period.halves()
    )
    return homes.home_changes(calls_df, study.positions)


def night_hours_sensitivity(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Measure the sensitivity of home tower detection to the choice of night window."""
    return homes.night_hours_sensitivity(
        Study(spark, folder, period).calls, CANDIDATE_NIGHT_WINDOWS
    )


def contact_edges(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build the contact graph as an edge list, with one weighted edge per subscriber and contact."""
    return contacts.contact_edges(Study(spark, folder, period).calls)


def home_tower_call_flows(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Aggregate call volume by the home towers of the caller and the callee."""
    return contacts.home_tower_call_flows(Study(spark, folder, period).calls)


def approx_distinct_counts(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Estimate each subscriber's distinct contact and tower counts in bounded memory."""
    return sketches.approx_distinct_counts(Study(spark, folder, period).calls)


def approx_tower_reach(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Estimate distinct subscribers per tower for each week and the whole period, using only stored daily sketches."""
    study = Study(spark, folder, period)
    sketches_df = write_parquet(
        sketches.daily_tower_sketches(study.calls),
        allocate_work_folder(spark, "daily-tower-sketches"),
    )
    return sketches.tower_reach(sketches_df, period.split(7))


def approx_feature_quantiles(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Estimate percentiles of the 13 features over residents, to show distribution tails that tower means hide."""
    return sketches.feature_quantiles(
        Study(spark, folder, period).subscribers, REPORTED_PERCENTILES
    )


def approx_heavy_numbers(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Find heavy hitters, such as business and service numbers, that account for at least 0.1% of all calls."""
    return sketches.heavy_numbers(Study(spark, folder, period).calls)
