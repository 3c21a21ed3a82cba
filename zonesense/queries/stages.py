"""Queries for the nine batch jobs. Each runs its job on freshly written inputs and reads the output back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import allocate_work_folder
from zonesense.cluster.concurrency import run_concurrently
from zonesense.columns import STANDARD_COLUMNS, TARGET_COLUMN
from zonesense.models.predictors import PREDICTORS
from zonesense.period import Period
from zonesense.plans import stages
from zonesense.plans.study import STUDY_PERIOD, Study
from zonesense.sources import schemas
from zonesense.sources.tables import write_csv


def prepare_calls(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the period's calls, normalised to the subscriber's perspective and enriched with the serving tower."""
    study = Study(spark, folder, period)
    return _write_calls(study, _create_run(study))


def usage_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the count and mean duration of each subscriber's calls, night calls and incoming calls."""
    return stages.usage_features(
        spark, *_create_run_with_calls(Study(spark, folder, period))
    )


def mobility_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute each subscriber's home tower, travel range and evenness of tower usage."""
    study = Study(spark, folder, period)
    return stages.mobility_features(
        spark, study.path("tower_locations"), *_create_run_with_calls(study)
    )


def social_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute each subscriber's contact count, traffic per contact and evenness of talk time across contacts."""
    return stages.social_features(
        spark, *_create_run_with_calls(Study(spark, folder, period))
    )


def tower_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Average the 13 subscriber features by home tower."""
    study = Study(spark, folder, period)
    run_args = _create_run_with_calls(study)
    run_concurrently(
        spark,
        lambda: stages.mobility_features(
            spark, study.path("tower_locations"), *run_args
        ),
        lambda: stages.social_features(spark, *run_args),
        lambda: stages.usage_features(spark, *run_args),
    )
    return stages.tower_features(spark, *run_args)


def zone_features(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Interpolate the 13 tower means to zones, weighting each tower by the share of the zone that it covers."""
    study = Study(spark, folder, period)
    root = allocate_work_folder(spark, "zone-features")
    write_csv(study.tower_profile.select(schemas.TOWER_PROFILE.names), f"{root}/towers")
    area_paths = study.path("intersection_areas"), study.path("gnd_areas")
    return stages.zone_features(spark, f"{root}/towers", *area_paths, f"{root}/zones")


def zone_indices(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Score each zone on the first principal component of the census, mobile, satellite and combined features."""
    study = Study(spark, folder, period)
    root = allocate_work_folder(spark, "zone-indices")
    write_csv(study.zone_features, f"{root}/zones")
    input_paths = (
        study.path("census_features"),
        f"{root}/zones",
        study.path("satellite_features"),
    )
    return stages.zone_indices(spark, *input_paths, f"{root}/indices", STANDARD_COLUMNS)


def prepare_model_data(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return training and test zones with standardised predictors and the target. Dropped predictors are all null."""
    study = Study(spark, folder, period)
    root = allocate_work_folder(spark, "model-data")
    run_concurrently(
        spark,
        lambda: write_csv(study.zone_features, f"{root}/zones"),
        lambda: write_csv(study.census_index, f"{root}/census_index"),
    )
    input_paths = (
        f"{root}/zones",
        study.path("satellite_features"),
        f"{root}/census_index",
    )
    zones_df = stages.prepare_model_data(
        spark, *input_paths, f"{root}/model_data", columns=STANDARD_COLUMNS
    )
    predictor_exprs = (
        name if name in zones_df.columns else f"double(NULL) AS {name}"
        for name in PREDICTORS
    )
    return zones_df.selectExpr("gnd_id", "is_train", *predictor_exprs, TARGET_COLUMN)


def estimate_zones(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Estimate the census index of every zone in the polygon layer with the spatial Durbin error model."""
    study = Study(spark, folder, period).with_graph()
    polygons_df = study.table("zone_polygons")
    output_path = allocate_work_folder(spark, "estimates")
    return stages.publish_estimates(
        study.scorable,
        STANDARD_COLUMNS,
        study.preprocessing,
        polygons_df,
        study.graph,
        output_path,
    )


def _create_run(study: Study) -> tuple[str, str, str]:
    return (
        allocate_work_folder(study.spark, "stages"),
        study.period.start,
        study.period.end,
    )


def _write_calls(study: Study, run_args: tuple[str, str, str]) -> DataFrame:
    return stages.prepare_calls(
        study.spark, study.path("voice_records"), study.path("cell_map"), *run_args
    )


def _create_run_with_calls(study: Study) -> tuple[str, str, str]:
    """Create a run, write its call table and return its output root, start date and end date."""
    run_args = _create_run(study)
    _write_calls(study, run_args)
    return run_args
