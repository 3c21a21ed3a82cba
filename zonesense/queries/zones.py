"""Zone queries: features, census shares and indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import materialize, allocate_work_folder
from zonesense.models import indices
from zonesense.models.indices import Index
from zonesense.operators import areal, census
from zonesense.operators.calls import calls_by_period
from zonesense.operators.homes import resident_counts
from zonesense.operators.subscribers import subscriber_features
from zonesense.operators.towers import tower_profile
from zonesense.period import Period
from zonesense.plans.study import STUDY_PERIOD, Study
from zonesense.sources.tables import write_csv


def overlap_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute areal interpolation weights: the share of a zone covered by each intersection with a service area."""
    study = Study(spark, folder)
    return areal.overlap_weights(
        study.table("intersection_areas"), study.table("gnd_areas")
    )


def zone_features_renormalized(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute zone features, renormalising over towers with residents to handle empty towers and partial coverage."""
    study = Study(spark, folder, period)
    tables = map(study.table, ("intersection_areas", "gnd_areas"))
    return areal.zone_features_renormalized(study.tower_profile, *tables)


def tower_penetration(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the ratio of resident subscribers to census population per tower, to identify undersampled areas."""
    study = Study(spark, folder, period)
    tables = map(study.table, ("intersection_areas", "gnd_areas", "census_features"))
    return areal.tower_penetration(resident_counts(study.calls), *tables)


def census_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Convert census counts to shares of their category totals, which are the input to the census index."""
    return census.census_shares(Study(spark, folder).table("census_features"))


def index_loadings(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the PCA loadings and explained variance of each of the four indices."""
    return indices.loadings_table(spark, Study(spark, folder, period).indices)


def index_agreement(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Measure the agreement between the four indices."""
    study = Study(spark, folder, period)
    return indices.index_agreement(
        {name: index.score(study.blocks[name]) for name, index in study.indices.items()}
    )


def mobile_index_change(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Fit and save the mobile index on the first half of the period, then use it to score each zone in both halves."""
    study = Study(spark, folder, period)
    group_cols = ["period_no"]
    calls_df = calls_by_period(
        study.table("voice_records"), study.table("cell_map"), period.halves()
    )
    profiles_df = materialize(
        tower_profile(
            subscriber_features(calls_df, study.positions, group_cols), group_cols
        )
    )
    before_df = materialize(
        study.zone_features_from(profiles_df.filter("period_no = 0"))
    )
    after_df = study.zone_features_from(profiles_df.filter("period_no = 1"))
    path = f"{allocate_work_folder(spark, 'mobile-index')}/index.json"
    Index.fit(before_df).save(spark, path)
    index = Index.load(spark, path)
    scores_after_df = index.score(after_df).toDF("gnd_id", "index_after")
    return (
        index.score(before_df)
        .toDF("gnd_id", "index_before")
        .join(scores_after_df, "gnd_id")
    )


def exchange_feature_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the satellite table as CSV for statistics tools and read it back with its original schema."""
    return write_csv(
        Study(spark, folder).table("satellite_features"),
        allocate_work_folder(spark, "satellite-csv"),
    )
