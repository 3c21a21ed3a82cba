"""Build the model input table (43 predictors and the target per zone) and its train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonesense.cluster.frames import aggregate_by, create_small_dataframe
from zonesense.cluster.ranking import with_rank
from zonesense.columns import STANDARD_COLUMNS, ZoneColumns
from zonesense.functions.numeric import finite_or_null
from zonesense.functions.zones import province

# Fraction of each province's zones used for training, and the seed used to sample them.
TRAIN_SHARE = 0.8
SPLIT_SEED = 2022

# Maps each default predictor to its source feature.
PREDICTOR_SOURCES = STANDARD_COLUMNS.predictor_sources()
PREDICTORS = tuple(PREDICTOR_SOURCES)


def predictor_table(
    mobile_df: DataFrame,
    satellite_df: DataFrame,
    columns: ZoneColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Compute predictors for the zones in both tables. Non-finite values and undefined logarithms become null."""
    predictor_exprs = (
        f"{_transform_sql(source, columns)} AS {name}"
        for name, source in columns.predictor_sources().items()
    )
    return mobile_df.join(satellite_df, "gnd_id").selectExpr("gnd_id", *predictor_exprs)


def attach_target(zones_df: DataFrame, census_index_df: DataFrame) -> DataFrame:
    """Add the target column ``pc_1``, which is null for zones without a census index."""
    return zones_df.join(census_index_df, "gnd_id", "left")


def stratified_split(
    zones_df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Return ``(gnd_id, province, is_train)``, assigning ``train_share`` of each province (rounded up) to training.

    Zones are ordered by a seeded hash of their id, so the split is reproducible on any cluster. The hash prefix divides
    each province into 4,096 uniform buckets that are ranked in parallel.
    """
    if not 0 < train_share <= 1:
        raise ValueError(
            f"the training share must be above 0 and at most 1, got {train_share}"
        )
    hash_expr = f"md5(concat('{int(seed)}:', gnd_id))"
    # The hash is several times larger than the id, so recompute it after the shuffle instead of shuffling it.
    bucketed_df = zones_df.selectExpr(
        "gnd_id", f"{province()} AS province", f"left({hash_expr}, 3) AS band"
    )
    ranked_df = with_rank(
        bucketed_df.repartition("province", "band"),
        ["province"],
        [hash_expr, "gnd_id"],
        "place",
        band="band",
    )
    return ranked_df.selectExpr(
        "gnd_id", "province", f"place - 1 < {train_share}BD * place_total AS is_train"
    )


def predictor_profile(mobile_df: DataFrame, satellite_df: DataFrame) -> DataFrame:
    """Compute each predictor's counts, range and moments before (``raw``) and after (``model``) any log transform."""
    expressions = {
        (name, "raw"): finite_or_null(source)
        for name, source in PREDICTOR_SOURCES.items()
    }
    expressions |= {
        (name, "model"): _transform_sql(source)
        for name, source in PREDICTOR_SOURCES.items()
    }
    # Deduplicate the expressions: a predictor with no log transform is identical at both stages, so profile it once.
    distinct_exprs = sorted(set(expressions.values()))
    zones_df = mobile_df.join(satellite_df, "gnd_id")
    long_df = zones_df.selectExpr(
        f"posexplode(array({', '.join(distinct_exprs)})) AS (series_no, value)"
    )
    stats_df = aggregate_by(
        long_df,
        ["series_no"],
        "count(value) AS value_count",
        "count(*) - count(value) AS null_count",
        "min(value) AS minimum",
        "max(value) AS maximum",
        "avg(value) AS mean",
        "stddev_samp(value) * int(min(value) < max(value)) AS sd",
        "CASE WHEN min(value) < max(value) THEN skewness(value) END AS skewness",
    )
    labels_df = create_small_dataframe(
        mobile_df.sparkSession,
        [
            (distinct_exprs.index(expression), *label)
            for label, expression in expressions.items()
        ],
        "series_no int, feature string, stage string",
    )
    return (
        labels_df.join(stats_df, "series_no", "left")
        .drop("series_no")
        .fillna(0, ["value_count", "null_count"])
    )


def _transform_sql(source: str, columns: ZoneColumns = STANDARD_COLUMNS) -> str:
    if source in columns.logged_columns:
        return f"ln({finite_or_null(source)})"
    if source in columns.logged_plus_one_columns:
        return f"ln({finite_or_null(source)} + 1)"
    return finite_or_null(source)
