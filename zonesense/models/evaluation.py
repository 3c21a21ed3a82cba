"""Out-of-sample model evaluation: holdout metrics and cross-validation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import aggregate_by, create_small_dataframe
from zonesense.cluster.ranking import with_rank
from zonesense.columns import MOBILE_FEATURES, TARGET_COLUMN
from zonesense.functions.numeric import correlation
from zonesense.functions.zones import province
from zonesense.graph.blocks import BlockedGraph, compute_higher_order_lags
from zonesense.graph.neighbours import Edges
from zonesense.models.least_squares import factorise_groups, merge_factors, solve
from zonesense.models.prediction import IS_HELD_OUT, with_trends
from zonesense.models.predictors import PREDICTOR_SOURCES
from zonesense.models.regression import (
    INTERCEPT,
    Model,
    Regression,
    design_terms,
    with_intercept,
)


def holdout_accuracy(
    scorable: DataFrame, edges: Edges, models: Mapping[str, Model]
) -> DataFrame:
    """Compute the RMSE, MAE and correlation of each model's trend on the test zones that have a census index."""
    trends_df = with_trends(
        scorable, edges, models, keep=["is_train", TARGET_COLUMN]
    ).filter(IS_HELD_OUT)
    metrics_df = aggregate_by(
        trends_df.unpivot(TARGET_COLUMN, list(models), "model", "prediction"),
        ["model"],
        "count(*) AS zone_count",
        f"sqrt(avg(pow(prediction - {TARGET_COLUMN}, 2))) AS rmse",
        f"avg(abs(prediction - {TARGET_COLUMN})) AS mae",
        f"{correlation('prediction', TARGET_COLUMN)} AS correlation",
    )
    model_names_df = create_small_dataframe(
        scorable.sparkSession, [(name,) for name in models], "model string"
    )
    return model_names_df.join(metrics_df, "model", "left").fillna(0, ["zone_count"])


def targeting_accuracy(
    scorable: DataFrame,
    edges: Edges,
    models: Mapping[str, Model],
    percents: Sequence[int],
) -> DataFrame:
    """Compute the overlap between the bottom ``percent`` of test zones ranked by each model and by the census index."""
    trends_df = with_trends(
        scorable, edges, models, keep=["is_train", TARGET_COLUMN]
    ).filter(IS_HELD_OUT)
    long_df = materialize(trends_df).unpivot(
        "gnd_id", [*models, TARGET_COLUMN], "model", "value"
    )
    ranked_df = with_rank(long_df, ["model"], ["value", "gnd_id"], "place")
    census_ranks_df = ranked_df.filter(f"model = '{TARGET_COLUMN}'").selectExpr(
        "gnd_id", "place AS census_place"
    )
    cutoffs_df = (
        ranked_df.filter(f"model != '{TARGET_COLUMN}'")
        .join(census_ranks_df, "gnd_id")
        .selectExpr("*", f"explode(array({', '.join(map(str, percents))})) AS percent")
    )
    selected_df = cutoffs_df.selectExpr(
        "*", "(percent * place_total + 99) DIV 100 AS quota"
    ).filter("place <= quota")
    return aggregate_by(
        selected_df,
        ["model", "percent"],
        "count(*) AS picked_count",
        "count_if(census_place <= quota) AS confirmed_count",
        "count_if(census_place <= quota) / count(*) AS hit_rate",
    )


def feature_block_comparison(
    regression: Regression, scorable: DataFrame, edges: Edges
) -> DataFrame:
    """Compare spatial Durbin error models fitted on the mobile predictors, the satellite predictors and both."""
    mobile_predictors = [
        name
        for name in regression.predictors
        if PREDICTOR_SOURCES[name] in MOBILE_FEATURES
    ]
    satellite_predictors = [
        name for name in regression.predictors if name not in mobile_predictors
    ]
    feature_blocks = {
        "mobile": mobile_predictors,
        "satellite": satellite_predictors,
        "both": regression.predictors,
    }
    models = {
        block: regression.fit("sdem", predictors)
        for block, predictors in feature_blocks.items()
    }
    fit_stats_df = create_small_dataframe(
        regression.spark,
        [
            (block, len(model.predictors), model.lam, model.aic)
            for block, model in models.items()
        ],
        "block string, predictor_count int, lambda double, aic double",
    )
    rmse_df = holdout_accuracy(scorable, edges, models).selectExpr(
        "model AS block", "rmse AS test_rmse"
    )
    return fit_stats_df.join(rmse_df, "block")


def province_cross_validation(
    scorable: DataFrame, predictors: Sequence[str], graph: BlockedGraph
) -> DataFrame:
    """Compute the bias and RMSE of ``ols`` and ``slx`` using leave-one-province-out cross-validation.

    A single pass computes one QR factor per province. Each fold is fitted on the merged factors of the other provinces
    and evaluated on the held-out province's factor, so no fold rescans the data.
    """
    labelled_df = with_intercept(scorable.filter(f"{TARGET_COLUMN} IS NOT NULL"))
    design_df = compute_higher_order_lags(
        graph, labelled_df, [INTERCEPT, *predictors, TARGET_COLUMN]
    )
    columns = [*design_terms("slx", predictors), TARGET_COLUMN]
    province_factors = factorise_groups(design_df, columns, f"ascii({province()})")
    rows = []
    for test_code, test_factor in province_factors.items():
        train_factor = merge_factors(
            (factor for code, factor in province_factors.items() if code != test_code),
            columns,
        )
        for kind in ("ols", "slx"):
            bias = rmse = None
            if train_factor.row_count:
                terms = train_factor.independent(design_terms(kind, predictors))
                coefficients = solve(
                    train_factor.matrix(terms),
                    train_factor.matrix([TARGET_COLUMN])[:, 0],
                ).coefficients
                errors = test_factor.matrix([*terms, TARGET_COLUMN]) @ np.append(
                    coefficients, -1
                )
                bias = (
                    float(test_factor.matrix([INTERCEPT])[:, 0] @ errors)
                    / test_factor.row_count
                )
                rmse = math.sqrt(errors @ errors / test_factor.row_count)
            rows.append(
                (
                    chr(test_code),
                    kind,
                    train_factor.row_count,
                    test_factor.row_count,
                    bias,
                    rmse,
                )
            )
    schema = "province string, model string, train_count bigint, test_count bigint, bias double, rmse double"
    return create_small_dataframe(scorable.sparkSession, rows, schema)
