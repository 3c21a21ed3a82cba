"""Score zones with a fitted model.

Throughout this module, ``scorable`` holds the zones with no missing predictors: their standardised predictors,
``is_train`` and a nullable ``pc_1``. Both ``scorable`` and ``edges`` are read several times. Since ``WX b = W (X b)``,
only one value per zone and model is joined to the edges, regardless of the number of predictors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import require_columns, union_by_name
from zonesense.columns import TARGET_COLUMN
from zonesense.functions.numeric import double_literal, weighted_sum
from zonesense.graph.neighbours import (
    Edges,
    join_edges_to_endpoints,
    placement,
    with_spatial_lags,
)
from zonesense.graph.solver import solve_sparse_least_squares
from zonesense.models.regression import INTERCEPT, Model

IS_FITTED = f"(is_train AND {TARGET_COLUMN} IS NOT NULL)"
IS_HELD_OUT = f"(NOT is_train AND {TARGET_COLUMN} IS NOT NULL)"

SIGNAL_TOLERANCE = 5e-4


def with_trends(
    scorable: DataFrame,
    edges: Edges,
    models: Mapping[str, Model],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each zone's ``neighbour_count`` and one trend column per model (intercept, predictors and their lags)."""
    effects_df = scorable.selectExpr(
        "gnd_id",
        *keep,
        *placement(edges, scorable),
        *(
            f"{_direct_effect_sql(scorable, model)} AS own_{name}"
            for name, model in models.items()
        ),
        *(
            f"{_spillover_sql(model)} AS spillover_{name}"
            for name, model in models.items()
        ),
    )
    return with_spatial_lags(
        effects_df, edges, [f"spillover_{name}" for name in models]
    ).selectExpr(
        "gnd_id",
        *keep,
        "neighbour_count",
        *(f"own_{name} + lag_spillover_{name} AS {name}" for name in models),
    )


def indexed_zone_estimates(
    scorable: DataFrame, edges: Edges, model: Model
) -> DataFrame:
    """Return ``(gnd_id, sample, fit, trend, signal, pc_1)`` for the training and test zones with a census index.

    Training zones use lags from training neighbours only, as during fitting, and add a ``signal`` from those
    neighbours' residuals. Test zones use lags from all scorable neighbours and have zero signal, which prevents target
    leakage.
    """
    passthrough_columns = "gnd_id", TARGET_COLUMN, *placement(edges, scorable)
    effects_df = scorable.selectExpr(
        *passthrough_columns,
        f"{IS_FITTED} AS fitted",
        f"{_direct_effect_sql(scorable, model)} AS own",
        f"{_spillover_sql(model)} AS spillover",
    ).selectExpr("*", "CASE WHEN fitted THEN spillover END AS fitted_spillover")
    trends_df = with_spatial_lags(
        effects_df, edges, ["spillover", "fitted_spillover"]
    ).selectExpr(
        *passthrough_columns,
        "fitted",
        "own + if(fitted, lag_fitted_spillover, lag_spillover) AS trend",
    )
    errors_df = materialize(
        trends_df.filter(f"{TARGET_COLUMN} IS NOT NULL")
    ).selectExpr("*", f"CASE WHEN fitted THEN {TARGET_COLUMN} - trend END AS error")
    signal_expr = f"if(fitted, {double_literal(model.lam)} * lag_error + 0D, 0D)"
    return with_spatial_lags(errors_df, edges, ["error"]).selectExpr(
        "gnd_id",
        "if(fitted, 'train', 'test') AS sample",
        f"trend + {signal_expr} AS fit",
        "trend",
        f"{signal_expr} AS signal",
        TARGET_COLUMN,
    )


def map_estimates(
    layer_df: DataFrame, scorable: DataFrame, edges: Edges, model: Model
) -> DataFrame:
    """Left join ``indexed_zone_estimates`` onto every zone in the map layer, leaving nulls for unmatched zones."""
    return layer_df.selectExpr("code_7 AS gnd_id").join(
        indexed_zone_estimates(scorable, edges, model), "gnd_id", "left"
    )


def unindexed_zone_estimates(
    scorable: DataFrame, edges: Edges, model: Model
) -> DataFrame:
    """Return the trend as the ``estimate`` for each scorable zone without a census index."""
    trends_df = with_trends(
        scorable, edges, {"estimate": model}, keep=[TARGET_COLUMN]
    ).filter(f"{TARGET_COLUMN} IS NULL")
    return trends_df.selectExpr(
        "gnd_id",
        "neighbour_count",
        f"{double_literal(model.lam)} AS lambda",
        "estimate",
    )


def best_linear_estimates(scorable: DataFrame, edges: Edges, model: Model) -> DataFrame:
    """Predict each out-of-sample scorable zone as its trend plus its expected error given the training errors.

    The unknown errors u are chosen to minimise the norm of ``u - lambda W u`` over all scorable zones, which gives
    their best linear prediction (Goulard, Laurent and Thomas-Agnan 2017).
    """
    lam_literal = double_literal(model.lam)
    trends_df = with_trends(
        scorable, edges, {"trend": model}, keep=["is_train", TARGET_COLUMN]
    )
    zones_df = materialize(
        trends_df.selectExpr(
            "*", f"CASE WHEN {IS_FITTED} THEN {TARGET_COLUMN} - trend END AS error"
        ).drop("is_train", TARGET_COLUMN)
    )
    diagonal_df = zones_df.selectExpr(
        "gnd_id AS equation",
        "gnd_id AS variable",
        "1D AS coefficient",
        "error AS given",
    )
    joined_edges_df = join_edges_to_endpoints(
        edges,
        src=zones_df.select("gnd_id", "neighbour_count"),
        dst=zones_df.select("gnd_id", "error"),
    )
    off_diagonal_df = joined_edges_df.selectExpr(
        "src AS equation",
        "dst AS variable",
        f"-{lam_literal} / neighbour_count AS coefficient",
        "error AS given",
    )
    # The eigenvalues of the normal equations are bounded below by roughly (1 - |lambda|)^2, so scaling the gradient
    # tolerance by that factor bounds the solution error.
    signals_df = solve_sparse_least_squares(
        union_by_name([diagonal_df, off_diagonal_df]),
        SIGNAL_TOLERANCE * (1 - abs(model.lam)) ** 2,
    )
    return (
        zones_df.filter("error IS NULL")
        .join(signals_df.toDF("gnd_id", "signal"), "gnd_id")
        .selectExpr(
            "gnd_id",
            f"{lam_literal} AS lambda",
            "trend",
            "signal",
            "trend + signal AS fit",
        )
    )


def _direct_effect_sql(zones_df: DataFrame, model: Model) -> str:
    require_columns(zones_df.columns, model.predictors, "the table to score")
    slopes = {name: model.coefficients.get(name, 0.0) for name in model.predictors}
    return weighted_sum({"1D": model.coefficients.get(INTERCEPT), **slopes})


def _spillover_sql(model: Model) -> str:
    lagged_predictors = (
        name for name in model.predictors if f"lag_{name}" in model.coefficients
    )
    return weighted_sum(
        {name: model.coefficients[f"lag_{name}"] for name in lagged_predictors}
    )
