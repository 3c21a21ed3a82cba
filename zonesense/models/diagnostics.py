"""Coefficient tables, specification tests and fit statistics. Undefined statistics are returned as null."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import create_small_dataframe
from zonesense.cluster.ranking import compute_exact_quantiles
from zonesense.cluster.summaries import tree_aggregate_batches
from zonesense.columns import TARGET_COLUMN
from zonesense.functions import tails
from zonesense.graph.spectrum import compute_score_trace
from zonesense.models.least_squares import solve
from zonesense.models.regression import (
    INTERCEPT,
    SPATIAL_ERROR_KINDS,
    Model,
    Regression,
    lag_column_names,
    normal_log_likelihood,
    design_terms,
)

_TEST_RESULT_SCHEMA = "statistic double, df int, p_value double"
_RESIDUAL_QUANTILES = {
    "residual_min": 0,
    "residual_q1": 0.25,
    "residual_median": 0.5,
    "residual_q3": 0.75,
    "residual_max": 1,
}


def coefficient_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return each term's estimate, standard error and Wald test (t-test for least squares, z-test otherwise)."""
    has_spatial_error = model.kind in SPATIAL_ERROR_KINDS
    estimates = [
        (
            "(Intercept)" if term == INTERCEPT else term,
            model.coefficients.get(term),
            model.std_error(term),
        )
        for term in design_terms(model.kind, model.predictors)
    ]
    if has_spatial_error:
        estimates.append(("lambda", model.lam, model.lam_std_error))
    rows = []
    for term, estimate, std_error in estimates:
        statistic = _safe_divide(estimate, std_error)
        if has_spatial_error:
            p_value = tails.normal_two_sided_p_value(statistic)
        else:
            p_value = tails.student_t_two_sided_p_value(
                statistic, model.degrees_of_freedom
            )
        rows.append((term, estimate, std_error, statistic, p_value))
    return create_small_dataframe(
        spark,
        rows,
        "term string, estimate double, std_error double, statistic double, p_value double",
    )


def impacts(spark: SparkSession, model: Model) -> DataFrame:
    """Return the direct, indirect (spillover) and total effect of each predictor in a model with spatial lags."""
    rows = []
    for name, lag_name in zip(model.predictors, lag_column_names(model.predictors)):
        direct = model.coefficients.get(name)
        indirect = model.coefficients.get(lag_name)
        total = None if direct is None or indirect is None else direct + indirect
        std_error = model.std_error(name, lag_name)
        p_value = tails.normal_two_sided_p_value(_safe_divide(total, std_error))
        rows.append((name, model.lam, direct, indirect, total, std_error, p_value))
    base_schema = "feature string, lambda double, direct double, indirect double"
    return create_small_dataframe(
        spark,
        rows,
        f"{base_schema}, total double, total_std_error double, total_p_value double",
    )


def lm_tests(regression: Regression) -> DataFrame:
    """Run Lagrange multiplier tests on the OLS residuals for spatial error and spatial lag dependence.

    Each robust variant controls for the other type of dependence, and SARMA tests both jointly (Anselin, Bera, Florax
    and Yoon 1996). ``regression`` must have been prepared for a model kind with spatial lags or spatial errors.
    """
    factor = regression.factor
    terms = factor.independent(design_terms("ols", regression.predictors))
    ols = regression.solve(terms)
    statistics = dict.fromkeys(("LMerr", "LMlag", "RLMerr", "RLMlag", "SARMA"))
    if ols.squared_error:
        variance = ols.squared_error / factor.row_count
        lagged_fit = factor.matrix(lag_column_names(terms)) @ ols.coefficients
        lag_score = (
            float(ols.residual @ factor.matrix(lag_column_names([TARGET_COLUMN]))[:, 0])
            / variance
        )
        error_score = lag_score - float(ols.residual @ lagged_fit) / variance
        trace = compute_score_trace(regression.graph, regression.zones)
        scaled_lag_rss = (
            solve(factor.matrix(terms), lagged_fit).squared_error / variance
        )
        information = trace + scaled_lag_rss
        statistics["LMerr"] = _safe_divide(error_score**2, trace)
        statistics["LMlag"] = _safe_divide(lag_score**2, information)
        if trace and scaled_lag_rss:
            adjusted_score = error_score - trace * lag_score / information
            statistics["RLMerr"] = (
                adjusted_score**2 * information / (trace * scaled_lag_rss)
            )
            statistics["RLMlag"] = (lag_score - error_score) ** 2 / scaled_lag_rss
            statistics["SARMA"] = statistics["LMerr"] + statistics["RLMlag"]
    rows = [
        (test, *_chi_squared_test(value, 2 if test == "SARMA" else 1))
        for test, value in statistics.items()
    ]
    return create_small_dataframe(
        regression.spark, rows, f"test string, {_TEST_RESULT_SCHEMA}"
    )


def lr_tests(
    spark: SparkSession, full_model: Model, nested_models: Sequence[Model]
) -> DataFrame:
    """Run a likelihood ratio test against each nested model. A small p-value rejects the nested model."""
    rows = []
    for model in nested_models:
        has_likelihoods = (
            full_model.log_likelihood is not None and model.log_likelihood is not None
        )
        statistic = (
            max(0.0, 2 * (full_model.log_likelihood - model.log_likelihood))
            if has_likelihoods
            else None
        )
        rows.append(
            (
                model.kind,
                *_chi_squared_test(statistic, full_model.parameters - model.parameters),
            )
        )
    return create_small_dataframe(spark, rows, f"against string, {_TEST_RESULT_SCHEMA}")


def breusch_pagan(regression: Regression, model: Model) -> DataFrame:
    """Run the studentised Breusch-Pagan heteroskedasticity test (Koenker 1981) on the spatially filtered design."""
    columns = [*model.coefficients, TARGET_COLUMN]
    lam = model.lam
    sigma2 = model.sigma2
    coefficients = np.array(list(model.coefficients.values()))

    def compute_cross_products(batch: np.ndarray) -> np.ndarray:
        filtered = batch[:, : len(columns)] - lam * batch[:, len(columns) :]
        centred_squares = (
            filtered[:, -1] - filtered[:, :-1] @ coefficients
        ) ** 2 - sigma2
        return np.append(
            centred_squares @ filtered[:, :-1], centred_squares @ centred_squares
        )

    statistic = None
    dof = max(len(coefficients) - 1, 0)
    if sigma2 and dof:
        *cross_products, total_ss = tree_aggregate_batches(
            regression.design,
            columns + lag_column_names(columns),
            compute_cross_products,
            operator.add,
        )
        if total_ss > 1e-20 * model.zone_count * sigma2**2:
            statistic = float(
                model.zone_count
                * (cross_products @ np.array(model.inverse_gram) @ cross_products)
                / total_ss
            )
    row = (model.zone_count, lam, *_chi_squared_test(statistic, dof))
    return create_small_dataframe(
        regression.spark, [row], f"n bigint, lambda double, {_TEST_RESULT_SCHEMA}"
    )


def fit_statistics(regression: Regression, models: Sequence[Model]) -> DataFrame:
    """Return each model's error variance, log-likelihood, AIC, Nagelkerke R-squared and residual quartiles."""
    row_count = regression.factor.row_count
    null_log_likelihood = normal_log_likelihood(
        regression.solve(regression.factor.independent([INTERCEPT])).squared_error,
        row_count,
    )
    rows = []
    for model in models:
        log_likelihood = model.log_likelihood
        r_squared = (
            None
            if log_likelihood is None
            else 1 - math.exp(-2 * (log_likelihood - null_log_likelihood) / row_count)
        )
        rows.append(
            (
                model.kind,
                row_count,
                model.parameters,
                model.lam,
                model.sigma2,
                log_likelihood,
                model.aic,
                r_squared,
            )
        )
    base_schema = "model string, n bigint, parameters int, lambda double"
    summary_df = create_small_dataframe(
        regression.spark,
        rows,
        f"{base_schema}, sigma2 double, log_likelihood double, aic double, nagelkerke_r2 double",
    )
    residuals_df = materialize(residuals(regression, models)).unpivot(
        "gnd_id", None, "model", "residual"
    )
    return summary_df.join(
        compute_exact_quantiles(
            residuals_df, ["model"], "residual", _RESIDUAL_QUANTILES
        ),
        "model",
        "left",
    )


def residuals(regression: Regression, models: Sequence[Model]) -> DataFrame:
    """Return the training zones with one residual column per model, named after the model kind."""
    return regression.design.selectExpr(
        "gnd_id", *(f"{model.residual()} AS {model.kind}" for model in models)
    )


def _safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    return numerator / denominator if numerator is not None and denominator else None


def _chi_squared_test(
    statistic: float | None, dof: int
) -> tuple[float | None, int, float | None]:
    return statistic, dof, tails.chi_squared_p_value(statistic, dof)
