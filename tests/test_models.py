"""Test moments, predictor screening and regressions on small inputs, including degenerate cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import dense
from tests.support import (
    collect_by_key,
    create_edges_df,
    create_dataframe,
    build_lattice_pairs,
)
from zonesense.functions import tails
from zonesense.graph.blocks import BlockedGraph
from zonesense.models import diagnostics, prediction, preprocessing
from zonesense.models.indices import Index
from zonesense.models.moments import pairwise_moments
from zonesense.models.predictors import stratified_split
from zonesense.models.preprocessing import Preprocessing
from zonesense.models.regression import (
    MODEL_KINDS,
    LambdaAtBoundaryWarning,
    Model,
    Regression,
)

X1 = "double(7 * id % 11)"
X2 = "double(id * id % 13)"
TARGET_EXPR = f"1 + 2 * {X1} - {X2} + id % 6 + id DIV 6 + 5 * id % 7"


def create_zones_df(spark, count: int, target: str = TARGET_EXPR, **predictors: str):
    columns = (f"{expr} AS {name}" for name, expr in predictors.items())
    return spark.range(count).selectExpr(
        "id AS gnd_id", *columns, f"double({target}) AS pc_1", "true AS is_train"
    )


@pytest.fixture(scope="module")
def graph(spark):
    return BlockedGraph(create_edges_df(spark, build_lattice_pairs(6)))


@pytest.fixture(scope="module")
def regression(spark, graph):
    return Regression(
        create_zones_df(spark, 36, x1=X1, x2=X2), ["x1", "x2"], graph, keep_design=True
    )


@pytest.mark.parametrize(
    "kind, coefficients, lam, log_likelihood",
    [
        ("ols", [9.13086, 1.83901, -0.90699], 0, -91.65478),
        ("slx", [2.33777, 1.73582, -0.49307, -0.60665, 1.28834], 0, -87.93540),
        ("sem", [9.33910, 1.89124, -0.98872], 0.76859, -82.78348),
        ("sdem", [13.41289, 1.76509, -1.03054, -0.50270, -0.10942], 0.76850, -82.30960),
    ],
)
def test_model_fits_on_lattice(regression, kind, coefficients, lam, log_likelihood):
    model = regression.fit(kind)
    assert [
        *model.coefficients.values(),
        model.lam,
        model.log_likelihood,
    ] == pytest.approx([*coefficients, lam, log_likelihood], abs=1e-4)


def test_diagnostics_and_estimates_on_lattice(regression, graph):
    statistics = {
        test: values[0]
        for test, values in collect_by_key(diagnostics.lm_tests(regression)).items()
    }
    expected = {
        "LMerr": 21.96087,
        "LMlag": 2.74745,
        "RLMerr": 24.37537,
        "RLMlag": 5.16194,
        "SARMA": 27.12282,
    }
    assert statistics == pytest.approx(expected, abs=1e-4)
    model = regression.fit("sdem")
    assert diagnostics.breusch_pagan(
        regression, model
    ).first().statistic == pytest.approx(2.50452, abs=1e-4)
    summary = diagnostics.fit_statistics(regression, [model]).first()
    assert (summary.sigma2, summary.aic, summary.nagelkerke_r2) == pytest.approx(
        (4.87690, 178.61919, 0.90678), abs=1e-4
    )
    corner = (
        prediction.indexed_zone_estimates(regression.zones, graph.edges, model)
        .where("gnd_id = 0")
        .first()
    )
    assert (corner.trend, corner.signal, corner.fit) == pytest.approx(
        (9.12810, -3.24876, 5.87934), abs=1e-4
    )


def test_model_round_trips_and_rejects_missing_predictors(
    spark, regression, graph, tmp_path
):
    model = regression.fit("sdem")
    model.save(spark, str(tmp_path / "model.json"))
    assert Model.load(spark, str(tmp_path / "model.json")) == model
    with pytest.raises(ValueError, match="x2"):
        prediction.unindexed_zone_estimates(
            regression.zones.drop("x2"), graph.edges, model
        )


def test_collinear_terms_are_dropped(spark, graph, regression):
    zones = create_zones_df(spark, 36, x1=X1, copy=f"3 - 2 * {X1}", x2=X2)
    model = Regression(zones, ["x1", "copy", "x2"], graph, ["sdem"]).fit("sdem")
    assert model.coefficients == pytest.approx(
        regression.fit("sdem").coefficients, abs=1e-4
    )
    assert (
        collect_by_key(diagnostics.coefficient_table(spark, model))["lag_copy"]
        == (None,) * 4
    )
    assert collect_by_key(diagnostics.impacts(spark, model))["copy"][1:] == (None,) * 5


def test_models_reduce_to_ols_without_neighbours(spark, regression):
    edgeless_regression = Regression(
        regression.zones, ["x1", "x2"], BlockedGraph(create_edges_df(spark, []))
    )
    *nested_models, full_model = map(edgeless_regression.fit, MODEL_KINDS)
    assert full_model.coefficients == pytest.approx(regression.fit("ols").coefficients)
    assert collect_by_key(diagnostics.coefficient_table(spark, full_model))[
        "lambda"
    ] == (0, None, None, None)
    assert collect_by_key(diagnostics.lr_tests(spark, full_model, nested_models)) == {
        "sem": (0, 0, None),
        "slx": (0, 1, 1),
        "ols": (0, 1, 1),
    }
    assert {
        row.statistic for row in diagnostics.lm_tests(edgeless_regression).collect()
    } == {None}


@pytest.mark.parametrize("count", [0, 1, 3])
def test_diagnostics_return_nulls_for_too_few_zones(spark, graph, count):
    regression = Regression(
        create_zones_df(spark, count, x1=X1, x2=X2),
        ["x1", "x2"],
        graph,
        keep_design=True,
    )
    models = [regression.fit(kind) for kind in MODEL_KINDS]
    assert {len(model.coefficients) for model in models} == {count}
    assert {
        row.std_error
        for row in diagnostics.coefficient_table(spark, models[0]).collect()
    } == {None}
    assert [
        (row.n, row.aic)
        for row in diagnostics.fit_statistics(regression, models).collect()
    ] == [(count, None)] * 4
    assert diagnostics.breusch_pagan(regression, models[-1]).first().statistic is None


def test_warns_when_lambda_is_at_boundary(spark):
    edges = create_edges_df(spark, build_lattice_pairs(14))
    zones = create_zones_df(spark, 196, "id % 14 + id DIV 14", x1=X1)
    with pytest.warns(LambdaAtBoundaryWarning):
        model = Regression(zones, ["x1"], BlockedGraph(edges), ["sem"]).fit("sem")
    pdf = zones.toPandas()
    expected = dense.fit(
        pdf[["x1"]],
        pdf.pc_1,
        dense.build_weight_matrix(edges.toPandas(), pdf.index),
        "sem",
    )
    assert model.lambda_at_edge
    assert (model.lam, model.log_likelihood) == pytest.approx(
        (expected.lam, expected.log_likelihood), rel=2e-3
    )


@pytest.mark.parametrize("lam", [-0.8, 0.5, 0.93])
def test_fit_is_accurate_when_many_zones_with_random_ids_share_probe_vectors(
    spark, lam
):
    rng = np.random.default_rng(3)
    ids = pd.Index(rng.choice(10**10, 1600, replace=False), name="gnd_id")
    edges = create_edges_df(
        spark, ids.to_numpy()[np.array(build_lattice_pairs(40))].tolist()
    )
    weights = dense.build_weight_matrix(edges.toPandas(), ids)
    pdf = pd.DataFrame({"x": rng.normal(size=1600)}, ids)
    pdf["pc_1"] = pdf.x + np.linalg.solve(
        np.eye(1600) - lam * weights, rng.normal(size=1600)
    )
    regression = Regression(
        spark.createDataFrame(pdf.reset_index()), ["x"], BlockedGraph(edges), ["sem"]
    )
    model = regression.with_lambda_error(regression.fit("sem"))
    b = weights @ np.linalg.inv(np.eye(1600) - model.lam * weights)
    assert model.lam == pytest.approx(
        dense.fit(pdf[["x"]], pdf.pc_1, weights, "sem").lam, abs=0.002
    )
    assert model.lam_std_error == pytest.approx(
        (np.sum(b * (b + b.T)) - b.trace() ** 2 / 800) ** -0.5, rel=0.02
    )


def test_pairwise_moments_handle_offsets_outliers_and_missing_values(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)), columns=list("abcd")
    ).round(2)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["flat_with_a"] = np.where(pdf.a.isna(), pdf.b, 0.1)
    pdf["wild_without_a"] = np.where(pdf.a.isna(), 1e12, pdf.c)
    actual = pairwise_moments(
        spark.createDataFrame(pdf.assign(d=pdf.d + 1e7)).repartition(5), list(pdf)
    )
    np.testing.assert_allclose(actual.correlation, pdf.corr(), atol=1e-8)
    np.testing.assert_allclose(actual.columns.sd, pdf.std())
    assert np.isnan(actual.correlation[0, 4])


def test_near_zero_variance_filter_is_exact_at_thresholds(spark):
    columns = {
        "all_different": "id",
        "constant": "if(id % 2 = 0, 0D, -1e-12)",
        "empty": "NULL",
        "at_the_ratio": "int(id < 200)",
        "over_the_ratio": "int(id < 199)",
        "at_the_share": "if(id < 400, id, 0)",
        "over_the_share": "if(id < 401, id, 0)",
        "two_peaks": "if(id < 300, id, id % 2)",
        "even_levels": "id % 300",
    }
    df = spark.range(0, 4000, 1, 4).selectExpr(
        *(f"double({expr}) AS {name}" for name, expr in columns.items())
    )
    expected_dropped = {"constant", "empty", "over_the_ratio", "at_the_share"}
    variance_results = preprocessing.near_zero_variance(df, list(columns))
    assert {
        result.feature for result in variance_results if result.dropped
    } == expected_dropped
    screening_results, _ = preprocessing.screen_predictors(df, list(columns))
    assert {
        result.feature for result in screening_results
    } == columns.keys() - expected_dropped


def test_correlation_tie_drops_alphabetically_later_predictor(spark):
    fitted = Preprocessing.fit(
        create_zones_df(spark, 50, twin=f"-{X1}", other=X2, first=X1),
        ["twin", "other", "first"],
    )
    assert fitted.predictors == ["other", "first"]


def test_index_ignores_constant_columns_and_breaks_sign_ties_by_name(spark):
    rows = [
        (1, 3.0, 1.0, 5.0),
        (2, 1.0, 3.0, 5.0),
        (3, 2.0, 2.0, None),
        (4, 2.0, 2.0, np.inf),
    ]
    features_df = create_dataframe(
        spark, rows, "gnd_id long, b double, a double, c double"
    )
    index = Index.fit(features_df)
    assert index.loadings == pytest.approx([-(0.5**0.5), 0.5**0.5, 0])
    assert [row.pc_1 for row in index.score(features_df).collect()] == pytest.approx(
        [-(3**0.5), 3**0.5, None, None]
    )
    constant_df = features_df.select("gnd_id", "c")
    assert {
        row.pc_1 for row in Index.fit(constant_df).score(constant_df).collect()
    } == {None}


def test_stratified_split_samples_exact_fraction_per_province(spark):
    zones = create_dataframe(
        spark,
        [(zone,) for zone in (*range(100, 200), *range(20, 24), *range(30, 40))],
        "gnd_id long",
    )
    split = stratified_split(zones, 0.55)
    assert collect_by_key(split.where("is_train").groupBy("province").count()) == {
        "1": (55,),
        "2": (3,),
        "3": (6,),
    }
    assert collect_by_key(split) == collect_by_key(
        stratified_split(zones.repartition(3), 0.55)
    )
    assert collect_by_key(split) != collect_by_key(
        stratified_split(zones, 0.55, seed=1)
    )


def test_p_values_match_published_critical_values():
    student_t_cases = [
        (12.706205, 1),
        (4.302653, 2),
        (2.228139, 10),
        (1.979930, 120),
        (1.959964, 10**10),
    ]
    chi_squared_cases = [
        (3.841459, 1),
        (5.991465, 2),
        (11.070498, 5),
        (124.342113, 100),
    ]
    p_values = [
        tails.student_t_two_sided_p_value(*case) for case in student_t_cases
    ] + [tails.chi_squared_p_value(*case) for case in chi_squared_cases]
    assert [*p_values, tails.normal_two_sided_p_value(-1.959964)] == pytest.approx(
        [0.05] * 10, rel=1e-5
    )
    assert tails.student_t_two_sided_p_value(1000, 2) == pytest.approx(
        1 - 1000 / (1000**2 + 2) ** 0.5
    )
    assert (
        tails.normal_two_sided_p_value(7),
        tails.student_t_two_sided_p_value(0, 5),
        tails.chi_squared_p_value(1, 0),
    ) == (0, 1, None)
