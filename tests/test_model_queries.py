"""Check the index and model queries against a dense-matrix reference implementation."""

from __future__ import annotations

import math
import shutil
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.dense import (
    DenseStudy,
    chi_squared_tail,
    design,
    compute_eigenvalues,
    fit_principal_component,
    student_tail,
)
from tests.support import assert_same_rows, get_data_folder, run_reference_sql
from zonesense.columns import MOBILE_FEATURES
from zonesense.models.predictors import PREDICTORS, PREDICTOR_SOURCES
from zonesense.models.regression import MODEL_KINDS
from zonesense.plans.study import Study
from zonesense.queries import audits, maps, models, stages, zones

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def dense(tables) -> DenseStudy:
    return DenseStudy(tables)


@pytest.fixture(scope="module")
def ask(spark, tables):
    """Yield a query runner backed by a shared study, so features are computed only once per module."""
    study = Study(spark, tables).keep("zone_features")
    with pytest.MonkeyPatch.context() as patch:
        for module in (audits, maps, models, stages, zones):
            patch.setattr(module, "Study", lambda *_: study)
        yield lambda query: query(spark, tables).toArrow()


@pytest.fixture(scope="module")
def lam(ask) -> float:
    return ask(models.fit_sdem).to_pandas().set_index("term").estimate["lambda"]


def get_provinces(ids: pd.Index) -> pd.Index:
    return ids.astype(str).str[0].rename("province")


def assert_chi_squared_tails(p_values, statistics, dof) -> None:
    np.testing.assert_allclose(
        p_values, np.vectorize(chi_squared_tail)(statistics, dof), 1e-5, 1e-10
    )


def test_zone_indices(ask, dense):
    assert_same_rows(
        ask(stages.zone_indices),
        pd.concat(dense.scores, names=["block"]).reset_index(),
        TOLERANCE,
    )


def test_index_loadings(ask, dense):
    loadings = {
        name: pd.DataFrame(
            {
                "mean": index.block.mean(),
                "sd": index.block.std(),
                "loading": index.loadings,
            }
        ).assign(complete_rows=index.complete, variance_share=index.share)
        for name, index in dense.indices.items()
    }
    assert_same_rows(
        ask(zones.index_loadings),
        pd.concat(loadings, names=["block", "feature"]).reset_index(),
        TOLERANCE,
    )


def test_index_agreement(ask, dense):
    rows = []
    for a, b in combinations(sorted(dense.scores), 2):
        paired = pd.DataFrame({a: dense.scores[a], b: dense.scores[b]}).dropna()
        rows.append(
            (
                a,
                b,
                len(paired),
                paired.corr().at[a, b],
                paired.round(8).rank().corr().at[a, b],
            )
        )
    actual = ask(zones.index_agreement)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.column_names), TOLERANCE)


def test_mobile_index_change(ask, tables):
    records = pq.read_table(f"{tables}/voice_records.parquet")
    is_before = pc.field("call_time") < "20240219000000"
    before, after = (
        run_reference_sql(
            "zone_features", tables, voice_records=records.filter(predicate)
        )
        .to_pandas()
        .set_index("gnd_id")
        for predicate in (is_before, ~is_before)
    )
    index = fit_principal_component(before)
    expected = pd.DataFrame(
        {"index_before": index.score(before), "index_after": index.score(after)}
    )
    assert_same_rows(ask(zones.mobile_index_change), expected.reset_index(), TOLERANCE)


def test_model_table(ask, dense):
    assert_same_rows(ask(models.model_table), dense.table.reset_index(), TOLERANCE)


def test_predictor_correlations(ask, dense):
    not_null = dense.train.notna().astype(int)
    correlations = dense.train.corr()
    rows = [
        (a, b, not_null[a] @ not_null[b], correlations.at[a, b])
        for a, b in combinations(sorted(dense.train), 2)
    ]
    actual = ask(models.predictor_correlations)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.column_names), TOLERANCE)


def test_correlation_filter(ask, dense):
    assert dense.filter.dropped.any()
    assert_same_rows(
        ask(models.correlation_filter),
        dense.filter.rename_axis("feature").reset_index(),
        TOLERANCE,
    )


def test_predictor_scaling(ask, dense):
    train = dense.train[dense.kept]
    test = dense.scaled[~dense.is_train]
    expected = pd.concat(
        [split.agg(["count", "mean", "std"]) for split in (train, test)]
    ).T.reset_index()
    actual = ask(models.predictor_scaling)
    assert_same_rows(actual, expected.set_axis(actual.column_names, axis=1), TOLERANCE)


def test_prepare_model_data(ask, dense):
    expected = pd.concat(
        [dense.is_train, dense.scaled.reindex(columns=PREDICTORS), dense.table.pc_1],
        axis=1,
    )
    assert_same_rows(ask(stages.prepare_model_data), expected.reset_index(), TOLERANCE)


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_coefficients(ask, dense, kind):
    actual = ask(getattr(models, f"fit_{kind}")).to_pandas().set_index("term")
    model = dense.fit(kind, actual.estimate.get("lambda"))
    n_obs, n_terms = model.filtered.shape
    variance = (
        model.sigma2
        if "lambda" in actual.index
        else model.sigma2 * n_obs / (n_obs - n_terms)
    )
    std_errors = np.sqrt(
        variance * np.linalg.inv(model.filtered.T @ model.filtered).diagonal()
    )
    np.testing.assert_allclose(
        actual.estimate[model.coefficients.index],
        model.coefficients,
        TOLERANCE,
        TOLERANCE,
    )
    np.testing.assert_allclose(
        actual.std_error[model.coefficients.index], std_errors, 1e-6
    )
    np.testing.assert_allclose(actual.statistic, actual.estimate / actual.std_error)
    if "lambda" in actual.index:
        weights = dense.weights(dense.fitted)
        b = weights @ np.linalg.inv(np.eye(n_obs) - model.lam * weights)
        information = np.sum(b * b.T) + np.sum(b * b) - 2 * np.trace(b) ** 2 / n_obs
        assert model.lam == pytest.approx(dense.fit(kind).lam, abs=0.002)
        assert actual.std_error["lambda"] == pytest.approx(information**-0.5, rel=0.02)
        assert_chi_squared_tails(actual.p_value, actual.statistic**2, 1)
    else:
        np.testing.assert_allclose(
            actual.p_value,
            actual.statistic.apply(student_tail, df=n_obs - n_terms),
            1e-5,
            1e-10,
        )


def test_lambda_matches_reference_for_thousands_of_zones(spark):
    folder = get_data_folder("sf0.01")
    assert Study(spark, folder).fit("sdem").lam == pytest.approx(
        DenseStudy(folder).fit("sdem").lam, abs=0.002
    )


def test_lm_tests(ask, dense):
    ols = dense.fit("ols")
    weights = dense.weights(dense.fitted)
    y = dense.target[dense.fitted].to_numpy()
    trace = np.trace(weights.T @ weights + weights @ weights)
    a = ols.residuals @ weights @ ols.residuals / ols.sigma2
    b = ols.residuals @ weights @ y / ols.sigma2
    j = (
        trace
        + np.linalg.lstsq(ols.filtered, weights @ (y - ols.residuals))[1][0]
        / ols.sigma2
    )
    expected = {
        "LMerr": a**2 / trace,
        "LMlag": b**2 / j,
        "RLMlag": (b - a) ** 2 / (j - trace),
    }
    expected["RLMerr"] = (a - trace * b / j) ** 2 / (trace * (1 - trace / j))
    expected["SARMA"] = expected["LMlag"] + expected["RLMerr"]
    actual = ask(models.lm_tests).to_pandas().set_index("test")
    assert actual.statistic.to_dict() == pytest.approx(expected)
    assert_chi_squared_tails(
        actual.p_value, actual.statistic, 1 + (actual.index == "SARMA")
    )


def test_lr_tests(ask, dense):
    actual = ask(models.lr_tests).to_pandas().set_index("against")
    sdem_loglik = dense.fit("sdem").log_likelihood
    assert actual.df.to_dict() == {
        "sem": len(dense.kept),
        "slx": 1,
        "ols": len(dense.kept) + 1,
    }
    for kind, statistic in actual.statistic.items():
        assert statistic == pytest.approx(
            2 * (sdem_loglik - dense.fit(kind).log_likelihood), abs=0.25
        )
    assert_chi_squared_tails(actual.p_value, actual.statistic, actual.df)


def test_breusch_pagan(ask, dense):
    (actual,) = ask(models.breusch_pagan).to_pylist()
    model = dense.fit("sdem", actual["lambda"])
    centred_sq = model.residuals**2 - model.sigma2
    explained = model.filtered @ np.linalg.lstsq(model.filtered, centred_sq)[0]
    assert (actual["n"], actual["df"] + 1) == model.filtered.shape
    assert actual["statistic"] == pytest.approx(
        len(centred_sq) * explained @ explained / (centred_sq @ centred_sq)
    )
    assert_chi_squared_tails(actual["p_value"], actual["statistic"], actual["df"])


def test_model_fit_statistics(ask, dense):
    y = dense.target[dense.fitted]
    null_loglik = -len(y) / 2 * (math.log(2 * math.pi * y.var(ddof=0)) + 1)
    actual = ask(models.model_fit_statistics).to_pandas().set_index("model")
    assert sorted(actual.index) == sorted(MODEL_KINDS)
    for kind, row in actual.iterrows():
        model = dense.fit(kind, row["lambda"])
        assert (row.n, row.parameters) == (
            len(y),
            len(model.coefficients) + 1 + (kind in ("sem", "sdem")),
        )
        assert row.sigma2 == pytest.approx(model.sigma2)
        assert row.log_likelihood == pytest.approx(model.log_likelihood, abs=0.125)
        assert row.aic == pytest.approx(2 * row.parameters - 2 * row.log_likelihood)
        assert row.nagelkerke_r2 == pytest.approx(
            1 - math.exp(-2 * (row.log_likelihood - null_loglik) / len(y))
        )
        np.testing.assert_allclose(
            row.filter(like="residual"),
            np.quantile(model.residuals, np.arange(5) / 4),
            0,
            TOLERANCE,
        )


def test_sdem_impacts(ask, dense):
    actual = ask(models.sdem_impacts).to_pandas().set_index("feature").loc[dense.kept]
    model = dense.fit("sdem", actual["lambda"].iloc[0])
    sum_matrix = np.hstack(
        [np.zeros((len(actual), 1)), np.eye(len(actual)), np.eye(len(actual))]
    )
    covariance = model.sigma2 * np.linalg.inv(model.filtered.T @ model.filtered)
    np.testing.assert_allclose(
        [*actual.direct, *actual.indirect], model.coefficients[1:], TOLERANCE, TOLERANCE
    )
    np.testing.assert_allclose(
        actual.total, sum_matrix @ model.coefficients, TOLERANCE, TOLERANCE
    )
    np.testing.assert_allclose(
        actual.total_std_error**2,
        (sum_matrix @ covariance @ sum_matrix.T).diagonal(),
        1e-6,
    )
    assert_chi_squared_tails(
        actual.total_p_value, (actual.total / actual.total_std_error) ** 2, 1
    )


def test_estimate_zones(ask, dense, lam):
    assert_same_rows(
        ask(stages.estimate_zones), dense.estimates(lam).reset_index(), 1e-5
    )


def test_holdout_accuracy(ask, dense):
    rows, y = [], dense.target[dense.held_out]
    for kind in MODEL_KINDS:
        trend = dense.trend(dense.fit(kind))[dense.held_out]
        rows.append(
            (
                kind,
                len(y),
                np.sqrt(np.mean((trend - y) ** 2)),
                np.mean(abs(trend - y)),
                trend.corr(y),
            )
        )
    actual = ask(models.holdout_accuracy)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.column_names), 1e-3)


def test_targeting_accuracy(ask, dense):
    rows, census = [], dense.target[dense.held_out]
    for kind, percent in product(MODEL_KINDS, models.TARGETING_PERCENTS):
        quota = math.ceil(len(census) * percent / 100)
        selected_ids = (
            dense.trend(dense.fit(kind))[dense.held_out].nsmallest(quota).index
        )
        true_positives = selected_ids.isin(census.nsmallest(quota).index).sum()
        rows.append((kind, percent, quota, true_positives, true_positives / quota))
    actual = ask(models.targeting_accuracy)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.column_names))


def test_residual_morans_i(ask, dense):
    weights, rows = dense.weights(dense.fitted), []
    for kind in MODEL_KINDS:
        z = dense.fit(kind).residuals - dense.fit(kind).residuals.mean()
        rows.append(
            (
                kind,
                len(z),
                weights.any(axis=1).sum(),
                len(z) / weights.sum() * (z @ weights @ z) / (z @ z),
            )
        )
    actual = ask(models.residual_morans_i)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.column_names), 1e-3)


def test_complete_index_map(ask, dense, lam):
    census = dense.scores["census"].dropna()
    known_values = census.combine_first(dense.trend(dense.fit("sdem", lam))).to_frame(
        "value"
    )
    expected = dense.filled(known_values)
    source_masks = {
        "census": expected.index.isin(census.index),
        "model": expected.hops == 0,
        "neighbours": expected.hops > 0,
    }
    expected["source"] = np.select(
        list(source_masks.values()), list(source_masks), None
    )
    actual = ask(models.complete_index_map)
    assert_same_rows(actual, expected.reset_index()[actual.column_names], 1e-5)


def test_feature_block_comparison(ask, dense):
    mobile = [name for name in dense.kept if PREDICTOR_SOURCES[name] in MOBILE_FEATURES]
    feature_blocks = {
        "mobile": mobile,
        "satellite": dense.kept[len(mobile) :],
        "both": dense.kept,
    }
    actual = ask(models.feature_block_comparison).to_pandas().set_index("block")
    for block, predictors in feature_blocks.items():
        row = actual.loc[block]
        model = dense.fit("sdem", row["lambda"], predictors)
        assert row.predictor_count == len(predictors)
        assert row["lambda"] == pytest.approx(
            dense.fit("sdem", None, predictors).lam, abs=0.002
        )
        assert row.aic == pytest.approx(
            2 * (len(model.coefficients) + 2 - model.log_likelihood), abs=0.25
        )
        assert row.test_rmse**2 == pytest.approx(
            np.mean((dense.trend(model) - dense.target)[dense.held_out] ** 2)
        )


def test_province_cross_validation(ask, dense):
    ids = dense.target.index
    y = dense.target.to_numpy()
    rows = []
    for kind in ("ols", "slx"):
        z = design(dense.scorable.loc[ids], dense.weights(ids), kind).to_numpy()
        for province in get_provinces(ids).unique():
            is_test = get_provinces(ids) == province
            errors = (
                z[is_test] @ np.linalg.lstsq(z[~is_test], y[~is_test])[0] - y[is_test]
            )
            rows.append(
                (
                    province,
                    kind,
                    sum(~is_test),
                    sum(is_test),
                    errors.mean(),
                    np.sqrt(np.mean(errors**2)),
                )
            )
    actual = ask(models.province_cross_validation)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.column_names), TOLERANCE)


def test_score_zones_without_census(ask, dense, lam):
    counts = (dense.weights(dense.scorable.index) > 0).sum(axis=1)
    expected = pd.DataFrame(
        {
            "neighbour_count": counts,
            "lambda": lam,
            "estimate": dense.trend(dense.fit("sdem", lam)),
        }
    )
    assert_same_rows(
        ask(models.score_zones_without_census),
        expected.drop(dense.target.index).reset_index(),
        1e-5,
    )


def test_estimate_intervals(ask, dense, lam):
    ids = dense.scorable.index
    model = dense.fit("sdem", lam)
    design_matrix = design(dense.scorable, dense.weights(ids), "sdem")
    covariance = model.sigma2 * np.linalg.inv(model.filtered.T @ model.filtered)
    trend_var = (design_matrix * (design_matrix.to_numpy() @ covariance)).sum(axis=1)
    error_var = model.sigma2 * np.sum(
        np.linalg.inv(np.eye(len(ids)) - lam * dense.weights(ids)) ** 2, axis=1
    )
    expected = pd.DataFrame(
        {
            "lambda": lam,
            "estimate": dense.trend(model),
            "trend_std_error": trend_var**0.5,
        }
    )
    expected = expected.assign(pc_1=dense.target).drop(dense.fitted).reset_index()

    actual = ask(models.estimate_intervals)

    assert_same_rows(actual.select(list(expected)), expected, 1e-5)
    intervals = actual.to_pandas().set_index("gnd_id")
    np.testing.assert_allclose(
        intervals.std_error, (trend_var + error_var)[intervals.index] ** 0.5, 0.03
    )
    np.testing.assert_allclose(
        intervals.lower_bound, intervals.estimate - 1.96 * intervals.std_error
    )
    np.testing.assert_allclose(
        intervals.upper_bound, intervals.estimate + 1.96 * intervals.std_error
    )
    labelled = intervals[intervals.pc_1.notna()]
    assert (
        labelled.covered.tolist()
        == labelled.pc_1.between(labelled.lower_bound, labelled.upper_bound).tolist()
    )
    assert (
        0 < len(labelled) < len(intervals)
        and intervals.covered.drop(labelled.index).isna().all()
    )


def test_estimate_next_period(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "Study", Study)
    actual = models.estimate_next_period(spark, tables).toArrow()

    records = pq.read_table(f"{tables}/voice_records.parquet")
    is_before = pc.field("call_time") < "20240219000000"
    studies = {}
    for period, predicate in (("before", is_before), ("after", ~is_before)):
        folder = shutil.copytree(
            tables, tmp_path / period, ignore=shutil.ignore_patterns("voice_records*")
        )
        pq.write_table(records.filter(predicate), folder / "voice_records.parquet")
        studies[period] = DenseStudy(str(folder))
    baseline = studies["before"]
    lam = actual["lambda"][0].as_py()
    assert lam == pytest.approx(baseline.fit("sdem").lam, abs=0.005)
    model = baseline.fit("sdem", lam)
    train = baseline.train[baseline.kept]
    expected = pd.DataFrame({"lambda": lam}, baseline.table.index)
    for period, study in studies.items():
        scorable = ((study.table[baseline.kept] - train.mean()) / train.std()).dropna()
        weights = baseline.weights(scorable.index)
        expected[f"neighbours_{period}"] = pd.Series(
            (weights > 0).sum(axis=1), scorable.index
        )
        expected[f"estimate_{period}"] = (
            design(scorable, weights, "sdem") @ model.coefficients
        )
    assert expected.estimate_after.isna().any() and not expected.estimate_after.equals(
        expected.estimate_before
    )
    columns = [
        "lambda",
        "neighbours_before",
        "neighbours_after",
        "estimate_before",
        "estimate_after",
    ]
    assert_same_rows(actual, expected[columns].reset_index(), 1e-6)


def test_predict_with_neighbour_residuals(ask, dense, lam):
    ids = dense.scorable.index
    trend = dense.trend(dense.fit("sdem", lam))
    is_train = ids.isin(dense.fitted)
    whitening = np.eye(len(ids)) - lam * dense.weights(ids)
    signal = np.linalg.lstsq(
        whitening[:, ~is_train],
        -whitening[:, is_train] @ (dense.target - trend)[ids[is_train]],
    )[0]
    expected = pd.DataFrame(
        {
            "lambda": lam,
            "trend": trend[~is_train],
            "signal": signal,
            "fit": trend[~is_train] + signal,
        }
    )
    assert_same_rows(
        ask(models.predict_with_neighbour_residuals), expected.reset_index(), 5e-4
    )


def test_province_estimates(ask, dense, lam):
    estimates = dense.estimates(lam).assign(
        people=dense.satellite.population_count_worldpop, index=dense.target
    )
    rows = []
    for province, group in [
        ("all", estimates),
        *estimates.groupby(get_provinces(estimates.index)),
    ]:
        valid = group[
            group.fit.notna() & (group.people > 0) & np.isfinite(group.people)
        ]
        population = valid.people.sum(min_count=1)
        rows.append(
            (
                province,
                len(group),
                len(valid),
                population,
                valid.people @ valid["index"] / population,
                lam,
                valid.people @ valid.fit / population,
            )
        )
    actual = ask(models.province_estimates)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.column_names), 1e-5)


def test_lowest_decile_zones(ask, dense, lam):
    rows = (
        dense.estimates(lam)
        .dropna()
        .sort_index()
        .assign(index=dense.target, **{"lambda": lam})
    )
    groups = rows.groupby(get_provinces(rows.index))
    rows = rows.assign(
        province=get_provinces(rows.index),
        fit_rank=groups.fit.rank("first"),
        census_rank=groups["index"].rank("first"),
    )
    decile_size = np.ceil(groups.fit.transform("size") / 10)
    rows = rows.assign(confirmed=rows.census_rank <= decile_size)[
        rows.fit_rank <= decile_size
    ]
    actual = ask(models.lowest_decile_zones)
    assert_same_rows(actual, rows.reset_index()[actual.column_names], 1e-5)


def test_zone_attrition(ask, dense):
    actual = ask(audits.zone_attrition).to_pandas().set_index("gnd_id")
    retained_ids = {
        "sentinel": actual.index.drop(0),
        "no_polygon": dense.mapped,
        "no_overlap": dense.mobile.index,
        "mobile_missing": dense.mobile.dropna().index,
        "no_satellite": dense.satellite.index,
        "no_census": dense.shares.index,
        "index_missing": dense.shares.dropna().index,
        "predictor_missing": dense.scorable.index,
        "test": dense.fitted,
    }
    expected = np.select(
        [~actual.index.isin(ids) for ids in retained_ids.values()],
        list(retained_ids),
        "train",
    )
    assert all(ids.isin(actual.index).all() for ids in retained_ids.values())
    assert actual.status.tolist() == expected.tolist()


def test_global_morans_i(ask, dense):
    rows = []
    for name, values in (
        dense.satellite.reindex(dense.mapped)
        .assign(pc_1=dense.scores["census"])
        .items()
    ):
        values = values[np.isfinite(values)]
        weights = dense.weights(values.index)
        z = (values - values.mean()).to_numpy()
        n_linked = weights.any(axis=1).sum()
        rows.append(
            (
                name,
                len(z),
                n_linked,
                (
                    len(z) / n_linked * (z @ weights @ z) / (z @ z)
                    if values.nunique() > 1
                    else None
                ),
            )
        )
    actual = ask(maps.global_morans_i)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.column_names), TOLERANCE)


def test_local_index_clusters(ask, dense):
    index = dense.scores["census"].reindex(dense.mapped).dropna()
    weights = dense.weights(index.index)
    z = (index - index.mean()) / index.std(ddof=0)
    lag = weights @ z
    quadrant = np.where(
        weights.any(axis=1),
        np.where(z > 0, "H", "L") + np.where(lag > 0, "H", "L"),
        "isolated",
    )
    expected = pd.DataFrame(
        {"z": z, "lag_z": lag, "local_i": z * lag, "quadrant": quadrant}
    )
    assert_same_rows(ask(maps.local_index_clusters), expected.reset_index(), TOLERANCE)


def test_approx_weight_traces(ask, dense):
    actual = ask(maps.approx_weight_traces).to_pandas()
    eigvals = compute_eigenvalues(dense.weights(dense.mapped))
    assert sorted(actual.k) == list(range(5, 61))
    assert set(actual.zone_count) == {len(eigvals)}
    np.testing.assert_allclose(
        actual.trace,
        [np.sum(eigvals**k) for k in actual.k],
        0,
        0.05 * math.sqrt(len(eigvals)),
    )


def test_log_determinant(ask, dense):
    actual = ask(maps.log_determinant).to_pandas()
    eigvals = compute_eigenvalues(dense.weights(dense.mapped))
    assert sorted(actual.lambda_percent) == list(range(-90, 91, 10))
    np.testing.assert_allclose(
        actual.log_det,
        [np.log1p(-percent / 100 * eigvals).sum() for percent in actual.lambda_percent],
        0.005,
    )


def test_fill_zone_gaps(ask, dense):
    assert_same_rows(ask(maps.fill_zone_gaps), dense.filled(dense.mobile).reset_index())
