"""Reference indices and models built with pandas and dense matrices, used to validate the distributed results."""

from __future__ import annotations

from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pandas as pd

from tests.support import create_duckdb_connection, run_reference_sql
from zonesense.models.predictors import PREDICTORS


def build_weight_matrix(edges: pd.DataFrame, ids: pd.Index) -> np.ndarray:
    """Build the row-standardised spatial weight matrix restricted to ``ids``."""
    subgraph_edges = edges[edges.src.isin(ids) & edges.dst.isin(ids)]
    adjacency = np.zeros((len(ids), len(ids)))
    adjacency[
        ids.get_indexer(subgraph_edges.src), ids.get_indexer(subgraph_edges.dst)
    ] = 1
    return adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)


def compute_eigenvalues(weights: np.ndarray) -> np.ndarray:
    return np.linalg.eigvalsh(np.sqrt(weights * weights.T))


def fit_principal_component(features: pd.DataFrame) -> SimpleNamespace:
    features = features.where(np.isfinite(features))
    complete_rows = features.dropna()
    non_constant = complete_rows.loc[:, complete_rows.nunique() > 1]
    eigenvalues, eigenvectors = np.linalg.eigh(non_constant.corr())
    loadings = pd.Series(eigenvectors[:, -1], non_constant.columns).reindex(
        features.columns, fill_value=0
    )
    loadings *= np.sign(loadings[loadings.abs().idxmax()])

    def score(rows: pd.DataFrame) -> pd.Series:
        return (
            (rows.where(np.isfinite(rows)) - features.mean())
            / features.std().replace(0, 1)
            @ loadings
        )

    return SimpleNamespace(
        block=features,
        loadings=loadings,
        share=eigenvalues[-1] / len(eigenvalues),
        complete=len(complete_rows),
        score=score,
    )


def design(predictors: pd.DataFrame, weights: np.ndarray, kind: str) -> pd.DataFrame:
    parts = [pd.Series(1.0, predictors.index, name="(Intercept)"), predictors]
    if kind in ("slx", "sdem"):
        parts.append(
            pd.DataFrame(
                weights @ predictors.to_numpy(),
                predictors.index,
                "lag_" + predictors.columns,
            )
        )
    return pd.concat(parts, axis=1)


def fit(
    predictors: pd.DataFrame,
    target: pd.Series,
    weights: np.ndarray,
    kind: str,
    lam: float | None = None,
):
    """Fit a model at ``lam``, or estimate lambda by maximum likelihood with the exact log-determinant if omitted."""
    design_matrix = design(predictors, weights, kind)
    n_obs = len(target)
    eigenvalues = compute_eigenvalues(weights)
    z, y = design_matrix.to_numpy(), target.to_numpy()
    lag_z, lag_y = weights @ z, weights @ y

    def fit_at_lambda(value: float) -> SimpleNamespace:
        filtered = z - value * lag_z
        coefficients = np.linalg.lstsq(filtered, y - value * lag_y)[0]
        residuals = y - value * lag_y - filtered @ coefficients
        sigma2 = np.mean(residuals**2)
        return SimpleNamespace(
            lam=value,
            filtered=filtered,
            coefficients=pd.Series(coefficients, design_matrix.columns),
            residuals=residuals,
            sigma2=sigma2,
            log_likelihood=np.log1p(-value * eigenvalues).sum()
            - n_obs / 2 * (np.log(2 * np.pi * sigma2) + 1),
        )

    if kind in ("ols", "slx"):
        return fit_at_lambda(0.0)
    if lam is None:
        lam = 0.0
        for radius in (0.99, 0.1, 0.01):
            lam = max(
                np.linspace(lam - radius, lam + radius, 21).clip(-0.99, 0.99),
                key=lambda x: fit_at_lambda(x).log_likelihood,
            )
    return fit_at_lambda(lam)


class DenseStudy:
    """Reference pipeline from the SQL definitions of zone features and neighbours to the fitted models."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.edges = run_reference_sql("queen_neighbours", folder).to_pandas()
        self.mapped = pd.Index(
            create_duckdb_connection(folder)
            .sql("SELECT code_7 FROM zone_polygons")
            .df()
            .code_7,
            name="gnd_id",
        )
        self.satellite = (
            create_duckdb_connection(folder)
            .sql("SELECT * FROM satellite_features")
            .df()
            .set_index("gnd_id")
        )
        self.mobile, self.shares = self._zones("zone_features"), self._zones(
            "census_shares"
        )
        self.is_train = self._zones("stratified_split").is_train

    def _zones(self, query_name: str) -> pd.DataFrame:
        return (
            run_reference_sql(query_name, self.folder)
            .to_pandas()
            .set_index("gnd_id")
            .sort_index()
        )

    @cached_property
    def indices(self) -> dict[str, SimpleNamespace]:
        feature_sets = {
            "census": self.shares,
            "mobile": self.mobile,
            "satellite": self.satellite,
        }
        feature_sets["mobile_satellite"] = self.mobile.join(self.satellite)
        return {
            name: fit_principal_component(features)
            for name, features in feature_sets.items()
        }

    @cached_property
    def scores(self) -> dict[str, pd.Series]:
        return {
            name: index.score(index.block).rename("pc_1")
            for name, index in self.indices.items()
        }

    @cached_property
    def table(self) -> pd.DataFrame:
        wide_df = self._zones("predictor_values").pivot(
            columns="feature", values="model"
        )
        return wide_df[list(PREDICTORS)].join(self.scores["census"])

    @cached_property
    def train(self) -> pd.DataFrame:
        return self.table[self.is_train]

    @cached_property
    def filter(self) -> pd.DataFrame:
        variance_report = run_reference_sql(
            "near_zero_variance", self.folder
        ).to_pandas()
        abs_corr = (
            self.train[sorted(variance_report.feature[~variance_report.dropped])]
            .corr()
            .abs()
            .fillna(0)
        )
        report = pd.DataFrame(
            {"mean_abs_corr": (abs_corr.sum() - 1) / (len(abs_corr) - 1)}
        )
        report = report.sort_values("mean_abs_corr", ascending=False, kind="stable")
        dropped_for = {}
        for i, feature in enumerate(report.index):
            for other in report.index[i + 1 :]:
                if (
                    not {feature, other} & dropped_for.keys()
                    and abs_corr.at[feature, other] > 0.8
                ):
                    corr_sums = abs_corr.drop(index=list(dropped_for)).sum()
                    dropped_for.update(
                        {feature: other}
                        if corr_sums[feature] > corr_sums[other]
                        else {other: feature}
                    )
        return report.assign(
            visit_order=range(1, len(report) + 1),
            dropped=report.index.isin(dropped_for),
            rival=report.index.map(dropped_for.get),
        )

    @cached_property
    def kept(self) -> list[str]:
        return [
            name
            for name in PREDICTORS
            if name in self.filter.index[~self.filter.dropped]
        ]

    @cached_property
    def scaled(self) -> pd.DataFrame:
        return (self.table[self.kept] - self.train[self.kept].mean()) / self.train[
            self.kept
        ].std()

    @cached_property
    def scorable(self) -> pd.DataFrame:
        return self.scaled.dropna()

    @cached_property
    def target(self) -> pd.Series:
        return self.table.pc_1[self.scorable.index].dropna()

    @cached_property
    def fitted(self) -> pd.Index:
        return self.target.index[self.is_train[self.target.index]]

    @cached_property
    def held_out(self) -> pd.Index:
        return self.target.index.difference(self.fitted)

    def weights(self, ids: pd.Index) -> np.ndarray:
        return build_weight_matrix(self.edges, ids)

    def fit(
        self, kind: str, lam: float | None = None, predictors: list[str] | None = None
    ) -> SimpleNamespace:
        train_features = self.scorable.loc[self.fitted, predictors or self.kept]
        return fit(
            train_features,
            self.target[self.fitted],
            self.weights(self.fitted),
            kind,
            lam,
        )

    def trend(self, model: SimpleNamespace, ids: pd.Index | None = None) -> pd.Series:
        ids = self.scorable.index if ids is None else ids
        return (
            design(self.scorable.loc[ids], self.weights(ids), "slx")[
                model.coefficients.index
            ]
            @ model.coefficients
        )

    def estimates(self, lam: float) -> pd.DataFrame:
        model = self.fit("sdem", lam)
        trend = self.trend(model, self.fitted)
        signal = lam * self.weights(self.fitted) @ (self.target[self.fitted] - trend)
        train = pd.DataFrame(
            {"sample": "train", "fit": trend + signal, "trend": trend, "signal": signal}
        )
        trend = self.trend(model)[self.held_out]
        test = pd.DataFrame(
            {"sample": "test", "fit": trend, "trend": trend, "signal": 0.0}
        )
        return pd.concat([train, test]).reindex(self.mapped)

    def filled(self, values: pd.DataFrame) -> pd.DataFrame:
        filled = frontier = values.dropna().assign(hops=0)[["hops", *values.columns]]
        while len(
            neighbour_values := self.edges[~self.edges.src.isin(filled.index)].merge(
                frontier.rename_axis("dst").reset_index()
            )
        ):
            frontier = (
                neighbour_values.drop(columns="dst")
                .groupby("src")
                .mean()
                .assign(hops=lambda df: df.hops + 1)
            )
            filled = pd.concat([filled, frontier])
        return filled.reindex(self.mapped)


def integrate_upper_tail(log_density, start: float, end: float) -> float:
    """Return the probability mass above ``start`` for an unnormalised density on (0, end), using the midpoint rule."""

    def log_mass(lower_bound: float) -> float:
        step = (end - lower_bound) / 200_000
        return np.logaddexp.reduce(
            log_density(lower_bound + step * (np.arange(200_000) + 0.5))
        ) + np.log(step)

    return float(np.exp(log_mass(start) - log_mass(0)))


def chi_squared_tail(statistic: float, df: int) -> float:
    return integrate_upper_tail(
        lambda root: (df - 1) * np.log(root) - root**2 / 2,
        statistic**0.5,
        statistic**0.5 + 40,
    )


def student_tail(statistic: float, df: int) -> float:
    return integrate_upper_tail(
        lambda angle: (df - 1) * np.log(np.cos(angle)),
        np.arctan(abs(statistic) / df**0.5),
        np.pi / 2,
    )
