"""Four regression models of the census index y on the predictors X.

=====  ==========================  ===========================
kind   design matrix Z             errors
=====  ==========================  ===========================
ols    intercept and X             independent
slx    intercept, X and WX         independent
sem    intercept and X             ``u = lambda W u + noise``
sdem   intercept, X and WX         ``u = lambda W u + noise``
=====  ==========================  ===========================

For a given lambda, the maximum-likelihood coefficients are the least-squares fit of Ay on AZ, where
``A = I - lambda W`` (Ord 1975). Both are linear combinations of a fixed set of columns and their spatial lags, so a
single QR factorisation can be reused for every model, predictor subset and lambda.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.concurrency import run_concurrently
from zonesense.columns import TARGET_COLUMN
from zonesense.functions.numeric import or_none, weighted_sum
from zonesense.graph.blocks import BlockedGraph, compute_higher_order_lags
from zonesense.graph.spectrum import (
    StochasticTraceEstimator,
    Spectrum,
    steps_for_lambda,
)
from zonesense.models.least_squares import QRFactor, Solution, factorise, solve
from zonesense.sources import files

MODEL_KINDS = ("ols", "slx", "sem", "sdem")
LAGGED_PREDICTOR_KINDS = frozenset({"slx", "sdem"})
SPATIAL_ERROR_KINDS = frozenset({"sem", "sdem"})

INTERCEPT = "intercept"
MAX_LAMBDA = 0.99

# The initial estimate of W's spectrum is accurate up to this lambda, and is refined only if the fit finds a larger one.
_TYPICAL_LAMBDA = 0.7


class LambdaAtBoundaryWarning(UserWarning):
    """The likelihood is still increasing at the lambda boundary, so the model is probably misspecified."""


def lag_column_names(names: Sequence[str]) -> list[str]:
    """Return the spatial lag column name for each of the given columns."""
    return [f"lag_{name}" for name in names]


def with_intercept(zones: DataFrame) -> DataFrame:
    """Add an intercept column of ones to ``zones``, replacing any existing one."""
    return zones.drop(INTERCEPT).selectExpr("*", f"1D AS {INTERCEPT}")


def design_terms(kind: str, predictors: Sequence[str]) -> list[str]:
    """Return the ordered design matrix columns for a model kind."""
    return [
        INTERCEPT,
        *predictors,
        *(lag_column_names(predictors) if kind in LAGGED_PREDICTOR_KINDS else ()),
    ]


@dataclass(frozen=True)
class Model:
    """A fitted regression model. ``coefficients`` omits terms that are linear combinations of earlier ones."""

    kind: str
    predictors: list[str]
    zone_count: int
    coefficients: dict[str, float]
    inverse_gram: list[list[float]]
    squared_error: float
    log_likelihood: float | None
    lam: float = 0.0
    lam_std_error: float | None = None

    @property
    def lambda_at_edge(self) -> bool:
        """Whether lambda is at the boundary of its range rather than at an interior maximum of the likelihood."""
        return abs(self.lam) > MAX_LAMBDA - 1e-4

    @property
    def sigma2(self) -> float | None:
        """The mean squared residual."""
        return self.squared_error / self.zone_count if self.zone_count else None

    @property
    def parameters(self) -> int:
        """The number of estimated parameters: coefficients, variance and, for spatial error models, lambda."""
        return len(self.coefficients) + 1 + (self.kind in SPATIAL_ERROR_KINDS)

    @property
    def aic(self) -> float | None:
        """The Akaike information criterion; lower is better."""
        return (
            None
            if self.log_likelihood is None
            else 2 * self.parameters - 2 * self.log_likelihood
        )

    @property
    def degrees_of_freedom(self) -> int:
        """The residual degrees of freedom: the number of zones minus the number of coefficients."""
        return self.zone_count - len(self.coefficients)

    def std_error(self, *terms: str) -> float | None:
        """Return the standard error of the sum of the terms' coefficients, or ``None`` if any was not fitted."""
        divisor = (
            self.zone_count
            if self.kind in SPATIAL_ERROR_KINDS
            else self.degrees_of_freedom
        )
        if not divisor or not set(terms) <= self.coefficients.keys():
            return None
        term_mask = np.isin(list(self.coefficients), terms).astype(float)
        return math.sqrt(
            term_mask
            @ np.array(self.inverse_gram)
            @ term_mask
            * self.squared_error
            / divisor
        )

    def residual(self) -> str:
        """Return a SQL expression for ``A (y - Z b)`` over the ``design`` of the regression that fitted this model."""
        weights = {
            TARGET_COLUMN: 1.0,
            **{term: -coef for term, coef in self.coefficients.items()},
        }
        if not self.lam:
            return weighted_sum(weights)
        lag_weights = {
            f"lag_{term}": -self.lam * weight for term, weight in weights.items()
        }
        return f"({weighted_sum(weights)} + {weighted_sum(lag_weights)})"

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_json(
            spark, path, {"model": asdict(self), "lambda_at_edge": self.lambda_at_edge}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by ``save``."""
        return cls(**files.read_json(spark, path)["model"])


class Regression:
    """Precomputes the statistics needed by the given model kinds in Spark, so that ``fit`` is fast.

    ``zones`` must contain ``gnd_id``, the predictors and the target with no missing values, and is scanned several
    times. W is standardised over these training zones; ``ols`` alone needs no graph. ``keep_design`` checkpoints the
    design columns and their lags, which is worthwhile if residuals will be analysed.
    """

    def __init__(
        self,
        zones: DataFrame,
        predictors: Sequence[str],
        graph: BlockedGraph | None,
        kinds: Sequence[str] = MODEL_KINDS,
        keep_design: bool = False,
    ) -> None:
        if not set(kinds) <= set(MODEL_KINDS):
            raise ValueError(
                f"the kinds of model are {', '.join(MODEL_KINDS)}, got {', '.join(kinds)}"
            )
        self.spark = zones.sparkSession
        self.zones = zones
        self.graph = graph
        self.predictors = list(predictors)
        self.kinds = tuple(kinds)
        (self.design, self.factor), (self._probing, self._spectrum) = run_concurrently(
            self.spark, lambda: self._reduce(keep_design), self._first_spectrum
        )

    def fit(self, kind: str, predictors: Sequence[str] | None = None) -> Model:
        """Fit one of the prepared model kinds on the given subset of predictors, or on all of them by default."""
        if kind not in self.kinds:
            raise ValueError(
                f"this regression was prepared for {', '.join(self.kinds)}, not {kind}"
            )
        predictors = self.predictors if predictors is None else list(predictors)
        terms = self.factor.independent(design_terms(kind, predictors))
        row_count = self.factor.row_count
        lam = 0.0
        log_determinant = 0.0
        if (
            kind in SPATIAL_ERROR_KINDS
            and not self._spectrum.is_zero
            and self.solve(terms).squared_error
        ):
            lam = self._likeliest_lambda(terms)
            log_determinant = self._spectrum.log_determinant(lam)
        solution = self.solve(terms, lam)
        model = Model(
            kind=kind,
            predictors=predictors,
            zone_count=row_count,
            coefficients=dict(zip(terms, solution.coefficients.tolist())),
            inverse_gram=solution.inverse_gram.tolist(),
            squared_error=solution.squared_error,
            log_likelihood=or_none(
                log_determinant
                + normal_log_likelihood(solution.squared_error, row_count)
            ),
            lam=lam,
        )
        if model.lambda_at_edge:
            warnings.warn(
                f"lambda of the {kind} is at the edge of its range: {lam:.2f}",
                LambdaAtBoundaryWarning,
                2,
            )
        return model

    def with_lambda_error(self, model: Model) -> Model:
        """Add ``lam_std_error`` to a model fitted by this regression. Requires one extra pass over the graph."""
        if (
            model.kind not in SPATIAL_ERROR_KINDS
            or self._spectrum.is_zero
            or not model.squared_error
        ):
            return model
        information = self._probing.lambda_information(self._spectrum, model.lam)
        return replace(
            model, lam_std_error=information**-0.5 if information > 0 else None
        )

    def solve(self, terms: Sequence[str], lam: float = 0.0) -> Solution:
        """Return the least-squares fit of Ay on AZ, where Z consists of the linearly independent ``terms``."""
        filtered_matrix = self._filtered([*terms, TARGET_COLUMN], lam)
        return solve(filtered_matrix[:, :-1], filtered_matrix[:, -1])

    def _filtered(self, names: Sequence[str], lam: float) -> np.ndarray:
        return self.factor.matrix(names) - (
            lam * self.factor.matrix(lag_column_names(names)) if lam else 0
        )

    def _reduce(self, keep_design: bool) -> tuple[DataFrame, QRFactor]:
        # Lag the intercept like any other column, because its lag is 0 rather than 1 for a zone with no neighbours.
        zones = with_intercept(self.zones)
        columns = [INTERCEPT, *self.predictors, TARGET_COLUMN]
        lag_order = max(
            (kind in LAGGED_PREDICTOR_KINDS) + (kind in SPATIAL_ERROR_KINDS)
            for kind in self.kinds
        )
        design = (
            compute_higher_order_lags(self.graph, zones, columns, lag_order)
            if lag_order
            else zones.select("gnd_id", *columns)
        )
        if keep_design:
            design = materialize(design)
        return design, factorise(design, design.columns[1:])

    def _first_spectrum(
        self,
    ) -> tuple[StochasticTraceEstimator, Spectrum] | tuple[None, None]:
        if SPATIAL_ERROR_KINDS.isdisjoint(self.kinds):
            return None, None
        estimator = StochasticTraceEstimator(self.graph, self.zones)
        # Retaining the probe vectors needs a full shuffle, which costs as much as recomputing these few steps on demand.
        return estimator, estimator.spectrum(
            steps_for_lambda(_TYPICAL_LAMBDA), keep=False
        )

    def _likeliest_lambda(self, terms: Sequence[str]) -> float:
        # In an orthonormal basis of the columns, the filtered Gram matrix is as well conditioned as A'A.
        names = [*terms, TARGET_COLUMN]
        row_count = self.factor.row_count
        q, r = np.linalg.qr(self.factor.matrix(names))
        lagged_q = self.factor.matrix(lag_column_names(names)) @ np.linalg.inv(r)
        linear = q.T @ lagged_q + lagged_q.T @ q
        quadratic = lagged_q.T @ lagged_q

        def log_likelihood(lam: float) -> float:
            gram = np.eye(len(names)) - lam * linear + lam**2 * quadratic
            squared_error = (r[-1, -1] * np.linalg.cholesky(gram)[-1, -1]) ** 2
            return self._spectrum.log_determinant(lam) + normal_log_likelihood(
                squared_error, row_count
            )

        while (
            required_steps := steps_for_lambda(
                lam := _maximise_over_lambda(log_likelihood)
            )
        ) > self._spectrum.steps:
            self._spectrum = self._probing.spectrum(required_steps + 1)
        return lam


def normal_log_likelihood(squared_error: float, row_count: int) -> float:
    """Return the log-likelihood of i.i.d. normal residuals at the MLE of the variance; infinite for a perfect fit."""
    return (
        -row_count / 2 * (math.log(2 * math.pi * squared_error / row_count) + 1)
        if squared_error
        else math.inf
    )


def _maximise_over_lambda(objective: Callable[[float], float]) -> float:
    """Grid search the full lambda range, then refine the maximum by repeatedly halving the step size."""
    grid, step_size = np.linspace(-MAX_LAMBDA, MAX_LAMBDA, 41, retstep=True)
    best = max(grid, key=objective)
    while step_size > 1e-6:
        step_size /= 2
        best = max(
            np.clip(
                [best, best - step_size, best + step_size], -MAX_LAMBDA, MAX_LAMBDA
            ),
            key=objective,
        )
    return float(best)
