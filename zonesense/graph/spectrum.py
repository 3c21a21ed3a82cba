"""Matrix-free trace estimation for functions of W, such as the log-determinant in the spatial likelihood.

W has the same eigenvalues as the symmetric matrix S with entries ``1 / sqrt(degree_i degree_j)``. For a vector z of
random signs, the expectation of ``z' f(S) z`` is ``tr f(W)`` (Hutchinson 1990; Barry and Pace 1999). A few
multiplications by S give the Chebyshev moments of the eigenvalues, which define a Gauss quadrature rule that can be
reused for any smooth f.

Each zone has a random sign in one probe vector and zeros in the others (Bekas, Kokiopoulou and Saad 2007). All sampling
error then comes from nearby zones that share a probe, and zones with close ids never share one. Signs and probe
assignments are hashed from the id, so the result is independent of row order and partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame

from zonesense.cluster.frames import aggregate_by
from zonesense.functions.hashing import generate_signed_probes
from zonesense.graph.blocks import GraphBlock, BlockedGraph, BlockRecurrence

# The sampling error of a fitted lambda is below 1 / sqrt(zones * probes), so small maps get more probes.
SAMPLES = 2**20


@dataclass(frozen=True)
class Spectrum:
    """Gauss quadrature rule over the eigenvalues x of W: ``weights @ h(nodes)`` approximates ``sum(x^2 h(x))``.

    Since ``tr W = 0`` and ``tr W^2`` is exact, the two leading terms of every trace have no sampling error.
    ``steps`` is the number of matrix multiplications used for the estimate.
    """

    nodes: np.ndarray
    weights: np.ndarray
    steps: int

    @property
    def is_zero(self) -> bool:
        """Whether W is zero, meaning that no zone has a neighbour."""
        return not len(self.nodes)

    def power_trace(self, power: int) -> float:
        """Estimate ``tr(W^power)`` for a power of at least 2."""
        return float(self.weights @ self.nodes ** (power - 2))

    def log_determinant(self, lam: float) -> float:
        """Estimate ``ln det(I - lam W)``."""
        scaled = lam * self.nodes
        higher_order_terms = np.divide(
            np.log1p(-scaled) + scaled,
            scaled**2,
            out=-1 / 2 - scaled / 3,
            where=np.abs(scaled) > 1e-5,
        )
        return float(lam**2 * self.weights @ higher_order_terms) + 0.0


def steps_for_lambda(lam: float) -> int:
    """Return the number of multiplications needed to estimate the likelihood's traces at ``lam`` to about 0.1%."""
    decay = max(abs(lam), 0.1) / (1 + math.sqrt(1 - lam**2))
    return max(2, math.ceil(math.log(1e-3) / (2 * math.log(decay))))


def steps_for_power(power: int, error_per_zone: float) -> int:
    """Return the number of multiplications that bounds the ``tr(W^power)`` truncation error by ``error_per_zone``."""
    for steps in range(1, power):
        truncation_error = (
            sum(
                math.comb(power, k)
                for k in range(power + 1)
                if abs(2 * k - power) >= 2 * steps
            )
            / 2**power
        )
        if truncation_error <= error_per_zone:
            return steps
    return power


class StochasticTraceEstimator:
    """Estimate traces of W over ``zones`` with random probe vectors. Longer series resume from the previous state."""

    def __init__(
        self, graph: BlockedGraph, zones: DataFrame, min_probes: int = 8
    ) -> None:
        self._graph = graph
        self._zones = zones
        self._zone_count = zones.count()
        self._probes = max(min_probes, SAMPLES // (self._zone_count + 16))
        self._steps = 0
        self._iteration = graph.begin(
            zones, [], partial(_MomentRecurrence, probes=self._probes)
        )

    def spectrum(self, steps: int, keep: bool = True) -> Spectrum:
        """Estimate the spectrum using at least ``steps`` multiplications.

        If ``keep`` is false, a later call with more steps recomputes them.
        """
        self._iteration, self._steps = self._iteration.advanced(
            steps - self._steps, keep
        ), max(steps, self._steps)
        totals = dict(
            aggregate_by(
                self._iteration.results("at int, value double"), ["at"], "sum(value)"
            ).collect()
        )
        if not totals.get(0):
            return Spectrum(np.empty(0), np.empty(0), self._steps)
        square_trace, *moments = (totals[index] for index in range(len(totals)))
        nodes, weights = _compute_gauss_quadrature(*np.reshape(moments, (2, -1)))
        return Spectrum(nodes, square_trace * weights / weights.sum(), self._steps)

    def lambda_information(self, spectrum: Spectrum, lam: float) -> float:
        """Estimate the Fisher information (inverse variance) of lambda.

        This is ``tr(BB) + tr(B'B) - 2 tr(B)^2 / n`` for ``B = W (I - lam W)^-1``. ``tr(B'B)`` cannot be derived from
        the eigenvalues, so a few additional probes are multiplied by B's Chebyshev series.
        """
        inverse = 1 / (1 - lam * spectrum.nodes)
        # The interpolant is accurate on [-1, 1] up to truncation; a minimum-norm update makes it exact at the nodes.
        series = chebyshev.chebinterpolate(
            lambda x: 1 / (1 - lam * x), spectrum.steps - 1
        )
        basis = chebyshev.chebvander(spectrum.nodes, spectrum.steps - 1)
        series = chebyshev.chebmulx(
            series + np.linalg.lstsq(basis, inverse - basis @ series)[0]
        )
        recurrence_factory = partial(
            _SquaredNormRecurrence, probes=math.ceil(self._probes / 4), series=series
        )
        squared_norms = (
            self._graph.begin(self._zones, [], recurrence_factory)
            .advanced(len(series) - 1)
            .results("value double")
        )
        trace = lam * spectrum.weights @ inverse
        cross_trace = squared_norms.selectExpr("sum(value)").first()[0]
        return float(
            spectrum.weights @ inverse**2
            + cross_trace
            - 2 * trace**2 / self._zone_count
        )


def estimate_spectrum(
    graph: BlockedGraph, zones: DataFrame, steps: int, *, min_probes: int = 8
) -> Spectrum:
    """Estimate the spectrum of W over ``zones`` using ``steps`` distributed multiplications."""
    return StochasticTraceEstimator(graph, zones, min_probes).spectrum(
        steps, keep=False
    )


def compute_score_trace(graph: BlockedGraph, zones: DataFrame) -> float:
    """Return the exact ``tr(W'W + WW)`` over ``zones``, the variance term of the score tests for spatial dependence."""
    ids = zones.select("gnd_id").distinct()
    weights = aggregate_by(
        graph.joined(src=ids, dst=ids), ["src"], "1 / count(dst) AS weight"
    )
    edges = graph.joined(
        src=weights.toDF("gnd_id", "of_src"), dst=weights.toDF("gnd_id", "of_dst")
    )
    return edges.selectExpr("coalesce(sum(of_src * (of_src + of_dst)), 0D)").first()[0]


class _ChebyshevRecurrence(BlockRecurrence):
    """Apply ``v[k + 1] = 2 W v[k] - v[k - 1]`` to all probes at once, after an initial step that computes the degrees.

    Only the last two terms are kept, in single precision, so the shuffle size per zone stays small and constant.
    """

    def __init__(self, block: GraphBlock, probes: int) -> None:
        self.block, self.probes = block, probes
        self.vectors = np.ones((1, len(block.ids)))
        self.previous = None
        self.degree = None

    def advance(self, sums: np.ndarray) -> None:
        if self.degree is None:
            self.degree = np.maximum(sums[0], 1)
            next_vectors = (
                generate_signed_probes(self.block.ids, self.probes)
                * self._first_scale()
                * (sums[0] > 0)
            )
        else:
            next_vectors = (
                sums / self.degree
                if self.previous is None
                else 2 * sums / self.degree - self.previous
            )
            self.previous = self.vectors
        self.vectors = next_vectors.astype(np.float32)

    def _first_scale(self) -> np.ndarray | float:
        return 1.0


class _MomentRecurrence(_ChebyshevRecurrence):
    """Accumulate the squared norms and quadratic forms that determine the Chebyshev moments.

    Probes are initialised to ``z / sqrt(degree)``, so that ``sqrt(degree) v`` follows the same recurrence in S.
    """

    def __init__(self, block: GraphBlock, _values: np.ndarray, probes: int) -> None:
        super().__init__(block, probes)
        self.norms, self.forms = [], []

    def advance(self, sums: np.ndarray) -> None:
        if self.norms:
            self.forms.append(self._products(sums)[self.block.owned].sum())
        super().advance(sums)
        self.norms.append(
            (self.degree * self._products(self.vectors))[self.block.owned].sum()
        )

    def result(self) -> pa.RecordBatch:
        """Return this block's partial sums of ``tr W^2``, the squared norms and the quadratic forms, in that order."""
        square_trace = 2 * np.sum(1 / self.degree[self.block.ends].prod(axis=0))
        quadratic_forms = [
            *self.forms,
            self._products(self.block.local_sums(self.vectors)).sum(),
        ]
        partial_sums = np.concatenate([[square_trace], self.norms, quadratic_forms])
        return pa.record_batch(
            {"at": np.arange(len(partial_sums), dtype=np.int32), "value": partial_sums}
        )

    def _first_scale(self) -> np.ndarray:
        return self.degree**-0.5

    def _products(self, other: np.ndarray) -> np.ndarray:
        return np.einsum("pz,pz->z", self.vectors, other, dtype=float)


class _SquaredNormRecurrence(_ChebyshevRecurrence):
    """Compute the squared norm of a Chebyshev ``series`` in W applied to the probes."""

    def __init__(
        self, block: GraphBlock, _values: np.ndarray, probes: int, series: np.ndarray
    ) -> None:
        super().__init__(block, probes)
        self.coefficients = series.tolist()
        self.image = 0.0

    def advance(self, sums: np.ndarray) -> None:
        super().advance(sums)
        self.image = (
            self.image + self.coefficients.pop(0) * self.vectors[:, self.block.owned]
        )

    def result(self) -> pa.RecordBatch:
        return pa.record_batch({"value": [np.sum(self.image**2, dtype=float)]})


def _compute_gauss_quadrature(
    norms: np.ndarray, quadratic_forms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return nodes and unscaled weights from ``u'u`` and ``u'Su`` for each ``u = T_k(S) z`` (two moments per step)."""
    moments = [norms[0], quadratic_forms[0]]
    for norm, quadratic_form in zip(norms[1:], quadratic_forms[1:]):
        moments += [
            2 * norm - norms[0],
            4 * quadratic_form - 2 * quadratic_forms[0] - moments[-1],
        ]
    # A signed discrete measure with one Chebyshev point per moment reproduces the moments exactly.
    points = chebyshev.chebpts1(len(moments))
    masses = points**2 * np.linalg.solve(
        chebyshev.chebvander(points, len(moments) - 1).T, moments
    )
    basis = chebyshev.chebvander(points, len(norms) - 2)
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(basis.T * masses @ basis)
    # A graph with few distinct eigenvalues has a rank-deficient Gram matrix and yields fewer nodes than steps.
    rank_mask = gram_eigenvalues > 1e-6 * gram_eigenvalues[-1]
    orthonormal = basis @ (
        gram_eigenvectors[:, rank_mask] / np.sqrt(gram_eigenvalues[rank_mask])
    )
    nodes, eigenvectors = np.linalg.eigh(
        orthonormal.T * (masses * points) @ orthonormal
    )
    return np.clip(nodes, -1, 1), (masses @ orthonormal @ eigenvectors) ** 2
