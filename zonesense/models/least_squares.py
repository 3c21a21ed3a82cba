"""Distributed least squares using tall-skinny QR (TSQR) factorisation.

If a matrix factorises as QR with orthonormal Q, any inner product of linear combinations of its columns can be computed
from the small triangular factor R. One distributed pass therefore supports every regression on those columns, with the
numerical accuracy of QR rather than that of the normal equations (Demmel, Grigori, Hoemmen and Langou 2012).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from zonesense.cluster.summaries import tree_aggregate_batches

# A column is linearly dependent on others if its component orthogonal to them is at most this fraction of its norm.
DEPENDENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class QRFactor:
    """The R factor of ``row_count`` rows. It preserves column inner products and has no more rows than columns."""

    columns: tuple[str, ...]
    row_count: int
    triangle: np.ndarray

    def matrix(self, names: Iterable[str]) -> np.ndarray:
        """Return the named columns of the R factor."""
        return self.triangle[:, [self.columns.index(name) for name in names]]

    def independent(self, names: Sequence[str]) -> list[str]:
        """Return the names of the columns that are linearly independent of those preceding them in ``names``."""
        basis = np.empty((len(self.triangle), 0))
        independent_names = []
        for name, column in zip(names, self.matrix(names).T):
            residual = column - basis @ (basis.T @ column)
            residual -= basis @ (basis.T @ residual)
            if np.linalg.norm(residual) > DEPENDENCE_TOLERANCE * np.linalg.norm(column):
                basis = np.column_stack([basis, residual / np.linalg.norm(residual)])
                independent_names.append(name)
        return independent_names


class Solution(NamedTuple):
    """A least-squares fit, with the residual in the QR factor's coordinates and the inverse of Gram matrix ``Z'Z``."""

    coefficients: np.ndarray
    residual: np.ndarray
    inverse_gram: np.ndarray

    @property
    def squared_error(self) -> float:
        """The residual sum of squares."""
        return float(self.residual @ self.residual)


def solve(design: np.ndarray, response: np.ndarray) -> Solution:
    """Solve least squares for a full-rank design. The residual is exactly 0 if the response is in its column space."""
    q, r = np.linalg.qr(design)
    r_inverse = np.linalg.inv(r)
    residual = response - q @ (q.T @ response)
    if np.linalg.norm(residual) <= 1e-12 * np.linalg.norm(response):
        residual = np.zeros_like(residual)
    return Solution(r_inverse @ (q.T @ response), residual, r_inverse @ r_inverse.T)


def factorise(df: DataFrame, columns: Sequence[str]) -> QRFactor:
    """Compute the QR factor of ``columns``, which must not contain missing values."""
    return merge_factors(factorise_groups(df, columns, "0").values(), columns)


def factorise_groups(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> dict[int, QRFactor]:
    """Compute a QR factor per value of ``group_expr``, a low-cardinality integer expression, without shuffling rows."""

    def factorise_batch(batch: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
        groups = (
            (int(key), batch[batch[:, 0] == key, 1:]) for key in np.unique(batch[:, 0])
        )
        return {
            key: (len(group_rows), _stacked_qr_triangle([group_rows]))
            for key, group_rows in groups
        }

    def merge_partials(left: dict, right: dict) -> dict:
        common_keys = left.keys() & right.keys()
        merged = {
            key: (
                left[key][0] + right[key][0],
                _stacked_qr_triangle([left[key][1], right[key][1]]),
            )
            for key in common_keys
        }
        return left | right | merged

    group_summaries = tree_aggregate_batches(
        df, [group_expr, *columns], factorise_batch, merge_partials
    )
    return {
        key: QRFactor(tuple(columns), *summary)
        for key, summary in sorted(group_summaries.items())
    }


def merge_factors(factors: Iterable[QRFactor], columns: Sequence[str]) -> QRFactor:
    """Merge QR factors of the same columns into the factor of their combined rows."""
    factors = list(factors)
    r = _stacked_qr_triangle(
        [np.zeros((1, len(columns))), *(factor.triangle for factor in factors)]
    )
    return QRFactor(tuple(columns), sum(factor.row_count for factor in factors), r)


def _stacked_qr_triangle(blocks: Sequence[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(blocks), mode="r")
