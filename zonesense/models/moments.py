"""Single-pass means, variances and correlations for many columns with missing values.

Each partial aggregate stacks four arrays: counts, means, sums of squared deviations and sums of cross-products of
deviations. Partial aggregates are merged using the formulas of Chan, Golub and LeVeque (1979). Each column is first
shifted by one of its own values, so a large offset loses no precision and a constant column has exactly zero variance.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from zonesense.cluster.summaries import tree_aggregate_batches


class ColumnMoments(NamedTuple):
    """Count, mean and sample standard deviation of each column's finite values; NaN where there are too few."""

    count: np.ndarray
    mean: np.ndarray
    sd: np.ndarray


class Moments(NamedTuple):
    """Per-column moments and the correlation matrix.

    ``correlation[a, b]`` is computed from ``pair_count[a, b]`` rows, and is NaN unless both columns vary over them.
    """

    columns: ColumnMoments
    pair_count: np.ndarray
    correlation: np.ndarray


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments, correlating each pair of columns over the rows where both are present."""
    pair_stats = tree_aggregate_batches(df, columns, _pairwise_stats, _merge_stats)
    return _build_moments(np.diagonal(pair_stats, axis1=1, axis2=2), pair_stats)


def complete_case_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute correlations over complete rows only. Means and standard deviations still use every finite value."""

    def summarise_batch(values: np.ndarray) -> list[np.ndarray]:
        is_present = np.isfinite(values)
        return [
            _column_stats(values, is_present),
            _complete_case_stats(values[is_present.all(axis=1)]),
        ]

    return _build_moments(
        *tree_aggregate_batches(
            df,
            columns,
            summarise_batch,
            lambda one, other: list(map(_merge_stats, one, other)),
        )
    )


def _build_moments(column_stats: np.ndarray, pair_stats: np.ndarray) -> Moments:
    count, mean, sum_squares, _ = column_stats
    pair_count, _, pair_sum_squares, cross_products = pair_stats
    norms = np.sqrt(np.where(pair_sum_squares > 0, pair_sum_squares, np.nan))
    sd = np.sqrt(sum_squares / np.where(count > 1, count - 1, np.nan))
    return Moments(
        ColumnMoments(count.astype(np.int64), np.where(count > 0, mean, np.nan), sd),
        pair_count.astype(np.int64),
        np.clip((cross_products + cross_products.T) / 2 / (norms * norms.T), -1, 1),
    )


def _centre_columns(
    values: np.ndarray, is_present: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each column's non-missing count, mean and deviations from the mean (0 for missing values)."""
    count = is_present.sum(axis=0)
    if not len(values):
        return count, np.zeros(len(count)), np.zeros(is_present.shape)
    shift = np.where(
        count > 0, values[is_present.argmax(axis=0), np.arange(len(count))], 0
    )
    shifted = np.where(is_present, values - shift, 0)
    shifted_mean = shifted.sum(axis=0) / np.maximum(count, 1)
    return count, shift + shifted_mean, (shifted - shifted_mean) * is_present


def _column_stats(values: np.ndarray, is_present: np.ndarray) -> np.ndarray:
    count, mean, deviations = _centre_columns(values, is_present)
    sum_squares = (deviations**2).sum(axis=0)
    return np.array([count, mean, sum_squares, sum_squares])


def _complete_case_stats(values: np.ndarray) -> np.ndarray:
    count, mean, deviations = _centre_columns(values, np.ones(values.shape, bool))
    cross_products = deviations.T @ deviations
    return np.array(
        np.broadcast_arrays(
            count[:, None],
            mean[:, None],
            cross_products.diagonal()[:, None],
            cross_products,
        )
    )


def _pairwise_stats(values: np.ndarray) -> np.ndarray:
    """Compute statistics where entry ``[a, b]`` describes column a over the rows where column b is also present.

    Only rows with missing values need the per-column loop.
    """
    is_complete = np.isfinite(values).all(axis=1)
    incomplete_rows = values[~is_complete]
    incomplete_stats = np.zeros((4, values.shape[1], values.shape[1]))
    for col_idx in range(values.shape[1] if len(incomplete_rows) else 0):
        rows = incomplete_rows[np.isfinite(incomplete_rows[:, col_idx])]
        is_present = np.isfinite(rows)
        count, mean, deviations = _centre_columns(
            np.broadcast_to(rows[:, [col_idx]], rows.shape), is_present
        )
        incomplete_stats[:, col_idx] = (
            count,
            mean,
            (deviations**2).sum(axis=0),
            (deviations * _centre_columns(rows, is_present)[2]).sum(axis=0),
        )
    return _merge_stats(_complete_case_stats(values[is_complete]), incomplete_stats)


def _merge_stats(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    count = one[0] + other[0]
    weight = other[0] / np.maximum(count, 1)
    delta = other[1] - one[1]
    weighted_delta = one[0] * weight * delta
    return np.array(
        [
            count,
            one[1] + weight * delta,
            one[2] + other[2] + weighted_delta * delta,
            one[3] + other[3] + weighted_delta * delta.T,
        ]
    )
