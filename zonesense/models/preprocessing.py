"""Feature selection and standardisation, fitted on the training zones only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.concurrency import run_concurrently
from zonesense.cluster.frames import (
    aggregate_by,
    require_columns,
    create_small_dataframe,
)
from zonesense.functions.numeric import double_literal, or_none, round_to_eight_decimals
from zonesense.models.moments import Moments, complete_case_moments, pairwise_moments
from zonesense.sources import files

# A predictor has near-zero variance if the frequency ratio of its two most common values exceeds 95:5 and at most 10%
# of its values are distinct.
MAX_FREQUENCY_RATIO = 19
FEW_VALUES_PERCENT = 10
CORRELATION_CUTOFF = 0.8

# Mean correlations that agree to this many decimal places are treated as tied.
_TIE_DECIMALS = 12


class VarianceCheck(NamedTuple):
    """Result of the near-zero variance check for one predictor."""

    feature: str
    freq_ratio: float
    pct_unique: float
    dropped: bool

    @classmethod
    def of(
        cls,
        feature: str,
        row_count: int,
        distinct_count: int,
        top_frequencies: Sequence[int],
    ) -> VarianceCheck:
        """Build the result from the row count, distinct count and frequencies of the two most common values."""
        freq_ratio = (
            top_frequencies[0] / top_frequencies[1] if distinct_count >= 2 else 0.0
        )
        pct_unique = 100 * distinct_count / row_count if row_count else 0.0
        is_near_constant = (
            freq_ratio > MAX_FREQUENCY_RATIO and pct_unique <= FEW_VALUES_PERCENT
        )
        return cls(
            feature,
            freq_ratio,
            pct_unique,
            dropped=distinct_count < 2 or is_near_constant,
        )


class CorrelationCheck(NamedTuple):
    """Result of the correlation filter for one predictor. ``rival`` is the predictor that caused it to be dropped."""

    feature: str
    mean_abs_corr: float
    visit_order: int
    dropped: bool
    rival: str | None


VARIANCE_CHECK_SCHEMA = (
    "feature string, freq_ratio double, pct_unique double, dropped boolean"
)
CORRELATION_CHECK_SCHEMA = "feature string, mean_abs_corr double, visit_order int, dropped boolean, rival string"


def near_zero_variance(
    train_df: DataFrame, predictors: Sequence[str]
) -> list[VarianceCheck]:
    """Check each predictor for zero or near-zero variance using exact value counts."""
    long_df = train_df.selectExpr(
        f"posexplode(array({', '.join(predictors)})) AS (predictor_no, value)"
    )
    rounded_df = long_df.selectExpr(
        "predictor_no", f"{round_to_eight_decimals('value')} AS level"
    )
    frequencies_df = aggregate_by(
        rounded_df, ["predictor_no", "level"], "count(*) AS zones"
    )
    # n rows have at most about sqrt(2n) distinct frequencies, so the histogram stays small at any cardinality.
    histogram_df = aggregate_by(
        frequencies_df,
        ["predictor_no", "zones"],
        "count(level) AS levels",
        "sum(zones) AS all_zones",
    ).selectExpr("*", "array_repeat(zones, int(least(levels, 2))) AS contenders")
    summary_df = aggregate_by(
        histogram_df,
        ["predictor_no"],
        "sum(all_zones)",
        "sum(levels)",
        "slice(sort_array(flatten(collect_list(contenders)), false), 1, 2)",
    )
    stats_by_predictor = {idx: stats for idx, *stats in summary_df.collect()}
    return [
        VarianceCheck.of(name, *stats_by_predictor.get(idx, (0, 0, [])))
        for idx, name in enumerate(predictors)
    ]


def correlation_filter(
    predictors: Sequence[str],
    correlation: np.ndarray,
    cutoff: float = CORRELATION_CUTOFF,
) -> list[CorrelationCheck]:
    """Drop predictors until no pair has an absolute correlation above ``cutoff``.

    Predictors are visited in descending order of mean absolute correlation. For each pair above the cutoff, the one
    that is more correlated with the remaining predictors is dropped. On a tie, the one visited later is dropped.
    """
    abs_corr = np.abs(np.nan_to_num(correlation))
    np.fill_diagonal(abs_corr, 0)
    mean_abs_corr = abs_corr.sum(axis=1) / max(len(predictors) - 1, 1)
    visit_order = sorted(
        range(len(predictors)),
        key=lambda idx: (-round(mean_abs_corr[idx], _TIE_DECIMALS), predictors[idx]),
    )
    is_retained = np.ones(len(predictors), bool)
    dropped_by = {}
    for i, j in combinations(visit_order, 2):
        if is_retained[i] and is_retained[j] and abs_corr[i, j] > cutoff:
            corr_diff = round(
                abs_corr[i, is_retained].sum() - abs_corr[j, is_retained].sum(),
                _TIE_DECIMALS,
            )
            drop_idx, keep_idx = (i, j) if corr_diff > 0 else (j, i)
            is_retained[drop_idx], dropped_by[drop_idx] = False, predictors[keep_idx]
    return [
        CorrelationCheck(
            name,
            float(mean_abs_corr[idx]),
            visit_order.index(idx) + 1,
            idx in dropped_by,
            dropped_by.get(idx),
        )
        for idx, name in enumerate(predictors)
    ]


def screen_predictors(
    train_df: DataFrame, predictors: Sequence[str]
) -> tuple[list[CorrelationCheck], Moments]:
    """Return correlation checks for the predictors that pass the variance check, and the moments of all predictors."""
    variance_checks, moments = run_concurrently(
        train_df.sparkSession,
        lambda: near_zero_variance(train_df, predictors),
        lambda: pairwise_moments(train_df, predictors),
    )
    retained_indices = [
        idx for idx, check in enumerate(variance_checks) if not check.dropped
    ]
    return (
        correlation_filter(
            [predictors[idx] for idx in retained_indices],
            moments.correlation[np.ix_(retained_indices, retained_indices)],
        ),
        moments,
    )


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns over the rows where both are present."""
    names = sorted(columns)
    moments = pairwise_moments(df, names)
    rows = [
        (
            names[a],
            names[b],
            int(moments.pair_count[a, b]),
            or_none(moments.correlation[a, b]),
        )
        for a, b in combinations(range(len(names)), 2)
    ]
    schema = "feature_a string, feature_b string, row_count bigint, correlation double"
    return create_small_dataframe(df.sparkSession, rows, schema)


@dataclass(frozen=True)
class Preprocessing:
    """The selected predictors, with the count, mean and standard deviation of their training values."""

    predictors: list[str]
    counts: list[int]
    means: list[float]
    sds: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame, predictors: Sequence[str]) -> Preprocessing:
        """Drop near-zero variance predictors, then highly correlated ones, and fit scaling parameters for the rest."""
        correlation_checks, moments = screen_predictors(train_df, predictors)
        selected_predictors = [
            check.feature for check in correlation_checks if not check.dropped
        ]
        selected_indices = [predictors.index(name) for name in selected_predictors]
        return cls(
            selected_predictors,
            *(statistic[selected_indices].tolist() for statistic in moments.columns),
        )

    def apply(self, zones_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Standardise the selected predictors, passing ``gnd_id`` and the ``keep`` columns through unchanged."""
        require_columns(zones_df.columns, self.predictors, "the table to standardise")
        scaled_exprs = (
            f"({name} - {double_literal(mean)}) / {double_literal(sd)} AS {name}"
            for name, mean, sd in zip(self.predictors, self.means, self.sds)
        )
        return zones_df.selectExpr("gnd_id", *scaled_exprs, *keep)

    def drift_report(self, test_df: DataFrame) -> DataFrame:
        """Report the fitted scaling parameters alongside statistics of the standardised test set.

        Without drift, the test mean should be near 0 and the test standard deviation near 1.
        """
        rows = []
        if self.predictors:
            count, mean, sd = complete_case_moments(
                self.apply(test_df), self.predictors
            ).columns
            test_stats = count.tolist(), map(or_none, mean), map(or_none, sd)
            rows = list(
                zip(self.predictors, self.counts, self.means, self.sds, *test_stats)
            )
        base_schema = "feature string, train_count bigint, mean double, sd double"
        return create_small_dataframe(
            test_df.sparkSession,
            rows,
            f"{base_schema}, test_count bigint, test_mean double, test_sd double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the preprocessing parameters to a new JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessing:
        """Load preprocessing parameters written by ``save``."""
        return cls(**files.read_json(spark, path))


def complete_cases(zones_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop zones with a missing value in any of ``columns``."""
    return zones_df.dropna(subset=list(columns)) if columns else zones_df
