"""Approximate counts and quantiles in bounded memory, for periods too long to aggregate exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonesense.cluster.frames import aggregate_by
from zonesense.columns import MOBILE_FEATURES
from zonesense.operators.calls import filter_identified
from zonesense.period import Period

# HyperLogLog with 2**14 registers has a standard error of 0.8% and takes at most 16 KB; small sets take far less.
HLL_BITS = 14
QUANTILE_ACCURACY = 10_000
_MERGE_GROUPS = 256


def approx_distinct_counts(calls: DataFrame) -> DataFrame:
    """Return the exact call count and approximate distinct contact and tower counts per subscriber."""
    return aggregate_by(
        filter_identified(calls),
        ["subscriber_id"],
        "count(*) AS call_count",
        f"{_distinct_estimate_sql(_sketch_sql('other_id'))} AS contact_count",
        f"{_distinct_estimate_sql(_sketch_sql('tower_id'))} AS unique_tower_count",
    )


def daily_tower_sketches(calls: DataFrame) -> DataFrame:
    """Return the call count and a mergeable HLL sketch of distinct ``subscribers`` per tower and date."""
    keys = ["tower_id", "call_date_yyyymmdd"]
    valid_calls = filter_identified(calls).filter(
        "tower_id IS NOT NULL AND call_date_yyyymmdd IS NOT NULL"
    )
    return aggregate_by(
        valid_calls,
        keys,
        "count(*) AS call_count",
        f"{_sketch_sql('subscriber_id')} AS subscribers",
    )


def tower_reach(daily_sketches: DataFrame, spans: Sequence[Period]) -> DataFrame:
    """Roll up ``daily_tower_sketches`` into call counts and approximate subscriber counts per tower and span.

    Each span is labelled with its start date, and an extra ``'all'`` span covers every date. Spans are assumed to be
    consecutive: a date is assigned to the latest span that starts on or before it.
    """
    cases = " ".join(
        f"WHEN call_date_yyyymmdd >= {span.start} THEN '{span.start}'"
        for span in sorted(spans)[::-1]
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(array('all', CASE {cases} END)) AS span"
    ).filter("span IS NOT NULL")
    return aggregate_by(
        exploded,
        ["tower_id", "span"],
        "sum(call_count) AS call_count",
        f"{_distinct_estimate_sql('hll_union_agg(subscribers)')} AS subscriber_count",
    )


def feature_quantiles(
    subscribers: DataFrame,
    percentiles: Sequence[int],
    features: Sequence[str] = MOBILE_FEATURES,
) -> DataFrame:
    """Estimate percentiles of each feature over subscribers with a home tower, with a rank error of at most 0.01%."""
    residents = subscribers.filter("home_tower_id IS NOT NULL")
    values = residents.selectExpr(
        *(f"double({name}) AS {name}" for name in features)
    ).unpivot([], list(features), "feature", "value")
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = aggregate_by(
        values,
        ["feature"],
        "count(*) AS subscriber_count",
        f"percentile_approx(value, array({fractions}), {QUANTILE_ACCURACY}) AS quantiles",
    )
    return quantiles.selectExpr(
        "feature", "subscriber_count", "posexplode(quantiles) AS (at, value)"
    ).selectExpr(
        "feature",
        f"array({', '.join(map(str, percentiles))})[at] AS percent",
        "subscriber_count",
        "value",
    )


def heavy_numbers(calls: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Find heavy hitters: numbers in at least ``1 / threshold_divisor`` of calls as subscriber, or as other party.

    Frequent-item sketches avoid shuffling every number. They never undercount, and they overcount by less than
    half the threshold, so no heavy hitter is missed and no number below half the threshold is reported.
    """
    max_tracked = 10 * threshold_divisor
    numbers = calls.selectExpr(
        "subscriber_id AS subscriber",
        "other_id AS other",
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
    ).unpivot(["merge_group"], ["subscriber", "other"], "role", "number")
    # Merge in two stages so that a single reducer does not receive the sketches of every map task.
    partial_sketches = aggregate_by(
        numbers,
        ["role", "merge_group"],
        "count(*) AS calls",
        f"approx_top_k_accumulate(number, {max_tracked}) AS sketch",
    )
    merged_sketches = aggregate_by(
        partial_sketches,
        ["role"],
        "sum(calls) AS total_calls",
        f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
    )
    candidates = merged_sketches.selectExpr(
        "role",
        f"inline(approx_top_k_estimate(sketch, {2 * threshold_divisor})) AS (number, call_count)",
        "total_calls",
    )
    return candidates.filter(
        f"number IS NOT NULL AND call_count * {threshold_divisor} >= total_calls"
    )


def _sketch_sql(column: str) -> str:
    """Build SQL for an HLL sketch of ``column``. Values are hashed because HLL skips the empty string, a valid id."""
    return f"hll_sketch_agg(CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END, {HLL_BITS})"


def _distinct_estimate_sql(sketch: str) -> str:
    """Build SQL for a sketch's distinct count. The self-union makes the estimate independent of insertion order."""
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
