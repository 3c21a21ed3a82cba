"""Check that the approximate queries stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.support import collect_by_key, run_reference_sql
from zonesense.operators import sketches
from zonesense.queries import subscribers


@pytest.fixture(scope="module")
def calls(tables) -> pd.DataFrame:
    return run_reference_sql("prepare_calls", tables).to_pandas()


def test_small_distinct_counts_are_exact(spark, tables, calls):
    exact = calls.groupby("subscriber_id").agg(
        {"call_direction": "size", "other_id": "nunique", "tower_id": "nunique"}
    )
    assert collect_by_key(subscribers.approx_distinct_counts(spark, tables)) == {
        row[0]: row[1:] for row in exact.itertuples()
    }


def test_large_distinct_count_is_within_tolerance_and_ignores_duplicates(spark):
    calls_df = spark.range(0, 150_000, 1, 1).selectExpr(
        "'company' AS subscriber_id",
        "string(id) AS other_id",
        "string(NULL) AS tower_id",
    )
    baseline, duplicated = (
        sketches.approx_distinct_counts(df).first()
        for df in (calls_df, calls_df.union(calls_df).repartition(5))
    )
    assert (
        baseline.contact_count
        == duplicated.contact_count
        == pytest.approx(150_000, rel=0.03)
    )
    assert (duplicated.call_count, duplicated.unique_tower_count) == (300_000, 0)


def test_tower_reach_deduplicates_subscribers_across_days(spark, tables, calls):
    valid_calls = calls.dropna(
        subset=["subscriber_id", "tower_id", "call_date_yyyymmdd"]
    )
    weeks = [20240205, 20240212, 20240219, 20240226]
    spans = pd.cut(
        valid_calls.call_date_yyyymmdd,
        [*weeks, np.inf],
        right=False,
        labels=list(map(str, weeks)),
    ).astype(object)
    grouped_ids = (
        pd.concat([valid_calls.assign(span=spans), valid_calls.assign(span="all")])
        .groupby(["tower_id", "span"])
        .subscriber_id
    )
    expected = {
        key: (len(ids), pytest.approx(ids.nunique(), abs=1)) for key, ids in grouped_ids
    }
    assert collect_by_key(subscribers.approx_tower_reach(spark, tables), 2) == expected


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    subscriber_features = (
        run_reference_sql("subscriber_features", tables).to_pandas().dropna()
    )
    actual = collect_by_key(subscribers.approx_feature_quantiles(spark, tables), 2)
    assert len(actual) == 91
    for (feature, percent), (count, value) in actual.items():
        rank_mask = abs(np.arange(1, count + 1) - count * percent / 100) <= 1
        assert count == len(subscriber_features)
        assert np.isclose(np.sort(subscriber_features[feature])[rank_mask], value).any()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    caller_expr = """CASE WHEN id % 1000 = 1 THEN '' WHEN id % 3 = 0 THEN 'company' WHEN id % 2100 = 2 THEN 'light'
                     ELSE string(id) END"""
    calls_df = spark.range(0, total, 1, 6).selectExpr(
        f"{caller_expr} AS subscriber_id",
        "CASE WHEN id % 2 = 0 THEN string(id) END AS other_id",
    )
    assert collect_by_key(sketches.heavy_numbers(calls_df), 2) == {
        ("subscriber", "company"): (
            pytest.approx(total * 0.333, abs=total / 2000),
            total,
        ),
        ("subscriber", ""): (pytest.approx(total / 1000, abs=total / 2000), total),
    }
