"""Tests for call preparation, subscriber features and areal interpolation, using small hand-computed cases."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, collect_by_key, create_dataframe
from zonesense.cluster.frames import aggregate_by
from zonesense.functions.geodesy import haversine_km
from zonesense.functions.numeric import normalised_entropy
from zonesense.operators import areal, calls, census, homes, subscribers, towers
from zonesense.period import Period
from zonesense.sources import schemas

PERIOD = Period("20240101", "20240104")
RECORDS = [
    (2, "A", "B", "11", "20240101210000", 60),
    (1, "B", "A", "12", "20240102045959", 30),
    (2, "A", "B", "21", "20240102220000", 90),
    (1, "C", "A", "21", "20240102230000", 100),
    (2, "A", "C", "21", "20240102233000", 20),
    (2, "D", "B", "11", "20240102050000", 10),
    (2, "D", "B", "21", "20240102205959", 30),
    (2, "D", "B", "31", "20240103120000", 0),
    (3, "X", "E", "11", "20240101000000", 40),
    (2, "A", "B", "11", "20240104000000", 500),
    (2, "A", "B", "99", "20240102120000", 500),
    (2, None, "B", "11", "20240102230000", 5),
]


@pytest.fixture(scope="module")
def inputs(spark):
    cell_map = create_dataframe(
        spark,
        [("11", "T1"), ("12", "T1"), ("21", "T2"), ("31", "T3")],
        schemas.CELL_MAP,
    )
    return create_dataframe(spark, RECORDS, schemas.CALL_RECORDS), cell_map


@pytest.fixture(scope="module")
def prepared(inputs):
    return calls.prepare_calls(*inputs, PERIOD)


@pytest.fixture(scope="module")
def positions(spark):
    return towers.tower_positions(
        create_dataframe(
            spark, [("T1", "7.0", "80.0"), ("T2", "7", "80.1")], schemas.TOWER_LOCATIONS
        )
    )


def approx_rows(expected: dict) -> dict:
    return {key: pytest.approx(values, abs=1e-6) for key, values in expected.items()}


def test_prepare_calls_includes_period_start_and_excludes_period_end_and_unknown_cells(
    prepared,
):
    assert prepared.count() == len(RECORDS) - 2
    assert tuple(prepared.filter("call_duration = 40").first()) == (
        "E",
        "E",
        "T1",
        "Outgoing",
        0,
        20240101,
        40,
    )


def test_calls_by_period_supports_overlapping_periods(inputs):
    periods = [PERIOD, Period("20240102", "20240103"), Period("20240104", "20240105")]
    assert collect_by_key(
        calls.calls_by_period(*inputs, periods).groupBy("period_no").count()
    ) == {0: (10,), 1: (7,), 2: (1,)}


def test_usage_features_are_null_for_missing_call_types(prepared):
    assert collect_by_key(subscribers.usage_features(prepared)) == approx_rows(
        {
            "A": (5, 60, 5, 60, 2, 65),
            "D": (3, 40 / 3, None, None, None, None),
            "E": (1, 40, 1, 40, None, None),
            None: (None,) * 6,
        }
    )


def test_home_tower_is_ranked_by_distinct_dates_not_call_count(prepared, positions):
    assert collect_by_key(
        subscribers.mobility_features(prepared, positions)
    ) == approx_rows(
        {
            "A": ("T1", 5.412869, 2, 0.881291),
            "D": (None, 5.524487, 3, 0.511860),
            "E": ("T1", 0, 1, None),
            None: (None,) * 4,
        }
    )


def test_social_features(prepared):
    assert collect_by_key(subscribers.social_features(prepared)) == approx_rows(
        {
            "A": (2.5, 150, 2, 0.970951),
            "D": (3, 40, 1, None),
            "E": (1, 40, 1, None),
            None: (None,) * 4,
        }
    )


def test_tower_profile_treats_null_features_as_zero(prepared, positions):
    expected = (
        2,
        3,
        50,
        3,
        50,
        1,
        32.5,
        2.706435,
        1.5,
        0.440645,
        1.75,
        95,
        1.5,
        0.485475,
    )
    assert collect_by_key(
        towers.tower_profile(subscribers.subscriber_features(prepared, positions))
    ) == approx_rows({"T1": expected})


def test_merged_feature_tables_match_subscriber_features(prepared, positions):
    feature_dfs = (
        subscribers.usage_features(prepared),
        subscribers.mobility_features(prepared, positions),
        subscribers.social_features(prepared),
    )
    assert_same_rows(
        subscribers.merge_feature_tables(*feature_dfs),
        subscribers.subscriber_features(prepared, positions),
    )


def test_home_tower_ties_break_lexicographically_with_nulls_last(spark, positions):
    night_calls = [
        ("tied", "9", 1),
        ("tied", "10", 1),
        ("tied", None, 1),
        ("lost", None, 1),
        ("lost", None, 2),
        ("lost", "9", 1),
    ]
    calls_df = create_dataframe(
        spark,
        [
            (subscriber, "x", tower, "Outgoing", 2300, day, 1)
            for subscriber, tower, day in night_calls
        ],
        schemas.CALLS,
    )
    assert collect_by_key(homes.home_towers(calls_df)) == {"tied": ("10",)}
    features = subscribers.subscriber_features(calls_df, positions)
    assert collect_by_key(features.select("subscriber_id", "home_tower_id")) == {
        "tied": ("10",),
        "lost": (None,),
    }


def test_features_are_exact_for_skewed_subscriber_key(spark):
    num_calls = 3000
    calls_df = spark.range(num_calls).selectExpr(
        "'company' AS subscriber_id",
        "string(id) AS other_id",
        "string(id % 1000) AS tower_id",
        "'Outgoing' AS call_direction",
        "2200 AS call_time_hhmm",
        "int(if(id % 1000 = 777, id, 0)) AS call_date_yyyymmdd",
        "10L AS call_duration",
    )
    positions_df = spark.range(1000).selectExpr(
        "string(id) AS tower_id", "0D AS latitude", "double(id % 2 * 2) AS longitude"
    )
    expected = (
        "777",
        num_calls,
        10,
        num_calls,
        10,
        0,
        0,
        111.319491,
        1000,
        1,
        1,
        10,
        num_calls,
        1,
    )
    assert collect_by_key(
        subscribers.subscriber_features(calls_df, positions_df)
    ) == approx_rows({"company": expected})


@settings(deadline=None, database=None, max_examples=10)
@given(
    st.lists(
        st.lists(st.none() | st.integers(-3, 10**6), min_size=1, max_size=6),
        min_size=10,
        max_size=30,
    )
)
def test_normalised_entropy_matches_reference_implementation(spark, groups):
    def reference_entropy(weights: list) -> float | None:
        total = sum(filter(None, weights))
        if len(weights) < 2 or not total:
            return None
        shares = [weight / total for weight in weights if weight and weight / total > 0]
        return -sum(share * math.log(share) for share in shares) / math.log(
            len(weights)
        )

    rows = [
        (key, *entry)
        for key, weights in enumerate(groups)
        for entry in enumerate(weights)
    ]
    df = create_dataframe(spark, rows, "key int, category int, weight long")
    actual = collect_by_key(
        aggregate_by(df, ["key"], normalised_entropy("weight", "category"))
    )
    assert actual == {
        key: pytest.approx((reference_entropy(weights),), abs=1e-9)
        for key, weights in enumerate(groups)
    }


def test_haversine(spark):
    coordinate_pairs = [
        (0, 0.0, 0.0, 0.0, 1.0),
        (1, 10.0, 20.0, -10.0, -160.0),
        (2, None, 0.0, 0.0, 0.0),
        (3, 7.1, 80.3, 7.1, 80.3),
    ]
    distances = create_dataframe(
        spark, coordinate_pairs, "id int, a double, b double, c double, d double"
    ).selectExpr("id", haversine_km(*"abcd"))
    assert collect_by_key(distances) == {
        0: pytest.approx((111.319491,)),
        1: pytest.approx((math.pi * 6378.137,)),
        2: (None,),
        3: (0,),
    }


def test_missing_tower_profile_nulls_zone_features_unless_renormalized(spark):
    profile = create_dataframe(
        spark, [("T1", 10.0), ("T2", 30.0)], "home_tower_id string, value double"
    )
    overlaps = [
        (1, "T1", 25.0),
        (1, "T2", 75.0),
        (2, "T1", 50.0),
        (3, "T2", 99.0),
        (3, "T3", 1.0),
        (0, "T1", 100.0),
    ]
    area_dfs = create_dataframe(spark, overlaps, schemas.OVERLAPS), create_dataframe(
        spark, [(zone, 100.0) for zone in range(4)], schemas.ZONE_AREAS
    )
    assert collect_by_key(areal.zone_features(profile, *area_dfs, ["value"])) == {
        1: (25,),
        2: (5,),
        3: (None,),
    }
    assert collect_by_key(
        areal.zone_features_renormalized(profile, *area_dfs, ["value"])
    ) == {
        1: (1, 25),
        2: (0.5, 10),
        3: (0.99, 30),
    }


def test_census_shares_exclude_other_responses(spark):
    schema = "gnd_id long, age_0_14 int, age_total int, roo_tile int, roo_sheet int, roo_other int, roo_total int"
    counts = create_dataframe(
        spark, [(1, 5, 9, 30, 50, 20, 100), (2, 5, 9, 0, 0, 7, 7)], schema
    )
    assert collect_by_key(census.census_shares(counts)) == {
        1: (0.375, 0.625),
        2: (None, None),
    }


def test_custom_census_category_keeps_other_response_and_requires_total_column(spark):
    counts = create_dataframe(
        spark,
        [(1, 30, 10, 40)],
        "gnd_id long, car_own int, car_other int, car_total int",
    )
    assert collect_by_key(census.census_shares(counts)) == {1: (0.75, 0.25)}
    with pytest.raises(ValueError, match="car_total"):
        census.census_shares(counts.drop("car_total"))


@pytest.mark.parametrize(
    "start, end",
    [("20240230", "20240301"), ("2024-01-01", "20240301"), ("20240301", "20240301")],
)
def test_period_rejects_invalid_dates_and_empty_range(start, end):
    with pytest.raises(ValueError):
        Period(start, end)


def test_period_splits_cover_full_date_range():
    period = Period("20240226", "20240306")
    assert [part.label for part in period.split(7)] == [
        "20240226_20240304",
        "20240304_20240306",
    ]
    assert [part.label for part in period.halves()] == [
        "20240226_20240302",
        "20240302_20240306",
    ]


def test_tower_call_duration_is_summed_without_precision_loss(spark):
    rows = [
        ("A", "B", "1", "Outgoing", 1200, 20240101, seconds) for seconds in (2**53, 1)
    ]
    empty_positions_df = create_dataframe(
        spark, [], "tower_id string, latitude double, longitude double"
    )
    assert (
        homes.tower_duration_shares(
            create_dataframe(spark, rows, schemas.CALLS), empty_positions_df
        )
        .first()
        .total_duration
        == 2**53 + 1
    )
