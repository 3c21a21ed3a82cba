"""Home tower detection from night-time calls, and subscriber mobility metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonesense.cluster.frames import aggregate_by, create_small_dataframe
from zonesense.cluster.ranking import with_rank
from zonesense.cluster.skew import with_group_totals
from zonesense.functions.calltime import NIGHT_HOURS, TimeOfDayRange
from zonesense.functions.geodesy import haversine_km
from zonesense.operators.calls import filter_night, filter_identified
from zonesense.operators.subscribers import tower_usage, visit_totals
from zonesense.operators.towers import attach_position


def _home_sort_keys(days_col: str = "tower_days") -> list[str]:
    """Return ascending sort keys that rank the home tower first: most days, then smallest ID as text, nulls last."""
    return [f"-{days_col}", "tower_id IS NULL", "tower_id"]


def _home_tower_sql(days_col: str = "tower_days", carry: Sequence[str] = ()) -> str:
    """Return a SQL aggregate for the top-ranked tower with night calls, as a struct with ``tower_id`` and ``carry``."""
    return f"min(CASE WHEN {days_col} IS NOT NULL THEN struct({', '.join([*_home_sort_keys(days_col), *carry])}) END)"


def night_tower_days(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct calendar dates with a night call per subscriber and tower, as ``tower_days``."""
    return aggregate_by(
        filter_night(filter_identified(calls)),
        [*by, "subscriber_id", "tower_id"],
        "count(DISTINCT call_date_yyyymmdd) AS tower_days",
    )


def night_tower_ranking(calls: DataFrame) -> DataFrame:
    """Rank each subscriber's night-time towers; ``tower_rank`` 1 is the home tower."""
    ranked = with_rank(
        night_tower_days(calls), ["subscriber_id"], _home_sort_keys(), "tower_rank"
    )
    return ranked.selectExpr(
        "subscriber_id", "tower_id", "tower_days", "int(tower_rank) AS tower_rank"
    )


def home_towers(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each subscriber's ``home_tower_id``, excluding subscribers without one."""
    homes = aggregate_by(
        night_tower_days(calls, by),
        [*by, "subscriber_id"],
        f"{_home_tower_sql()}.tower_id AS home_tower_id",
    )
    return homes.filter("home_tower_id IS NOT NULL")


def homes_with_margin(tower_days: DataFrame) -> DataFrame:
    """Return each subscriber's home tower with its day count and the runner-up's, as a measure of confidence."""
    # Spark also applies the row_number filter before the shuffle, so each map task emits at most two rows per subscriber.
    rank_expr = f"row_number() OVER (PARTITION BY subscriber_id ORDER BY {', '.join(_home_sort_keys())}) AS place"
    return aggregate_by(
        tower_days.selectExpr("*", rank_expr).filter("place <= 2"),
        ["subscriber_id"],
        "max(CASE WHEN place = 1 THEN tower_id END) AS home_tower_id",
        "max(tower_days) AS tower_days",
        "max(CASE WHEN place = 2 THEN tower_days END) AS runner_up_days",
    )


def resident_counts(calls: DataFrame) -> DataFrame:
    """Return ``resident_count`` per ``tower_id`` for towers with at least one resident."""
    homes = home_towers(calls).selectExpr("home_tower_id AS tower_id")
    return aggregate_by(homes, ["tower_id"], "count(*) AS resident_count")


def home_changes(calls: DataFrame, positions: DataFrame) -> DataFrame:
    """Count subscribers by their home towers in periods 0 and 1, and add the distance between the two towers."""
    subscriber_homes = aggregate_by(
        home_towers(calls, by=["period_no"]),
        ["subscriber_id"],
        "max(CASE WHEN period_no = 0 THEN home_tower_id END) AS from_tower_id",
        "max(CASE WHEN period_no = 1 THEN home_tower_id END) AS to_tower_id",
    )
    pairs = aggregate_by(
        subscriber_homes,
        ["from_tower_id", "to_tower_id"],
        "count(*) AS subscriber_count",
    )
    pairs_with_positions = attach_position(
        attach_position(pairs, positions, "from_"), positions, "to_"
    )
    distance_expr = haversine_km(
        "from_latitude", "from_longitude", "to_latitude", "to_longitude"
    )
    return pairs_with_positions.selectExpr(
        *pairs.columns, f"{distance_expr} AS distance_km"
    )


def night_hours_sensitivity(
    calls: DataFrame,
    night_ranges: Sequence[TimeOfDayRange],
    baseline: TimeOfDayRange = NIGHT_HOURS,
) -> DataFrame:
    """For each range of night hours, count the homes detected, the ties and the homes that match the baseline."""
    distinct_ranges = list(dict.fromkeys([baseline, *night_ranges]))
    stack_args = ", ".join(
        f"{i}, home_{i}, tied_{i}" for i in range(len(distinct_ranges))
    )
    homes = _homes_by_night(calls, distinct_ranges).selectExpr(
        "home_0 AS baseline_home",
        f"stack({len(distinct_ranges)}, {stack_args}) AS (night_no, home, is_tied)",
    )
    counts = aggregate_by(
        homes.filter("home IS NOT NULL"),
        ["night_no"],
        "count(*) AS with_home",
        "count(DISTINCT home) AS home_towers",
        "count_if(is_tied) AS tied",
        "count_if(home = baseline_home) AS same_home",
        "count_if(home != baseline_home) AS other_home",
    )
    indexed_ranges = [(distinct_ranges.index(night), *night) for night in night_ranges]
    report = create_small_dataframe(
        calls.sparkSession,
        indexed_ranges,
        "night_no int, night_start int, night_end int",
    )
    return report.join(counts, "night_no", "left").drop("night_no").fillna(0)


def _homes_by_night(
    calls: DataFrame, night_ranges: Sequence[TimeOfDayRange]
) -> DataFrame:
    """Compute ``home_<i>`` and ``tied_<i>`` per subscriber for each range of night hours, in a single pass."""
    indices = range(len(night_ranges))
    earliest_start = min(
        (night.start for night in night_ranges if night.start > night.end), default=2400
    )
    latest_end = max(night.end for night in night_ranges)
    daily_flags = aggregate_by(
        filter_identified(calls).filter(
            f"call_time_hhmm >= {earliest_start} OR call_time_hhmm < {latest_end}"
        ),
        ["subscriber_id", "tower_id", "call_date_yyyymmdd"],
        *(
            f"bool_or({night.holds()}) AS seen_{i}"
            for i, night in enumerate(night_ranges)
        ),
    )
    tower_days = aggregate_by(
        daily_flags,
        ["subscriber_id", "tower_id"],
        *(
            f"sum(CASE WHEN seen_{i} THEN int(call_date_yyyymmdd IS NOT NULL) END) AS days_{i}"
            for i in indices
        ),
    )
    agg_exprs = []
    for i in indices:
        # There is a tie if reversing the tie-break among the towers with the most days selects a different tower.
        home_expr = f"{_home_tower_sql(f'days_{i}')}.tower_id"
        last_candidate_expr = (
            f"max(struct(days_{i}, tower_id IS NULL, tower_id)).tower_id"
        )
        agg_exprs += [
            f"{home_expr} AS home_{i}",
            f"NOT {home_expr} <=> {last_candidate_expr} AS tied_{i}",
        ]
    return aggregate_by(tower_days, ["subscriber_id"], *agg_exprs)


def centre_of_mass(calls: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each subscriber's mean call position. A tower with only one coordinate still contributes to that axis."""
    call_counts = aggregate_by(
        filter_identified(calls), ["subscriber_id", "tower_id"], "count(*) AS calls"
    )
    return aggregate_by(
        attach_position(call_counts, positions),
        ["subscriber_id"],
        *(
            f"sum(calls * {axis}) / sum(CASE WHEN {axis} IS NOT NULL THEN calls END) AS center_{axis}"
            for axis in ("latitude", "longitude")
        ),
        "sum(calls) AS call_count",
        "sum(if(latitude IS NULL OR longitude IS NULL, 0, calls)) AS located_calls",
    )


def tower_duration_shares(calls: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute call count, duration, share of the subscriber's duration and distance from home per subscriber and tower."""
    usage_with_totals = with_group_totals(
        attach_position(
            tower_usage(visit_totals(filter_identified(calls), sum_type="DECIMAL(20)")),
            positions,
        ),
        ["subscriber_id"],
        spread_by="tower_id",
        all_seconds="sum(seconds)",
        # Include the calls column so that the totals reference every column and the input is scanned only once.
        home=_home_tower_sql(carry=["calls", "latitude", "longitude"]),
    )
    return usage_with_totals.selectExpr(
        "subscriber_id",
        "tower_id",
        "calls AS call_count",
        "try_cast(seconds AS BIGINT) AS total_duration",
        "try_divide(double(seconds), double(all_seconds)) AS duration_share",
        f"{haversine_km('latitude', 'longitude', 'home.latitude', 'home.longitude')} AS km_from_home",
    )
