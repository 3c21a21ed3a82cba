"""The 13 behavioural features of a subscriber, and their home tower.

Calls are first reduced to two tables of sums: ``visit_totals`` per tower and night, and ``contact_totals`` per other
party. Both combine on the map side, spread a busy number over many tasks, and can be added up across deliveries.
Every feature follows from them. For all features at once, an ordinary subscriber's calls are first gathered in one
task, where the sums need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import aggregate_by, union_by_name
from zonesense.cluster.skew import (
    RepartitionFn,
    split_by_skew,
    ungathered,
    with_group_totals,
)
from zonesense.columns import MOBILE_FEATURES
from zonesense.functions.calltime import NIGHT_HOURS
from zonesense.functions.geodesy import haversine_km
from zonesense.functions.numeric import normalised_entropy
from zonesense.operators.calls import IS_INCOMING, filter_identified
from zonesense.operators.towers import attach_position

VISIT_KEYS = ("subscriber_id", "tower_id", "at_night", "night_date")
CONTACT_KEYS = ("subscriber_id", "other_id")
TOTAL_KEYS = (*VISIT_KEYS, "other_id")

# A smaller radius is what floating point leaves of someone who never moves.
MIN_RADIUS_KM = 1e-6

# The kinds of call that usage is measured over, by the prefix of their feature names.
_CALL_KIND_CONDITIONS = {
    "": "true",
    "nighttime_": NIGHT_HOURS.holds(),
    "incoming_": IS_INCOMING,
}
_CALL_KIND_FLAGS = {"": "true", "nighttime_": "nighttime", "incoming_": "incoming"}
_USAGE_SUMS = tuple(
    aggregate
    for kind, condition in _CALL_KIND_FLAGS.items()
    for aggregate in (
        f"count(CASE WHEN {condition} THEN 1 END) AS {kind}calls",
        f"count(CASE WHEN {condition} THEN call_duration END) AS {kind}timed_calls",
        f"sum(CASE WHEN {condition} THEN double(call_duration) END) AS {kind}seconds",
    )
)
_USAGE_FROM_SUMS = tuple(
    aggregate
    for kind in _CALL_KIND_CONDITIONS
    for aggregate in (
        f"CASE WHEN sum({kind}calls) > 0 THEN sum({kind}calls) END AS {kind}call_count",
        f"try_divide(sum({kind}seconds), sum({kind}timed_calls)) AS avg_{kind}call_duration",
    )
)
_NIGHT_COLUMNS = (
    f"{NIGHT_HOURS.holds()} IS TRUE AS at_night",
    f"CASE WHEN {NIGHT_HOURS.holds()} THEN call_date_yyyymmdd END AS night_date",
)
_SOCIAL_FROM_SUMS = (
    "avg(calls) AS avg_call_count_per_contact",
    "avg(seconds) AS avg_call_duration_per_contact",
    "count(other_id) AS contact_count",
    f"{normalised_entropy('seconds', 'other_id')} AS social_entropy",
)


def visit_totals(
    calls: DataFrame, by: Sequence[str] = (), sum_type: str = "DOUBLE"
) -> DataFrame:
    """``calls`` and ``seconds`` per subscriber and tower: one row for the daytime and one for each night's date."""
    seconds = f"sum(CAST(call_duration AS {sum_type})) AS seconds"
    return aggregate_by(
        calls.selectExpr("*", *_NIGHT_COLUMNS),
        [*by, *VISIT_KEYS],
        "count(*) AS calls",
        seconds,
    )


def contact_totals(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts and talk time of all, night and incoming calls per subscriber and other party."""
    marked = calls.selectExpr(
        "*", f"{NIGHT_HOURS.holds()} AS nighttime", f"{IS_INCOMING} AS incoming"
    )
    return aggregate_by(marked, [*by, *CONTACT_KEYS], *_USAGE_SUMS)


def select_flagged_calls(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """No more of each call than the features need: its parties, tower and duration, and what kind of call it is."""
    columns = *by, *CONTACT_KEYS, "tower_id", "call_duration"
    return calls.selectExpr(*columns, *_NIGHT_COLUMNS, f"{IS_INCOMING} AS incoming")


def call_totals(marked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The rows of ``visit_totals`` and of ``contact_totals`` in one table, from ``marked_calls``."""
    # Every column goes through the stack, so readers of either kind of row can share one shuffle of the calls.
    measures = "at_night, incoming, call_duration"
    visit = f"tower_id, at_night, night_date, NULL, {measures}"
    contact = f"NULL, NULL, NULL, other_id, {measures}"
    names = ", ".join([*TOTAL_KEYS[1:], "nighttime", "incoming", "call_duration"])
    both = marked.selectExpr(
        *by, "subscriber_id", f"stack(2, {visit}, {contact}) AS ({names})"
    )
    return aggregate_by(both, [*by, *TOTAL_KEYS], *_USAGE_SUMS)


def tower_usage(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per subscriber and tower: ``calls``, ``seconds`` and ``tower_days``, which is null without a night call."""
    return aggregate_by(
        visits,
        [*by, "subscriber_id", "tower_id"],
        "sum(calls) AS calls",
        "sum(seconds) AS seconds",
        "CASE WHEN bool_or(at_night) THEN count(night_date) END AS tower_days",
    )


def usage_features(calls: DataFrame) -> DataFrame:
    """Count and mean duration of all, night and incoming calls; both are null for a kind of call never made.

    This is a single aggregation, so ``calls`` may be a stream.
    """
    aggregates = []
    for kind, condition in _CALL_KIND_CONDITIONS.items():
        aggregates.append(f"sum(CASE WHEN {condition} THEN 1 END) AS {kind}call_count")
        aggregates.append(
            f"avg(CASE WHEN {condition} THEN call_duration END) AS avg_{kind}call_duration"
        )
    return _mask_unidentified_features(
        aggregate_by(calls, ["subscriber_id"], *aggregates)
    )


def mobility_features(calls: DataFrame, positions: DataFrame) -> DataFrame:
    """Home tower, radius of gyration in km, number of towers, and entropy of talk time over towers."""
    return _mask_unidentified_features(
        mobility_from_totals(visit_totals(calls), positions)
    )


def social_features(calls: DataFrame) -> DataFrame:
    """Calls and talk time per contact, number of contacts, and entropy of talk time over contacts."""
    return _mask_unidentified_features(social_from_totals(contact_totals(calls)))


def social_from_totals(contacts: DataFrame) -> DataFrame:
    """The social features from ``contact_totals``."""
    return aggregate_by(contacts, ["subscriber_id"], *_SOCIAL_FROM_SUMS)


def mobility_from_totals(
    visits: DataFrame,
    positions: DataFrame,
    by: Sequence[str] = (),
    gather: RepartitionFn = ungathered,
) -> DataFrame:
    """The home and the mobility features from ``visit_totals``.

    The home is the tower used at night on most dates, the smallest id on a tie. The radius is the root mean square
    distance of the located calls from the subscriber's mean position. Positions too many to broadcast scatter a
    subscriber's rows, and ``gather`` brings them back to the tasks that they came from.
    """
    keys = [*by, "subscriber_id"]
    # The totals use every column, so that both of their readers share the gathering shuffle.
    towers = with_group_totals(
        gather(attach_position(tower_usage(visits, by), positions)),
        keys,
        spread_by="tower_id",
        tower_count="count(tower_id)",
        most_days="max(tower_days)",
        all_seconds="sum(seconds)",
        latitude_sum="sum(calls * latitude)",
        latitude_calls="sum(CASE WHEN latitude IS NOT NULL THEN calls END)",
        longitude_sum="sum(calls * longitude)",
        longitude_calls="sum(CASE WHEN longitude IS NOT NULL THEN calls END)",
    )
    centre = "latitude_sum / latitude_calls", "longitude_sum / longitude_calls"
    to_centre = haversine_km("latitude", "longitude", *centre)
    radius = "sqrt(sum(calls * km * km) / sum(CASE WHEN km IS NOT NULL THEN calls END))"
    return aggregate_by(
        towers.selectExpr("*", f"{to_centre} AS km"),
        keys,
        "min(CASE WHEN tower_days = most_days THEN tower_id END) AS home_tower_id",
        f"if({radius} < {MIN_RADIUS_KM}, 0D, {radius}) AS radius_of_gyration",
        "coalesce(max(tower_count), 0) AS unique_tower_count",
        f"{normalised_entropy('seconds', 'tower_id', total='max(all_seconds)')} AS spatial_entropy",
    )


def features_from_totals(
    totals: DataFrame,
    positions: DataFrame,
    by: Sequence[str] = (),
    gather: RepartitionFn = ungathered,
) -> DataFrame:
    """The home and all 13 features, 0 where undefined, from ``call_totals``, which is read twice."""
    keys = [*by, "subscriber_id"]
    # The join implies this filter for some readers only. Stated for all of them, it lets them share one shuffle.
    totals = totals.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    visits = totals.filter("at_night IS NOT NULL")
    contacts = totals.filter("at_night IS NULL")
    calling = aggregate_by(contacts, keys, *_USAGE_FROM_SUMS, *_SOCIAL_FROM_SUMS)
    return _fill_missing_features(
        calling.join(mobility_from_totals(visits, positions, by, gather), keys), keys
    )


def subscriber_features(
    calls: DataFrame, positions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """One row per identified subscriber with the home and all 13 features, 0 where a feature is undefined."""
    parts = split_by_skew(
        materialize(select_flagged_calls(filter_identified(calls), by)),
        [*by, "subscriber_id"],
    )
    return union_by_name(
        features_from_totals(call_totals(gather(part), by), positions, by, gather)
        for part, gather in parts
    )


def merge_feature_tables(
    usage: DataFrame, mobility: DataFrame, social: DataFrame
) -> DataFrame:
    """The rows of ``subscriber_features``, assembled from the three separately stored feature tables."""
    merged = (
        filter_identified(usage)
        .join(mobility, "subscriber_id", "left")
        .join(social, "subscriber_id", "left")
    )
    return _fill_missing_features(merged, ["subscriber_id"])


def _fill_missing_features(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    return features.selectExpr(
        *keys,
        "home_tower_id",
        *(f"coalesce({name}, 0) AS {name}" for name in MOBILE_FEATURES),
    )


def _mask_unidentified_features(features: DataFrame) -> DataFrame:
    """Calls without a subscriber are not one person's calls, so their row shows no features."""
    values = (name for name in features.columns if name != "subscriber_id")
    return features.selectExpr(
        "subscriber_id",
        *(
            f"CASE WHEN subscriber_id IS NOT NULL THEN {name} END AS {name}"
            for name in values
        ),
    )
