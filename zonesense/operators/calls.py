"""Transform the operator's raw voice records into calls from the subscriber's perspective."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonesense.cluster.skew import join_stream_to_dimension
from zonesense.functions.calltime import (
    NIGHT_HOURS,
    TimeOfDayRange,
    parse_date_int,
    parse_hhmm_int,
)
from zonesense.period import Period
from zonesense.sources.schemas import CALLS

# Values of call_direction_key.
INCOMING_KEY = 1
OUTGOING_KEY = 2

SUBSCRIBER_SQL = f"if(call_direction_key = {OUTGOING_KEY}, anumber, other_number)"
OTHER_PARTY_SQL = f"if(call_direction_key = {INCOMING_KEY}, anumber, other_number)"
DIRECTION_SQL = f"if(call_direction_key = {INCOMING_KEY}, 'Incoming', 'Outgoing')"
IS_INCOMING = "(call_direction = 'Incoming')"


def filter_period(records: DataFrame, period: Period) -> DataFrame:
    """Return the records whose call started within the period."""
    return records.filter(period.holds())


def resolve_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive the subscriber, other party and direction, and split the call time into date and HHMM columns.

    A record with an unknown direction key becomes an outgoing call from ``other_number`` to itself. IDs are never
    trimmed or case-folded.
    """
    return records.selectExpr(
        f"{SUBSCRIBER_SQL} AS subscriber_id",
        f"{OTHER_PARTY_SQL} AS other_id",
        "cell_id",
        f"{DIRECTION_SQL} AS call_direction",
        f"{parse_hhmm_int('call_time')} AS call_time_hhmm",
        f"{parse_date_int('call_time')} AS call_date_yyyymmdd",
        "duration AS call_duration",
        *keep,
    )


def attach_tower(records: DataFrame, cell_map: DataFrame) -> DataFrame:
    """Add ``tower_id`` with an inner join on the cell map. Unmapped cells are dropped and duplicate mappings fan out.

    There is no broadcast hint because the cell map grows with the network. Spark broadcasts it while it is small, and
    otherwise splits the skewed partitions of high-traffic cells; streaming joins use salting instead.
    """
    cells = cell_map.selectExpr("cellid AS cell_id", "cell_1k AS tower_id")
    return (
        join_stream_to_dimension(records, cells, ["cell_id"])
        if records.isStreaming
        else records.join(cells, "cell_id")
    )


def prepare_calls(
    records: DataFrame, cell_map: DataFrame, period: Period, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the period's call table from batch or streaming records. ``keep`` lists extra columns to pass through."""
    resolved = resolve_records(filter_period(records, period), keep)
    return attach_tower(resolved, cell_map).select(*CALLS.names, *keep)


def calls_by_period(
    records: DataFrame, cell_map: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Build the calls for several periods in one scan. ``period_no`` indexes into ``periods``, which may overlap."""
    period_exprs = ", ".join(
        f"CASE WHEN {period.holds()} THEN {i} END" for i, period in enumerate(periods)
    )
    overall_period = Period(
        min(period.start for period in periods), max(period.end for period in periods)
    )
    calls = prepare_calls(records, cell_map, overall_period, keep=["call_time"])
    return calls.selectExpr(
        *CALLS.names, f"explode(array({period_exprs})) AS period_no"
    ).filter("period_no IS NOT NULL")


def filter_identified(calls: DataFrame) -> DataFrame:
    """Return the calls with a non-null ``subscriber_id``."""
    return calls.filter("subscriber_id IS NOT NULL")


def filter_night(
    calls: DataFrame, night_hours: TimeOfDayRange = NIGHT_HOURS
) -> DataFrame:
    """Return the calls that started during night hours."""
    return calls.filter(night_hours.holds())


def filter_direction(calls: DataFrame, incoming: bool) -> DataFrame:
    """Return incoming calls if ``incoming`` is true, otherwise outgoing calls."""
    return calls.filter(IS_INCOMING if incoming else f"NOT {IS_INCOMING}")
