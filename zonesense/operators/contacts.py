"""The contact graph between phone numbers, and call flows aggregated by home tower."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import aggregate_by
from zonesense.cluster.skew import lookup, with_group_totals
from zonesense.operators.calls import IS_INCOMING, filter_direction, filter_identified
from zonesense.operators.homes import home_towers


def contact_edges(calls: DataFrame) -> DataFrame:
    """Build one edge per subscriber and other party, with call counts and share of the subscriber's call duration."""
    edges = aggregate_by(
        filter_identified(calls),
        ["subscriber_id", "other_id"],
        "count(*) AS call_count",
        f"count_if({IS_INCOMING}) AS incoming_count",
        "try_sum(call_duration) AS total_duration",
    )
    edges_with_totals = with_group_totals(
        materialize(edges),
        ["subscriber_id"],
        spread_by="other_id",
        all_seconds="sum(double(total_duration))",
    )
    return edges_with_totals.selectExpr(
        *edges.columns, "try_divide(total_duration, all_seconds) AS duration_share"
    )


def home_tower_call_flows(calls: DataFrame) -> DataFrame:
    """Aggregate outgoing calls by caller and callee home tower, with each flow's share of the origin tower's calls."""
    pairs = aggregate_by(
        filter_direction(calls, incoming=False).filter("subscriber_id != other_id"),
        ["subscriber_id", "other_id"],
        "count(*) AS calls",
        "sum(CAST(call_duration AS DECIMAL(19))) AS seconds",
    )
    homes = materialize(home_towers(calls))
    pairs = lookup(
        pairs, homes.toDF("subscriber_id", "from_tower_id"), ["subscriber_id"], "inner"
    )
    pairs = lookup(pairs, homes.toDF("other_id", "to_tower_id"), ["other_id"], "inner")
    flows = aggregate_by(
        pairs,
        ["from_tower_id", "to_tower_id"],
        "sum(calls) AS call_count",
        "count(*) AS pair_count",
        "try_cast(sum(seconds) AS BIGINT) AS total_duration",
    )
    flows_with_totals = with_group_totals(
        materialize(flows),
        ["from_tower_id"],
        spread_by="to_tower_id",
        sent="sum(call_count)",
    )
    return flows_with_totals.selectExpr(
        *flows.columns, "call_count / sent AS call_share"
    )
