"""Streaming jobs. Each writes its tables and checkpoint under ``output`` and returns its main table.

A job restarted with the same ``output`` resumes without losing or duplicating records. No job uses a watermark,
because records can arrive days late and must still be counted. State size is bounded by the period instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from zonesense.cluster.concurrency import run_concurrently
from zonesense.cluster.frames import aggregate_by
from zonesense.functions.calltime import (
    LATE_THRESHOLD_HOURS,
    parse_call_timestamp,
    is_late,
)
from zonesense.operators import subscribers
from zonesense.operators.calls import IS_INCOMING, filter_identified, prepare_calls
from zonesense.period import Period
from zonesense.plans.incremental import (
    DistinctRecordTable,
    FeatureTable,
    HomeTable,
    SocialTable,
    SubscriberTable,
    ZoneTable,
    read_positions,
)
from zonesense.sources import schemas
from zonesense.sources.deliveries import AppendOnlyTable, DailyAggregateTable
from zonesense.sources.tables import read_input, read_parquet
from zonesense.streaming.landing import Landing, drain

QUARANTINED_CALLS = StructType(
    [
        *schemas.CALLS,
        schemas.LANDED_RECORDS["call_time"],
        schemas.LANDED_RECORDS["loaded_at"],
        StructField("reason", StringType()),
    ]
)


def stream_prepare_calls(
    spark: SparkSession,
    landing: Landing,
    cell_map: str,
    output: str,
    start: str,
    end: str,
) -> DataFrame:
    """Prepare calls from new records and append them to the ``calls`` table exactly once."""
    calls = _read_call_stream(spark, landing, cell_map, Period(start, end))
    landing.run(
        spark,
        calls.writeStream.format("parquet").option("path", f"{output}/calls"),
        output,
    )
    return read_parquet(spark, f"{output}/calls", schemas.CALLS)


def stream_usage_features(
    spark: SparkSession,
    landing: Landing,
    cell_map: str,
    output: str,
    start: str,
    end: str,
) -> DataFrame:
    """Incrementally update each subscriber's six usage features, keeping running sums in Spark's state store."""
    table = SubscriberTable(spark, f"{output}/usage", schemas.USAGE)

    def upsert_batch(batch_id: int, updates: DataFrame) -> None:
        if revision := table.begin(batch_id):
            table.upsert(revision, updates)
        else:
            drain(updates)

    calls = filter_identified(
        _read_call_stream(spark, landing, cell_map, Period(start, end))
    )
    landing.deliver(subscribers.usage_features(calls), upsert_batch, output)
    return table.read()


def stream_home_towers(
    spark: SparkSession,
    landing: Landing,
    cell_map: str,
    output: str,
    start: str,
    end: str,
) -> DataFrame:
    """Incrementally update each subscriber's home tower as night calls arrive."""
    table = HomeTable(spark, f"{output}/homes")
    landing.deliver(
        _read_call_stream(spark, landing, cell_map, Period(start, end)),
        table.apply,
        output,
    )
    return table.read()


def stream_social_features(
    spark: SparkSession,
    landing: Landing,
    cell_map: str,
    output: str,
    start: str,
    end: str,
) -> DataFrame:
    """Incrementally update each subscriber's four contact-network features."""
    table = SocialTable(spark, f"{output}/social")
    landing.deliver(
        _read_call_stream(spark, landing, cell_map, Period(start, end)),
        table.apply,
        output,
    )
    return table.read()


def stream_zone_features(
    spark: SparkSession,
    landing: Landing,
    cell_map: str,
    tower_locations: str,
    intersection_areas: str,
    gnd_areas: str,
    output: str,
    start: str,
    end: str,
) -> DataFrame:
    """Incrementally update the 13 zone features, reassigning subscribers whose home tower changes."""
    table = ZoneTable(
        spark,
        f"{output}/zones",
        FeatureTable(
            spark, f"{output}/subscribers", read_positions(spark, tower_locations)
        ),
        read_input(spark, intersection_areas, schemas.OVERLAPS),
        read_input(spark, gnd_areas, schemas.ZONE_AREAS),
    )
    landing.deliver(
        _read_call_stream(spark, landing, cell_map, Period(start, end)),
        table.apply,
        output,
    )
    return table.read()


def stream_tower_traffic(
    spark: SparkSession,
    landing: Landing,
    cell_map: str,
    output: str,
    start: str,
    end: str,
    late_after_hours: int = LATE_THRESHOLD_HOURS,
) -> DataFrame:
    """Count calls per tower and hour, quarantining late records and those with a malformed time in ``set_aside``.

    Lateness is based on each record's own ``loaded_at``, so the result does not depend on micro-batch boundaries.
    It also means that each batch updates only the last few days of ``traffic``.
    """
    group_keys = ["tower_id", "call_hour"]
    date_column = "call_date_yyyymmdd"
    traffic_table = DailyAggregateTable(
        spark, f"{output}/traffic", schemas.TOWER_TRAFFIC, group_keys, date_column
    )
    quarantine_table = AppendOnlyTable(spark, f"{output}/set_aside", QUARANTINED_CALLS)

    def process_batch(batch_id: int, calls: DataFrame) -> None:
        valid_calls = calls.filter("reason IS NULL AND tower_id IS NOT NULL")
        hourly_traffic = aggregate_by(
            valid_calls.selectExpr("*", "left(call_time, 10) AS call_hour"),
            [*group_keys, date_column],
            "count(*) AS call_count",
            f"count_if({IS_INCOMING}) AS incoming_count",
            "count_if(call_duration = 0) AS zero_duration_count",
            "try_sum(call_duration) AS total_duration",
        )
        rejected_calls = calls.filter("reason IS NOT NULL")
        run_concurrently(
            spark,
            lambda: traffic_table.add(batch_id, hourly_traffic),
            lambda: quarantine_table.append(batch_id, rejected_calls),
        )

    calls = _read_call_stream(
        spark, landing, cell_map, Period(start, end), keep=["call_time", "loaded_at"]
    )
    with_late_flag = calls.selectExpr(
        "*",
        f"{is_late(parse_call_timestamp('call_time'), 'loaded_at', late_after_hours)} AS late",
    )
    with_reason = with_late_flag.selectExpr(
        "*",
        "CASE WHEN late IS NULL THEN 'malformed_time' WHEN late THEN 'late' END AS reason",
    )
    landing.deliver(with_reason, process_batch, output)
    return traffic_table.read().drop("delivery", date_column)


def stream_first_deliveries(
    spark: SparkSession, landing: Landing, output: str
) -> DataFrame:
    """Deduplicate records, keeping the earliest copy no matter how much later the operator resends it.

    Each batch is compared with the stored records for the call dates it contains, so the stream is stateless.
    Files may arrive out of order: an earlier copy that arrives late corrects the stored ``loaded_at``.
    """
    table = DistinctRecordTable(spark, output)
    landing.deliver(landing.records(spark), table.apply, output)
    return table.read()


def _read_call_stream(
    spark: SparkSession,
    landing: Landing,
    cell_map: str,
    period: Period,
    keep: Sequence[str] = (),
) -> DataFrame:
    return prepare_calls(
        landing.records(spark),
        read_input(spark, cell_map, schemas.CELL_MAP),
        period,
        keep,
    )
