"""Data quality checks that show where calls and zones are dropped or double-counted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonesense.cluster.frames import aggregate_by, union_by_name
from zonesense.cluster.skew import lookup
from zonesense.functions.calltime import parse_call_timestamp, is_late
from zonesense.functions.numeric import is_finite, positive_or_null
from zonesense.functions.zones import is_valid_zone
from zonesense.operators.calls import (
    INCOMING_KEY,
    OUTGOING_KEY,
    SUBSCRIBER_SQL,
    filter_period,
)
from zonesense.operators.homes import resident_counts
from zonesense.period import Period
from zonesense.sources.schemas import CALL_RECORDS, LANDED_RECORDS

RECORD_FLAGS = (
    "malformed_time",
    "outside_period",
    "late",
    "unknown_cell",
    "unknown_direction",
    "null_subscriber",
    "bad_duration",
)
# Late-arriving and out-of-period records are still valid, so these flags do not trigger quarantine.
QUARANTINE_REASONS = tuple(
    flag for flag in RECORD_FLAGS if flag not in ("outside_period", "late")
)

# Accepted range for the fraction of a zone's area covered by its intersections.
MIN_COVER, MAX_COVER = 0.99, 1.01


def flag_records(records: DataFrame, cell_map: DataFrame, period: Period) -> DataFrame:
    """Add a boolean column to the landed records for each of ``RECORD_FLAGS``."""
    mapped_cells = cell_map.selectExpr("cellid AS cell_id", "true AS mapped").distinct()
    parsed_records = lookup(records, mapped_cells, ["cell_id"]).selectExpr(
        "*", f"{parse_call_timestamp('call_time')} AS started_at"
    )
    return parsed_records.selectExpr(
        *LANDED_RECORDS.names,
        "started_at IS NULL AS malformed_time",
        f"{period.holds()} IS NOT TRUE AS outside_period",
        f"{is_late('started_at', 'loaded_at')} IS TRUE AS late",
        "mapped IS NULL AS unknown_cell",
        f"(call_direction_key IN ({INCOMING_KEY}, {OUTGOING_KEY})) IS NOT TRUE AS unknown_direction",
        f"{SUBSCRIBER_SQL} IS NULL AS null_subscriber",
        "(duration >= 0) IS NOT TRUE AS bad_duration",
    )


def select_quarantine_records(flagged_records: DataFrame) -> DataFrame:
    """Return the records to quarantine, with a ``reasons`` array listing the failed checks."""
    reason_exprs = ", ".join(
        f"CASE WHEN {flag} THEN '{flag}' END" for flag in QUARANTINE_REASONS
    )
    return flagged_records.filter(" OR ".join(QUARANTINE_REASONS)).selectExpr(
        *LANDED_RECORDS.names, f"array_compact(array({reason_exprs})) AS reasons"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate call records, keeping the earliest ``loaded_at`` for each."""
    return aggregate_by(records, CALL_RECORDS.names, "min(loaded_at) AS loaded_at")


def daily_record_quality(records: DataFrame, flagged_records: DataFrame) -> DataFrame:
    """Count total records, records with each flag and duplicates of earlier records, per load date."""
    load_date_expr = "date(loaded_at) AS load_date"
    counts = aggregate_by(
        flagged_records.selectExpr(load_date_expr, *RECORD_FLAGS),
        ["load_date"],
        "count(*) AS records",
        *(f"sum(int({flag})) AS {flag}" for flag in RECORD_FLAGS),
    )
    distinct_counts = aggregate_by(
        deduplicate_records(records).selectExpr(load_date_expr),
        ["load_date"],
        "count(*) AS originals",
    )
    return counts.join(distinct_counts, "load_date", "left").selectExpr(
        *counts.columns, "records - coalesce(originals, 0) AS repeats"
    )


def cell_map_faults(
    records: DataFrame, cell_map: DataFrame, period: Period
) -> DataFrame:
    """Find active cells whose mapping drops or duplicates calls or has a null tower, and the change in call count."""
    record_counts = aggregate_by(
        filter_period(records, period), ["cell_id"], "count(*) AS records"
    )
    mapping_counts = aggregate_by(
        cell_map.selectExpr("cellid AS cell_id", "cell_1k"),
        ["cell_id"],
        "count(*) AS map_rows",
        "count(cell_1k) AS rows_with_tower",
        "count(DISTINCT cell_1k) AS tower_count",
    )
    cells = record_counts.join(mapping_counts, "cell_id", "left").fillna(
        0, ["map_rows", "tower_count"]
    )
    return cells.selectExpr(
        "cell_id",
        """CASE WHEN map_rows = 0 THEN 'unmapped'
                WHEN tower_count > 1 THEN 'several_towers'
                WHEN rows_with_tower < map_rows THEN 'null_tower'
                WHEN map_rows > 1 THEN 'repeated' END AS fault""",
        "records",
        "map_rows",
        "tower_count",
        "records * (map_rows - 1) AS call_change",
    ).filter("fault IS NOT NULL")


def tower_coverage(
    calls: DataFrame, cell_map: DataFrame, positions: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Count cells, calls, residents and zones for every tower found in any lookup table.

    ``blanks_zones`` flags towers that serve zones but have no residents, which makes those zones' features null.
    """
    tower_cells = cell_map.selectExpr("cell_1k AS tower_id", "cellid").distinct()
    tower_zones = overlaps.select("tower_id", "gnd_id").distinct()
    tower_metrics = union_by_name(
        [
            tower_cells.selectExpr("tower_id", "1 AS cell_count"),
            positions.selectExpr(
                "tower_id", "latitude IS NOT NULL AND longitude IS NOT NULL AS located"
            ),
            calls.selectExpr("tower_id", "1 AS call_count"),
            resident_counts(calls),
            tower_zones.selectExpr("tower_id", f"int({is_valid_zone()}) AS zone_count"),
        ]
    )
    towers = aggregate_by(
        tower_metrics.filter("tower_id IS NOT NULL"),
        ["tower_id"],
        "count(cell_count) AS cell_count",
        "bool_or(located) IS TRUE AS located",
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("call_count", "resident_count", "zone_count")
        ),
    )
    return towers.selectExpr(
        "*", "zone_count > 0 AND resident_count = 0 AS blanks_zones"
    )


def overlap_cover_check(overlaps: DataFrame, zone_areas: DataFrame) -> DataFrame:
    """Compute the fraction of each zone's area covered by its intersections, with a validation ``status``."""
    overlap_stats = aggregate_by(
        overlaps.filter(is_valid_zone()),
        ["gnd_id"],
        "count(*) AS piece_count",
        "count(DISTINCT tower_id) AS tower_count",
        f"count(CASE WHEN intersection_area >= 0 AND {is_finite('intersection_area')} THEN 1 END) AS sound_pieces",
        "sum(intersection_area) AS covered_area",
    )
    areas = zone_areas.filter(is_valid_zone()).selectExpr(
        "gnd_id", f"{positive_or_null('gnd_area')} AS area"
    )
    zones = overlap_stats.join(areas, "gnd_id", "full").selectExpr(
        "*",
        "CASE WHEN sound_pieces = piece_count THEN covered_area / area END AS cover",
    )
    return zones.selectExpr(
        "gnd_id",
        "coalesce(piece_count, 0) AS piece_count",
        "coalesce(tower_count, 0) AS tower_count",
        "cover",
        f"""CASE WHEN piece_count IS NULL THEN 'no_pieces'
                 WHEN area IS NULL THEN 'bad_zone_area'
                 WHEN sound_pieces < piece_count THEN 'bad_piece'
                 WHEN cover < {MIN_COVER} THEN 'under'
                 WHEN cover > {MAX_COVER} THEN 'over'
                 ELSE 'ok' END AS status""",
    )
