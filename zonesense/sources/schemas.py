"""Schemas for the input tables and the intermediate tables shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from zonesense.columns import (
    CENSUS_COUNTS,
    MOBILE_FEATURES,
    MOBILITY_FEATURES,
    SATELLITE_FEATURES,
    SOCIAL_FEATURES,
    TARGET_COLUMN,
    USAGE_FEATURES,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_zone_schema(*columns: str) -> StructType:
    """Build a schema with the zone key ``gnd_id`` and the given columns as doubles."""
    return _build_schema(gnd_id=_LONG, **dict.fromkeys(columns, _DOUBLE))


def build_count_schema(*columns: str) -> StructType:
    """Build a schema with the zone key ``gnd_id`` and the given count columns as longs."""
    return _build_schema(gnd_id=_LONG, **dict.fromkeys(columns, _LONG))


def _subscriber_feature_types(features: Iterable[str]) -> dict[str, DataType]:
    return {name: _LONG if name.endswith("_count") else _DOUBLE for name in features}


_RING = ArrayType(_build_schema(x=_DOUBLE, y=_DOUBLE))

CALL_RECORDS = _build_schema(
    call_direction_key=_INT,
    anumber=_TEXT,
    other_number=_TEXT,
    cell_id=_TEXT,
    call_time=_TEXT,
    duration=_LONG,
)
LANDED_RECORDS = StructType(
    [*CALL_RECORDS, StructField("loaded_at", TimestampNTZType())]
)
CELL_MAP = _build_schema(cellid=_TEXT, cell_1k=_TEXT)
TOWER_LOCATIONS = _build_schema(location_id=_TEXT, latitude=_TEXT, longitude=_TEXT)
CELL_SITES = _build_schema(cellid=_TEXT, latitude=_DOUBLE, longitude=_DOUBLE)
OVERLAPS = _build_schema(gnd_id=_LONG, tower_id=_TEXT, intersection_area=_DOUBLE)
ZONE_AREAS = build_zone_schema("gnd_area")
ZONE_POLYGONS = _build_schema(code_7=_LONG, geometry=ArrayType(ArrayType(_RING)))
CENSUS = build_count_schema(*CENSUS_COUNTS)
SATELLITE = build_zone_schema(*SATELLITE_FEATURES)

INPUT_TABLES = {
    "voice_records": LANDED_RECORDS,
    "cell_map": CELL_MAP,
    "tower_locations": TOWER_LOCATIONS,
    "cell_sites": CELL_SITES,
    "intersection_areas": OVERLAPS,
    "gnd_areas": ZONE_AREAS,
    "zone_polygons": ZONE_POLYGONS,
    "census_features": CENSUS,
    "satellite_features": SATELLITE,
}

CALLS = _build_schema(
    subscriber_id=_TEXT,
    other_id=_TEXT,
    tower_id=_TEXT,
    call_direction=_TEXT,
    call_time_hhmm=_INT,
    call_date_yyyymmdd=_INT,
    call_duration=_LONG,
)
USAGE = _build_schema(subscriber_id=_TEXT, **_subscriber_feature_types(USAGE_FEATURES))
MOBILITY = _build_schema(
    subscriber_id=_TEXT,
    home_tower_id=_TEXT,
    **_subscriber_feature_types(MOBILITY_FEATURES),
)
SOCIAL = _build_schema(
    subscriber_id=_TEXT, **_subscriber_feature_types(SOCIAL_FEATURES)
)
HOMES = _build_schema(
    subscriber_id=_TEXT, home_tower_id=_TEXT, tower_days=_LONG, runner_up_days=_LONG
)
CURRENT_SUBSCRIBERS = _build_schema(
    subscriber_id=_TEXT,
    home_tower_id=_TEXT,
    **_subscriber_feature_types(MOBILE_FEATURES),
    first_delivery=_INT,
    last_delivery=_INT,
)
TOWER_PROFILE_WITH_COUNTS = _build_schema(
    home_tower_id=_TEXT, resident_count=_LONG, **dict.fromkeys(MOBILE_FEATURES, _DOUBLE)
)
TOWER_PROFILE = _build_schema(
    home_tower_id=_TEXT, **dict.fromkeys(MOBILE_FEATURES, _DOUBLE)
)
TOWER_TRAFFIC = _build_schema(
    tower_id=_TEXT,
    call_hour=_TEXT,
    call_count=_LONG,
    incoming_count=_LONG,
    zero_duration_count=_LONG,
    total_duration=_LONG,
    call_date_yyyymmdd=_INT,
)
SERVICE_AREAS = _build_schema(tower_id=_TEXT, boundary=_RING)
ZONE_FEATURES = build_zone_schema(*MOBILE_FEATURES)
ZONE_INDEX = build_zone_schema(TARGET_COLUMN)
ESTIMATES = _build_schema(
    gnd_id=_LONG, sample=_TEXT, fit=_DOUBLE, trend=_DOUBLE, signal=_DOUBLE
)
