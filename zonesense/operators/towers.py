"""Parse tower positions and aggregate resident features into per-tower profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonesense.cluster.frames import aggregate_by
from zonesense.cluster.skew import lookup
from zonesense.columns import MOBILE_FEATURES
from zonesense.functions.numeric import parse_decimal

# A tower mean that differs by no more than this counts as unchanged.
CHANGE_TOLERANCE = 1e-6


def tower_positions(tower_locations: DataFrame) -> DataFrame:
    """Return ``(tower_id, latitude, longitude)`` with coordinates parsed as degrees; unparseable values become null."""
    return classify_locations(tower_locations).select(
        "tower_id", "latitude", "longitude"
    )


def classify_locations(tower_locations: DataFrame) -> DataFrame:
    """Return tower positions with their raw strings and a ``status``: missing, malformed, out_of_range or ok."""
    parsed = tower_locations.selectExpr(
        "location_id AS tower_id",
        f"{parse_decimal('latitude')} AS latitude",
        f"{parse_decimal('longitude')} AS longitude",
        "latitude AS raw_latitude",
        "longitude AS raw_longitude",
    )
    return parsed.selectExpr(
        "*",
        """CASE WHEN coalesce(trim(raw_latitude), '') = '' OR raw_latitude = 'NA'
                  OR coalesce(trim(raw_longitude), '') = '' OR raw_longitude = 'NA' THEN 'missing'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'malformed'
                WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
                ELSE 'ok' END AS status""",
    )


def attach_position(df: DataFrame, positions: DataFrame, prefix: str = "") -> DataFrame:
    """Join ``<prefix>latitude`` and ``<prefix>longitude`` on ``<prefix>tower_id``; unmatched towers get nulls."""
    prefixed = positions.selectExpr(
        *(f"{name} AS {prefix}{name}" for name in ("tower_id", "latitude", "longitude"))
    )
    return lookup(df, prefixed, [f"{prefix}tower_id"])


def tower_profile(subscribers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``resident_count`` and the mean of each feature per home tower, treating null features as 0."""
    return aggregate_by(
        subscribers.filter("home_tower_id IS NOT NULL"),
        [*by, "home_tower_id"],
        "count(*) AS resident_count",
        *(
            f"sum(coalesce(double({name}), 0D)) / count(*) AS {name}"
            for name in MOBILE_FEATURES
        ),
    )


def profile_changes(published: DataFrame, revised: DataFrame) -> DataFrame:
    """Diff two profiles, labelling each tower inserted, deleted, updated or unchanged alongside its revised means."""
    previous = published.selectExpr(
        "home_tower_id",
        "resident_count AS residents_before",
        *(f"{name} AS old_{name}" for name in MOBILE_FEATURES),
    )
    has_changed = " OR ".join(
        f"abs({name} - old_{name}) > {CHANGE_TOLERANCE}" for name in MOBILE_FEATURES
    )
    return previous.join(revised, "home_tower_id", "full").selectExpr(
        "home_tower_id",
        f"""CASE WHEN residents_before IS NULL THEN 'inserted'
                 WHEN resident_count IS NULL THEN 'deleted'
                 WHEN {has_changed} THEN 'updated'
                 ELSE 'unchanged' END AS change""",
        "coalesce(residents_before, 0) AS residents_before",
        "coalesce(resident_count, 0) AS residents_after",
        *MOBILE_FEATURES,
    )
