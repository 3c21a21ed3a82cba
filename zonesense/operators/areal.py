"""Area-weighted interpolation between tower service areas and zones.

``overlaps`` has one row per zone-tower intersection ``(gnd_id, tower_id, intersection_area)``, and ``zone_areas`` has
one row per zone ``(gnd_id, gnd_area)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonesense.cluster.frames import aggregate_by
from zonesense.cluster.skew import lookup
from zonesense.columns import MOBILE_FEATURES
from zonesense.functions.numeric import finite_or_null, positive_or_null
from zonesense.functions.zones import is_valid_zone


def overlap_weights(overlaps: DataFrame, zone_areas: DataFrame) -> DataFrame:
    """Compute each intersection's ``proportion`` of its zone's area, or null if either area is invalid."""
    return lookup(overlaps.filter(is_valid_zone()), zone_areas, ["gnd_id"]).selectExpr(
        "gnd_id",
        "tower_id",
        f"try_divide({finite_or_null('intersection_area')}, {finite_or_null('gnd_area')}) AS proportion",
    )


def transfer_to_zones(
    tower_profile: DataFrame,
    weights: DataFrame,
    features: Sequence[str] = MOBILE_FEATURES,
) -> DataFrame:
    """Compute the weighted sum of tower features per zone. Weights are not normalised to sum to 1.

    All of a zone's features are null if any of its intersections has a null proportion or a tower with no residents.
    ``piece_count`` counts all intersections, and ``empty_pieces`` counts those whose tower has no residents.
    """
    is_complete = "count(*) = count(proportion * inhabited)"
    return aggregate_by(
        lookup(weights, _prepare_tower_profile(tower_profile, features), ["tower_id"]),
        ["gnd_id"],
        "count(*) AS piece_count",
        "count(*) - count(inhabited) AS empty_pieces",
        *(
            f"CASE WHEN {is_complete} THEN sum(proportion * {name}) END AS {name}"
            for name in features
        ),
    )


def zone_features(
    tower_profile: DataFrame,
    overlaps: DataFrame,
    zone_areas: DataFrame,
    features: Sequence[str] = MOBILE_FEATURES,
) -> DataFrame:
    """Interpolate tower features to zones using ``transfer_to_zones``."""
    return transfer_to_zones(
        tower_profile, overlap_weights(overlaps, zone_areas), features
    ).select("gnd_id", *features)


def zone_features_renormalized(
    tower_profile: DataFrame,
    overlaps: DataFrame,
    zone_areas: DataFrame,
    features: Sequence[str] = MOBILE_FEATURES,
) -> DataFrame:
    """Compute each zone's area-weighted means over towers with residents, and the area fraction they ``cover``."""
    intersections = lookup(
        overlaps.filter(is_valid_zone()),
        _prepare_tower_profile(tower_profile, features),
        ["tower_id"],
    )
    zone_means = aggregate_by(
        intersections.selectExpr(
            "*", f"inhabited * {positive_or_null('intersection_area')} AS area"
        ),
        ["gnd_id"],
        "coalesce(sum(area), 0D) AS covered_area",
        *(f"sum(area * {name}) / sum(area) AS {name}" for name in features),
    )
    return zone_means.join(zone_areas, "gnd_id", "left").selectExpr(
        "gnd_id", f"covered_area / {positive_or_null('gnd_area')} AS cover", *features
    )


def tower_penetration(
    residents: DataFrame, overlaps: DataFrame, zone_areas: DataFrame, census: DataFrame
) -> DataFrame:
    """Estimate the census population of each tower's service area and its resident subscribers per capita."""
    zones = zone_areas.filter(is_valid_zone()).join(
        census.select("gnd_id", "gen_total"), "gnd_id"
    )
    intersections = lookup(overlaps, zones, ["gnd_id"]).selectExpr(
        "tower_id",
        f"""CASE WHEN intersection_area >= 0
            THEN gen_total * {finite_or_null('intersection_area')} / {positive_or_null('gnd_area')} END AS people""",
    )
    towers = aggregate_by(
        intersections,
        ["tower_id"],
        "sum(people) AS population",
        "count(*) - count(people) AS skipped_pieces",
    )
    return towers.join(residents, "tower_id", "left").selectExpr(
        *towers.columns,
        "coalesce(resident_count, 0) AS resident_count",
        "try_divide(coalesce(resident_count, 0), population) AS penetration",
    )


def _prepare_tower_profile(
    tower_profile: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Rename the join key to ``tower_id`` and add ``inhabited``: 1 if all features are non-null, otherwise null."""
    has_all_features = " AND ".join(f"{name} IS NOT NULL" for name in features)
    return tower_profile.selectExpr(
        "home_tower_id AS tower_id",
        f"CASE WHEN {has_all_features} THEN 1 END AS inhabited",
        *features,
    )
