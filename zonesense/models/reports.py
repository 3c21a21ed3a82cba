"""Reports for planners: province-level estimates, lowest-decile zones and reasons for missing estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonesense.cluster.checkpoints import materialize
from zonesense.cluster.frames import aggregate_by, create_small_dataframe, union_by_name
from zonesense.cluster.ranking import with_rank
from zonesense.columns import MOBILE_FEATURES, TARGET_COLUMN
from zonesense.functions.numeric import double_literal, positive_or_null
from zonesense.functions.zones import is_valid_zone, province
from zonesense.graph.gaps import fill_gaps


def province_estimates(
    estimates: DataFrame, satellite: DataFrame, lam: float
) -> DataFrame:
    """Compute population-weighted means of the estimates and census index, per province and overall (``'all'``)."""
    population = satellite.selectExpr(
        "gnd_id", f"{positive_or_null('population_count_worldpop')} AS people"
    )
    zones = estimates.join(population, "gnd_id", "left").selectExpr(
        "gnd_id",
        "fit",
        TARGET_COLUMN,
        "CASE WHEN fit IS NOT NULL THEN people END AS people",
        f"explode(array({province()}, 'all')) AS province",
    )
    total_placeholder = create_small_dataframe(
        estimates.sparkSession, [("all",)], "province string"
    )
    return aggregate_by(
        union_by_name([zones, total_placeholder]),
        ["province"],
        "count(gnd_id) AS zone_count",
        "count(people) AS estimated_count",
        "sum(people) AS population",
        f"sum(people * {TARGET_COLUMN}) / sum(people) AS census_mean",
        f"{double_literal(lam)} AS lambda",
        "sum(people * fit) / sum(people) AS estimate_mean",
    )


def lowest_decile_zones(estimates: DataFrame, lam: float) -> DataFrame:
    """Return each province's lowest decile of zones by estimate, ``confirmed`` if also in the lowest census decile."""
    estimated_zones = materialize(
        estimates.filter("fit IS NOT NULL").select("gnd_id", "fit", TARGET_COLUMN)
    )
    unpivoted = estimated_zones.selectExpr(
        "gnd_id",
        f"{province()} AS province",
        f"stack(2, true, fit, false, {TARGET_COLUMN}) AS (is_fit, value)",
    )
    ranked_zones = aggregate_by(
        with_rank(unpivoted, ["province", "is_fit"], ["value", "gnd_id"], "place"),
        ["province", "gnd_id"],
        "int(max(CASE WHEN is_fit THEN place END)) AS fit_rank",
        "int(max(CASE WHEN NOT is_fit THEN place END)) AS census_rank",
        "max(CASE WHEN is_fit THEN value END) AS fit",
        "(max(place_total) + 9) DIV 10 AS tenth",
    )
    return ranked_zones.filter("fit_rank <= tenth").selectExpr(
        "province",
        "fit_rank",
        "gnd_id",
        f"{double_literal(lam)} AS lambda",
        "fit",
        "census_rank",
        "census_rank <= tenth AS confirmed",
    )


def complete_index_map(
    zones: DataFrame, census_index: DataFrame, scored: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each zone's index ``value`` and ``source``: census, then model estimate, then neighbour imputation."""
    known_values = union_by_name(
        [
            census_index.selectExpr(
                "gnd_id", f"{TARGET_COLUMN} AS value", "'census' AS source"
            ),
            scored.selectExpr("gnd_id", "estimate AS value", "'model' AS source"),
        ]
    )
    known_values = materialize(known_values.filter("value IS NOT NULL"))
    return (
        fill_gaps(zones, known_values, edges, ["value"])
        .join(known_values.drop("value"), "gnd_id", "left")
        .selectExpr(
            "gnd_id", "value", "if(hops > 0, 'neighbours', source) AS source", "hops"
        )
    )


def zone_attrition(
    layer: DataFrame,
    mobile: DataFrame,
    satellite: DataFrame,
    census_index: DataFrame,
    scorable: DataFrame,
    other_tables: Sequence[DataFrame] = (),
) -> DataFrame:
    """Label every zone found in any input with the first reason it is dropped, or else its train/test split."""
    has_mobile = " AND ".join(f"{name} IS NOT NULL" for name in MOBILE_FEATURES)
    zone_flags = union_by_name(
        [
            layer.selectExpr("code_7 AS gnd_id", "true AS has_polygon"),
            mobile.selectExpr("gnd_id", f"{has_mobile} AS has_mobile"),
            satellite.selectExpr("gnd_id", "true AS has_satellite"),
            census_index.selectExpr(
                "gnd_id", f"{TARGET_COLUMN} IS NOT NULL AS has_index"
            ),
            scorable.select("gnd_id", "is_train"),
            *(table.select("gnd_id") for table in other_tables),
        ]
    )
    return aggregate_by(
        zone_flags,
        ["gnd_id"],
        *(f"bool_or({flag}) AS {flag}" for flag in zone_flags.columns[1:]),
    ).selectExpr(
        "gnd_id",
        f"{province()} AS province",
        f"""CASE WHEN NOT {is_valid_zone()} THEN 'sentinel'
                 WHEN has_polygon IS NULL THEN 'no_polygon'
                 WHEN has_mobile IS NULL THEN 'no_overlap'
                 WHEN NOT has_mobile THEN 'mobile_missing'
                 WHEN has_satellite IS NULL THEN 'no_satellite'
                 WHEN has_index IS NULL THEN 'no_census'
                 WHEN NOT has_index THEN 'index_missing'
                 WHEN is_train IS NULL THEN 'predictor_missing'
                 WHEN is_train THEN 'train'
                 ELSE 'test' END AS status""",
    )
