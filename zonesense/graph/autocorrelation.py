"""Spatial autocorrelation: global and local Moran's I."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonesense.cluster.frames import aggregate_by, create_small_dataframe
from zonesense.functions.numeric import finite_or_null, double_literal
from zonesense.graph.neighbours import Edges, with_spatial_lags


def global_morans_i(
    zones: DataFrame, edges: Edges, variables: Sequence[str]
) -> DataFrame:
    """Compute Moran's I for all variables in one pass, each over the zones where it has a finite value."""
    values = zones.selectExpr(
        "gnd_id", *(f"{finite_or_null(name)} AS {name}" for name in variables)
    )
    stack_args = ", ".join(
        f"{index}, {name}, lag_{name}" for index, name in enumerate(variables)
    )
    unpivoted = with_spatial_lags(values, edges, variables, isolated="NULL").selectExpr(
        f"stack({len(variables)}, {stack_args}) AS (variable_no, value, lag)"
    )
    moments = aggregate_by(
        unpivoted.filter("value IS NOT NULL"),
        ["variable_no"],
        "count(*) AS zone_count",
        "count(lag) AS linked_count",
        "avg(value) AS mean",
        "CASE WHEN min(value) < max(value) THEN var_pop(value) END AS variance",
        "avg(CASE WHEN lag IS NOT NULL THEN value END) AS linked_mean",
        "avg(lag) AS lag_mean",
        "covar_pop(value, lag) AS covariance",
    )
    variable_names = create_small_dataframe(
        zones.sparkSession, enumerate(variables), "variable_no int, variable string"
    )
    # The covariance is centred on the means of zones with neighbours, so re-centre it on the mean of all zones.
    return variable_names.join(moments, "variable_no", "left").selectExpr(
        "variable",
        "coalesce(zone_count, 0) AS zone_count",
        "coalesce(linked_count, 0) AS linked_count",
        "try_divide(covariance + (linked_mean - mean) * (lag_mean - mean), variance) AS morans_i",
    )


def local_clusters(zones: DataFrame, edges: DataFrame, variable: str) -> DataFrame:
    """Return the z-score, its spatial lag, local Moran's I and quadrant (e.g. ``HL``) per zone with a finite value."""
    values = zones.selectExpr("gnd_id", f"{finite_or_null(variable)} AS value").filter(
        "value IS NOT NULL"
    )
    mean, stddev = values.selectExpr(
        "avg(value)", "CASE WHEN min(value) < max(value) THEN stddev_pop(value) END"
    ).first()
    z_scores = values.selectExpr(
        "gnd_id",
        f"try_divide(value - {double_literal(mean)}, {double_literal(stddev)}) AS z",
    )
    return with_spatial_lags(
        z_scores, edges, ["z"], isolated="0D" if stddev else "NULL"
    ).selectExpr(
        "gnd_id",
        "z",
        "lag_z",
        "z * lag_z + 0D AS local_i",
        """CASE WHEN z IS NULL THEN NULL
                WHEN neighbour_count = 0 THEN 'isolated'
                ELSE concat(if(z > 0, 'H', 'L'), if(lag_z > 0, 'H', 'L')) END AS quadrant""",
    )
