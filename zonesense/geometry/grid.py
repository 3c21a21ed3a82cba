"""Derive towers by snapping antenna positions to a planar grid, with one tower per occupied square."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonesense.cluster.frames import aggregate_by
from zonesense.functions.geodesy import central_meridian, with_lat_lon, with_utm

# Positions more than this many degrees from the UTM zone's central meridian are treated as data errors.
_MAX_MERIDIAN_OFFSET = 15
_MAX_UTM_LATITUDE = 84


@dataclass(frozen=True)
class Grid:
    """A grid of squares ``size`` metres wide in a northern UTM zone."""

    size: int = 1000
    utm_zone: int = 44


def grid_cells(cell_sites_df: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Return one row per cell and grid square in which it has a valid position; ``tower_id`` identifies the square."""
    meridian = central_meridian(grid.utm_zone)
    valid_sites_df = cell_sites_df.filter(
        f"""latitude BETWEEN 0 AND {_MAX_UTM_LATITUDE}
            AND longitude BETWEEN {meridian - _MAX_MERIDIAN_OFFSET} AND {meridian + _MAX_MERIDIAN_OFFSET}"""
    )
    squares_df = with_utm(valid_sites_df, grid.utm_zone).selectExpr(
        "cellid", *(f"int(floor({axis} / {grid.size})) AS grid_{axis}" for axis in "xy")
    )
    return squares_df.distinct().selectExpr(
        "cellid", "concat(grid_x, '_', grid_y) AS tower_id", "grid_x", "grid_y"
    )


def grid_towers(cells_df: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Aggregate the output of ``grid_cells`` to one row per tower, with its square's centre in metres and degrees."""
    squares_df = aggregate_by(
        cells_df, ["tower_id", "grid_x", "grid_y"], "count(*) AS cell_count"
    )
    centres_df = squares_df.selectExpr(
        "*", *(f"(grid_{axis} + 0.5D) * {grid.size} AS {axis}" for axis in "xy")
    )
    return with_lat_lon(centres_df, grid.utm_zone).select(
        "tower_id", "grid_x", "grid_y", "x", "y", "latitude", "longitude", "cell_count"
    )
