"""Spatial joins implemented as equi-joins on grid tiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonesense.cluster.frames import union_by_name
from zonesense.cluster.skew import salt_join_sides

BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
TILE_COLUMNS = ("_level", "_tile_x", "_tile_y")

_LEVEL_RATIO = 4
# At this level the tile width overflows to infinity, so even a box spanning the full double range fits in one tile.
_MAX_LEVEL = 512


def join_bounding_boxes(left: DataFrame, right: DataFrame, tile: float) -> DataFrame:
    """Join rows whose bounding boxes (``BBOX_COLUMNS``) touch or overlap, returning the other columns of both sides.

    Box sizes vary by orders of magnitude, so the grid is hierarchical, with a base tile width of ``tile``. Each box is
    assigned to the finest level at which it covers at most a few hundred tiles. To avoid duplicates, a pair is matched
    only at the coarser of its two levels, in the tile that contains the lower-left corner of the intersection. One
    huge box can pull the entire other side into a coarse tile, so hot tiles are salted. Each input is read up to three
    times.
    """
    left_tiles, right_tiles = tile_join_sides(left, right, tile)
    tile_width = _tile_width(tile, "l._level")
    join_conditions = [
        "l._level = r._level",
        "l._slice = r._slice",
        "l._level = greatest(l._own, r._own)",
    ]
    for axis in "xy":
        join_conditions += [
            f"l._tile_{axis} = r._tile_{axis}",
            f"l.min_{axis} <= r.max_{axis} AND r.min_{axis} <= l.max_{axis}",
            f"l._tile_{axis} = floor(greatest(l.min_{axis}, r.min_{axis}) / {tile_width})",
        ]
    # Force a sort-merge join: the optimizer's size estimate ignores the rows added by tiling and could pick a broadcast.
    pairs_df = left_tiles.alias("l").join(
        right_tiles.hint("merge").alias("r"), F.expr(" AND ".join(join_conditions))
    )
    return pairs_df.select(
        *(
            f"{alias}.{name}"
            for alias, df in (("l", left), ("r", right))
            for name in df.columns
            if name not in BBOX_COLUMNS
        )
    )


def tile_join_sides(
    left: DataFrame, right: DataFrame, tile: float
) -> tuple[DataFrame, DataFrame]:
    """Explode both sides of ``join_bounding_boxes`` to one row per box, tile (``TILE_COLUMNS``) and ``_slice`` salt."""
    left = _with_level(left, tile)
    right = _with_level(right, tile)
    level_dfs = [
        left.selectExpr("_own AS left_level"),
        right.selectExpr("_own AS right_level"),
    ]
    left_levels, right_levels = (
        union_by_name(level_dfs)
        .selectExpr("collect_set(left_level)", "collect_set(right_level)")
        .first()
    )
    return salt_join_sides(
        _explode_tiles(left, tile, right_levels),
        _explode_tiles(right, tile, left_levels),
        TILE_COLUMNS,
    )


def find_pairs_within_distance(points_df: DataFrame, distance: float) -> DataFrame:
    """Self-join points into ordered pairs, aliased ``a`` and ``b``, whose ``x``, ``y`` are at most ``distance`` apart.

    The result includes self-pairs, and a pair on the border between two grid squares appears more than once.
    """
    # Squares are centred on multiples of a power of two, where integer coordinates lie, so few points straddle a border.
    square_size = 2.0 ** math.ceil(math.log2(16 * distance))
    gridded_df = points_df
    for axis in "xy":
        low, high = (
            f"rint(({axis} {sign} {distance}D) / {square_size}D)" for sign in "-+"
        )
        square_indices = f"if({low} = {high}, array({low}), array({low}, {high}))"
        gridded_df = gridded_df.selectExpr(
            "*", f"explode({square_indices}) AS _square_{axis}"
        )
    join_condition = f"""a._square_x = b._square_x AND a._square_y = b._square_y
               AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= {distance}D"""
    return gridded_df.alias("a").join(
        gridded_df.hint("merge").alias("b"), F.expr(join_condition)
    )


def _with_level(boxes_df: DataFrame, tile: float) -> DataFrame:
    width = "(max_x - min_x)"
    height = "(max_y - min_y)"
    min_tile_width = f"greatest({tile}D, sqrt({width}) * sqrt({height}) / 16, {width} / 128, {height} / 128)"
    return boxes_df.selectExpr(
        "*",
        f"int(ceil(least(log({_LEVEL_RATIO}, {min_tile_width} / {tile}D), {_MAX_LEVEL}))) AS _own",
    )


def _tile_width(tile: float, level: str) -> str:
    return f"({tile}D * pow({_LEVEL_RATIO}, {level}))"


def _explode_tiles(
    boxes_df: DataFrame, tile: float, other_side_levels: Sequence[int]
) -> DataFrame:
    levels = ", ".join(
        [
            "_own",
            *(
                f"CASE WHEN _own < {level} THEN {level} END"
                for level in sorted(other_side_levels)
            ),
        ]
    )
    tiles_df = boxes_df.selectExpr("*", f"explode(array({levels})) AS _level").filter(
        "_level IS NOT NULL"
    )
    tile_width = _tile_width(tile, "_level")
    for axis in "xy":
        tile_indices = f"sequence(floor(min_{axis} / {tile_width}), floor(max_{axis} / {tile_width}))"
        tiles_df = tiles_df.selectExpr("*", f"explode({tile_indices}) AS _tile_{axis}")
    return tiles_df
