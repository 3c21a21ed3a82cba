"""Tower service areas as Voronoi cells: the points closer to a tower than to any other."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from zonesense.cluster.checkpoints import materialize, materialize_step
from zonesense.cluster.frames import union_by_name, choose_partition_count
from zonesense.functions import rings
from zonesense.functions.numeric import double_literal
from zonesense.geometry.grid import Grid
from zonesense.geometry.planar import ARROW_RING, ConvexCells, as_points, dot

# Search radius of the first pass, in grid squares, and its multiplier for each later pass.
_INITIAL_RADIUS = 16
_RADIUS_GROWTH_FACTOR = 4
_TOWER_BATCH_SIZE = 512
_CELL_SCHEMA = f"tower_id string, x double, y double, cell {rings.RING_TYPE}, corners {rings.RING_TYPE}, reach double"
_TOWER_EXTENT_AGGS = (
    "count(x) AS tower_count",
    "greatest(max(x) - min(x), max(y) - min(y)) AS spread",
)


def service_areas(
    towers: DataFrame, zones: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Return ``(tower_id, boundary)``: the exact Voronoi cells of grid towers as open, counter-clockwise rings.

    The cells cover the bounding box of the towers' grid squares and ``zones`` (from ``filter_usable_zones``). Each cell
    starts as that box and is clipped, tile by tile, against the towers within a search radius. A cell is final once its
    farthest vertex is within half the radius. A final cell has already been compared with all its neighbours, so only
    the remaining towers, on coasts and around coverage gaps, enter the next pass with a larger radius. This bounds the
    data per tile: at most 64 by 64 grid squares in the first pass, and afterwards only the towers bordering gaps of
    about the tile's size.
    """
    towers = materialize(towers.select("tower_id", "x", "y"))
    extent = _compute_extent(towers, zones, grid)
    sides_expr = ", ".join(
        f"named_struct('x', {double_literal(extent[x])} - x, 'y', 0D), named_struct('x', 0D, 'y', {double_literal(extent[y])} - y)"
        for x, y in (("min_x", "min_y"), ("max_x", "max_y"))
    )
    pending = towers.selectExpr("tower_id", "x", "y", f"array({sides_expr}) AS cell")
    pending_count = extent.tower_count
    spread = extent.spread
    final_cells = []
    for step in count():
        radius = grid.size * _INITIAL_RADIUS * _RADIUS_GROWTH_FACTOR**step
        cells = materialize_step(
            _clip_cells_within_radius(pending, pending_count, radius), step
        )
        if not pending_count or spread <= radius:
            final_cells.append(cells)
            break
        final_cells.append(cells.filter(f"2 * reach <= {radius}"))
        pending = cells.filter(f"2 * reach > {radius}").drop("corners", "reach")
        pending_count, spread = pending.selectExpr(*_TOWER_EXTENT_AGGS).first()
        if not pending_count:
            break
    return union_by_name(final_cells).selectExpr(
        "tower_id",
        "transform(corners, corner -> named_struct('x', x + corner.x, 'y', y + corner.y)) AS boundary",
    )


def measure_service_areas(areas: DataFrame) -> DataFrame:
    """Return the area, perimeter and centroid of each service area."""
    return areas.selectExpr(
        "tower_id",
        f"{rings.signed_area('boundary')} AS area",
        f"{rings.ring_length('boundary')} AS perimeter",
        *(f"{rings.centroid('boundary', axis)} AS centroid_{axis}" for axis in "xy"),
    )


def _compute_extent(towers: DataFrame, zones: DataFrame, grid: Grid) -> Row:
    half_size = grid.size / 2
    tower_boxes = towers.selectExpr(
        "x",
        "y",
        *(f"{axis} - {half_size}D AS min_{axis}" for axis in "xy"),
        *(f"{axis} + {half_size}D AS max_{axis}" for axis in "xy"),
    )
    zone_boxes = zones.selectExpr(
        f"{rings.flatten_vertices('geometry')} AS points"
    ).selectExpr(*rings.bounding_box("points"))
    bound_aggs = (
        f"{bound}({bound}_{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in "xy"
    )
    return (
        union_by_name([tower_boxes, zone_boxes])
        .selectExpr(*_TOWER_EXTENT_AGGS, *bound_aggs)
        .first()
    )


def _clip_cells_within_radius(
    towers: DataFrame, tower_count: int, radius: int
) -> DataFrame:
    """Replicate each tower to every tile within ``radius``, keeping its cell only in its own, then clip per tile."""
    tile_width = 2 * radius
    tiles = towers
    for axis in "xy":
        tile_range_expr = f"sequence(floor(({axis} - {radius}) / {tile_width}), floor(({axis} + {radius}) / {tile_width}))"
        tiles = tiles.selectExpr("*", f"explode({tile_range_expr}) AS tile_{axis}")
    is_own_tile = (
        f"tile_x = floor(x / {tile_width}) AND tile_y = floor(y / {tile_width})"
    )
    return (
        tiles.selectExpr(
            "tile_x",
            "tile_y",
            "tower_id",
            "x",
            "y",
            f"if({is_own_tile}, cell, array()) AS cell",
        )
        .repartition(
            choose_partition_count(
                towers.sparkSession, tower_count, least=100, most=50_000
            ),
            "tile_x",
            "tile_y",
        )
        .groupBy("tile_x", "tile_y")
        .applyInArrow(_clip_tile_cells, _CELL_SCHEMA)
    )


def _clip_tile_cells(tile: pa.Table) -> pa.Table:
    sites = np.sort(as_points(tile["x"], tile["y"]))
    owned_towers = tile.filter(
        pc.greater(pc.list_value_length(tile["cell"]), 0)
    ).select(["tower_id", "x", "y", "cell"])
    clipped_batches = [
        _clip_cells(
            ConvexCells.from_arrow(batch["cell"]),
            sites - as_points(batch["x"], batch["y"])[:, None],
        )
        for batch in owned_towers.to_batches(_TOWER_BATCH_SIZE)
        if batch.num_rows
    ]
    sides = pa.chunked_array(
        [cells.to_arrow() for cells in clipped_batches], ARROW_RING
    )
    corners = pa.chunked_array(
        [cells.corners().from_nearest().to_arrow() for cells in clipped_batches],
        ARROW_RING,
    )
    radii = pa.chunked_array(
        [cells.reaches() for cells in clipped_batches], pa.float64()
    )
    return (
        owned_towers.set_column(3, "cell", sides)
        .append_column("corners", corners)
        .append_column("reach", radii)
    )


def _clip_cells(cells: ConvexCells, offsets: np.ndarray) -> ConvexCells:
    """Clip each cell, in coordinates relative to its tower, by the towers in its row of ``offsets``, nearest first."""
    # Each row includes the tower itself at offset 0. Roll that entry to the end of the row to act as a sentinel.
    neighbours = np.roll(
        np.take_along_axis(offsets, np.argsort(dot(offsets, offsets), axis=1), axis=1),
        -1,
        axis=1,
    )

    def get_next_bisector(
        step: int, cell_indices: np.ndarray, active_cells: ConvexCells
    ) -> tuple[np.ndarray, ...]:
        neighbour = neighbours[cell_indices, step]
        return (
            (neighbour != 0) & (np.abs(neighbour) < 2 * active_cells.reaches()),
            neighbour,
            dot(neighbour, neighbour) / 2,
        )

    return cells.clipped_in_turn(get_next_bisector)
