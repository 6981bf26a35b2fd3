"""Snap points to cells of the drainage raster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tailwater.functions.columns import is_finite, aliased_exprs
from tailwater.functions.plane import around, distance, grid_square_columns
from tailwater.schemas import MONITOR_KEY, NODE_KEY
from tailwater.sources.tables import join_provider

FRAME_COLUMNS = ["x0", "y0", "cell_m", "n_rows", "n_cols"]


def with_grid_cell(points: DataFrame, grid_meta: DataFrame) -> DataFrame:
    """Add the cell containing each point in its provider's grid, whether or not it is a land cell.

    ``r``, ``c``, ``node_id`` and ``offset_m`` (the distance to the cell centre) are null for points
    outside the grid extent. A point on a cell edge is assigned to the cell to the east or south.
    """
    row_expr = "(y0 - y) / cell_m"
    col_expr = "(x - x0) / cell_m"
    in_bounds = f"{row_expr} >= 0 AND {row_expr} < n_rows AND {col_expr} >= 0 AND {col_expr} < n_cols"
    centre = ("x0 + (c + 0.5D) * cell_m", "y0 - (r + 0.5D) * cell_m")
    return (
        join_provider(points, grid_meta, "left")
        .selectExpr(
            "*",
            f"IF({in_bounds}, int({row_expr}), NULL) AS r",
            f"IF({in_bounds}, int({col_expr}), NULL) AS c",
        )
        .selectExpr(
            "*",
            "bigint(r) * n_cols + c AS node_id",
            f"{distance('x', 'y', *centre)} AS offset_m",
        )
        .drop(*FRAME_COLUMNS)
    )


def snap_to_network(
    monitors: DataFrame, flow_cells: DataFrame, grid_meta: DataFrame
) -> DataFrame:
    """Return each monitor's cell, or why it is unmatched: 'no_position', 'off_grid' or 'no_cell'."""
    located = with_grid_cell(monitors.select(*MONITOR_KEY, "x", "y"), grid_meta)
    land_cells = flow_cells.selectExpr("provider", "r", "c", "true AS on_land")
    # Off-grid monitors bypass the join to avoid skew on the null join key.
    on_grid = located.where("node_id IS NOT NULL").join(
        land_cells, ["provider", "r", "c"], "left"
    )
    return on_grid.unionByName(
        located.where("node_id IS NULL"), allowMissingColumns=True
    ).select(
        *MONITOR_KEY,
        *aliased_exprs(
            outcome=f"""CASE WHEN on_land THEN 'placed'
                WHEN node_id IS NOT NULL THEN 'no_cell'
                WHEN {is_finite("x")} AND {is_finite("y")} THEN 'off_grid'
                ELSE 'no_position' END""",
            node_id="IF(on_land, node_id, NULL)",
            offset_m="IF(on_land, offset_m, NULL)",
        ),
    )


def snap_to_channels(
    monitors: DataFrame, channels: DataFrame, max_m: float = 150
) -> DataFrame:
    """Return each monitor's nearest channel node within ``max_m``, or nulls if there is none.

    Ties are broken by the lowest ``node_id``. Each monitor is joined only to nodes in its 3x3
    neighbourhood of grid squares. A raster has a fixed number of cells per square, so the work
    per monitor is bounded regardless of monitor density.
    """
    join_key = ["provider", "square_x", "square_y"]
    probes = monitors.where(f"{is_finite('x')} AND {is_finite('y')}").selectExpr(
        *MONITOR_KEY, "x AS from_x", "y AS from_y", around("x", "y", max_m)
    )
    targets = channels.selectExpr(
        *NODE_KEY, "x", "y", "upstream_m2", *grid_square_columns("x", "y", max_m)
    )
    distance_expr = distance("from_x", "from_y", "x", "y")
    nearest = (
        probes.join(targets, join_key)
        .where(f"{distance_expr} <= {max_m}")
        .groupBy(*MONITOR_KEY)
        .agg(
            *aliased_exprs(
                best=f"min(struct({distance_expr} AS distance_m, node_id, upstream_m2))"
            )
        )
    )
    return monitors.join(nearest, MONITOR_KEY, "left").select(
        *MONITOR_KEY, "best.node_id", "best.distance_m", "best.upstream_m2"
    )
