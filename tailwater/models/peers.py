"""Assign monitors to peer groups that are likely to experience similar weather."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tailwater.functions.plane import has_position, grid_index
from tailwater.schemas import MONITOR_KEY
from tailwater.session import materialize, materialize_lookup

PEER_GROUP_KEY = ["provider", "area"]
WHOLE_PROVIDER = "*"
AREA_SIDE_M = 4000
# Weight of the provider-wide group, in monitors, relative to the peers in a grid square.
PROVIDER_WEIGHT = 20


def with_peer_groups(monitors: DataFrame, positions: DataFrame) -> DataFrame:
    """Add an ``areas`` column with each monitor's peer groups and their weights.

    The groups are the monitor's grid square and its provider. A square's weight increases with its
    monitor count. Comparing with group aggregates avoids a self-join, so the models scale linearly.
    """
    square_expr = (
        f"concat({grid_index('x', AREA_SIDE_M)}, ' ', {grid_index('y', AREA_SIDE_M)})"
    )
    squares = positions.where(has_position()).selectExpr(
        *MONITOR_KEY, f"{square_expr} AS square"
    )
    with_square = materialize(monitors.join(squares, MONITOR_KEY, "left"))
    monitor_counts = with_square.groupBy("provider", "square").count()
    local_weight = f"coalesce((count - 1) / (count - 1 + {PROVIDER_WEIGHT}), 0)"
    areas_expr = f"""array(struct(square AS area, {local_weight} AS weight),
        struct('{WHOLE_PROVIDER}' AS area, 1 - {local_weight} AS weight))"""
    return with_square.join(
        materialize_lookup(monitor_counts), ["provider", "square"], "left"
    ).selectExpr(
        *monitors.columns, f"filter({areas_expr}, group -> group.weight > 0) AS areas"
    )


def explode_peer_groups(df: DataFrame) -> DataFrame:
    """Explode ``areas`` into one row per peer group, with ``area`` and ``weight`` columns."""
    return df.selectExpr("* EXCEPT (areas)", "inline(areas)")
