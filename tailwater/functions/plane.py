"""Planar distances and a spatial grid index that turns a distance search into an equi-join."""

from __future__ import annotations

from tailwater.functions.columns import is_finite

# Clamp extreme coordinates to the outermost grid square so neighbour offsets cannot overflow.
MAX_GRID_INDEX = 1 << 60
# Aggregate expression for the bounding box of a group of points.
BBOX_AGG = (
    "named_struct('west', min(x), 'east', max(x), 'south', min(y), 'north', max(y))"
)


def has_position(x: str = "x", y: str = "y") -> str:
    """Check for positive, finite coordinates. Feeds report missing ones as null, zero or negative."""
    return f"({x} > 0 AND {y} > 0 AND {is_finite(x)} AND {is_finite(y)})"


def distance(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"sqrt(pow(({x1}) - ({x2}), 2) + pow(({y1}) - ({y2}), 2))"


def grid_index(coordinate: str, square_size: float) -> str:
    return f"greatest(least(floor({coordinate} / {square_size}D), {MAX_GRID_INDEX}), -{MAX_GRID_INDEX})"


def grid_square_columns(x: str, y: str, square_size: float) -> list[str]:
    """Return the ``square_x`` and ``square_y`` columns for the grid square containing a point."""
    return [
        f"{grid_index(x, square_size)} AS square_x",
        f"{grid_index(y, square_size)} AS square_y",
    ]


def around(x: str, y: str, square_size: float) -> str:
    """Explode a point into the 3x3 grid squares covering all points within ``square_size`` of it."""
    squares = ", ".join(
        f"named_struct('x', {grid_index(x, square_size)} + {dx}, 'y', {grid_index(y, square_size)} + {dy})"
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    )
    return f"inline(array({squares})) AS (square_x, square_y)"


def point_bbox(x: str, y: str) -> str:
    return f"named_struct('west', {x}, 'east', {x}, 'south', {y}, 'north', {y})"


def bbox_distance(a: str, b: str) -> str:
    """Return the minimum distance between two bounding boxes."""
    return distance(
        f"greatest({a}.west - {b}.east, {b}.west - {a}.east, 0)",
        f"greatest({a}.south - {b}.north, {b}.south - {a}.north, 0)",
        "0",
        "0",
    )
