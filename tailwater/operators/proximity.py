"""Clustering and k-nearest-neighbour search over discharge sources by Euclidean distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.plane import (
    BBOX_AGG,
    around,
    bbox_distance,
    distance,
    has_position,
    point_bbox,
    grid_index,
    grid_square_columns,
)
from tailwater.operators.components import connected_components
from tailwater.operators.sequences import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    window_clause,
)
from tailwater.schemas import FEATURE_KEY, MONITOR_KEY
from tailwater.session import materialize, materialize_and_count

SQUARE = ["square_x", "square_y"]
# Connected components are computed in blocks of 2**BLOCK_BITS grid squares per side.
BLOCK_BITS = 8
# The link search salts dense squares so that each join key has about this many sources.
SOURCES_PER_PART = 1024
# The nearest-neighbour search refines the grid until no square has more sources than this.
CROWDED = 64
REFINEMENT = 8
FINEST_SQUARE_M = 1e-6


def cluster_sources(sources: DataFrame, link_m: float = 150) -> DataFrame:
    """Cluster each provider's sources by single linkage, linking those at most ``link_m`` apart.

    Grid squares are small enough that all sources in a square are linked. The graph therefore has
    one vertex per square, each with at most 24 edges, regardless of source density.
    """
    square_key = ["provider", *SQUARE]
    points = materialize(
        sources.where(has_position()).selectExpr(
            *MONITOR_KEY, "x", "y", *grid_square_columns("x", "y", link_m * 2 / 3)
        )
    )
    extreme_points = ", ".join(
        f"{extremum}_by(struct(x, y), {axis})"
        for extremum in ("min", "max")
        for axis in "xy"
    )
    squares = materialize(
        points.groupBy(*square_key).agg(
            *aliased_exprs(
                vertex="min(monitor_id)",
                box=BBOX_AGG,
                outermost=f"array({extreme_points})",
            ),
            *aliased_exprs(n_parts=f"ceil(count(*) / {SOURCES_PER_PART})"),
        )
    )
    roots = connected_components(_find_linked_squares(squares, points, link_m))
    labels = squares.join(roots, ["provider", "vertex"], "left").selectExpr(
        *square_key, "coalesce(root, vertex) AS cluster_id"
    )
    members = materialize(points.join(labels, square_key))
    centroids = members.groupBy("provider", "cluster_id").agg(
        *aliased_exprs(n_members="count(*)", centre_x="avg(x)", centre_y="avg(y)")
    )
    return members.join(centroids, ["provider", "cluster_id"]).select(
        *MONITOR_KEY, "cluster_id", "n_members", "centre_x", "centre_y"
    )


def _find_linked_squares(
    squares: DataFrame, points: DataFrame, link_m: float
) -> DataFrame:
    """Return the pairs of grid squares that have sources within ``link_m`` of each other.

    Bounding boxes prune most pairs, and comparing extreme points confirms most of the others.
    The rest use a semi join, which stops at the first match for each source.
    """
    square_key = ["provider", *SQUARE]
    offsets = [(dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)]
    neighbour_exprs = ", ".join(
        f"square_x + {dx}, square_y + {dy}" for dx, dy in offsets
    )
    pairs = materialize(
        squares.selectExpr(
            "provider",
            "struct(square_x, square_y, vertex, box, outermost) AS origin",
            f"stack({len(offsets)}, {neighbour_exprs}) AS (square_x, square_y)",
        )
        .join(squares, square_key)
        .where(f"{bbox_distance('origin.box', 'box')} <= {link_m}")
        .selectExpr(
            "*",
            f"""exists(origin.outermost, p -> exists(outermost, q ->
                {distance("p.x", "p.y", "q.x", "q.y")} <= {link_m})) AS is_sure""",
        )
    )
    positions = points.select(*square_key, "x", "y").distinct()
    origins = positions.selectExpr(
        "provider", *(f"{name} AS from_{name}" for name in (*SQUARE, "x", "y"))
    )
    probes = (
        pairs.where("NOT is_sure")
        .selectExpr(
            "*", "origin.square_x AS from_square_x", "origin.square_y AS from_square_y"
        )
        .join(origins, ["provider", "from_square_x", "from_square_y"])
        .where(f"{bbox_distance(point_bbox('from_x', 'from_y'), 'box')} <= {link_m}")
        .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
        .alias("near")
    )
    salted_targets = positions.join(squares, square_key).selectExpr(
        "*", "pmod(xxhash64(x, y), n_parts) AS part"
    )
    keys_match = " AND ".join(
        f"near.{name} = far.{name}" for name in (*square_key, "part")
    )
    join_condition = F.expr(
        f"{keys_match} AND {distance('from_x', 'from_y', 'x', 'y')} <= {link_m}"
    )
    matches = probes.join(salted_targets.alias("far"), join_condition, "left_semi")
    edge_columns = (
        "provider",
        f"array(shiftright(square_x, {BLOCK_BITS}), shiftright(square_y, {BLOCK_BITS})) AS block",
        "origin.vertex AS a",
        "vertex AS b",
    )
    return (
        pairs.where("is_sure")
        .selectExpr(*edge_columns)
        .union(matches.selectExpr(*edge_columns).distinct())
    )


def nearest_sources(
    sites: DataFrame, sources: DataFrame, k: int = 3, max_m: float = 1000
) -> DataFrame:
    """Return each site's ``k`` nearest sources within ``max_m``, across all providers.

    Among sources with identical coordinates, only the first ``k`` by monitor key are candidates.
    While any square is too dense, the search refines the grid and keeps, for each site, only the
    squares that could still contain one of its nearest sources.
    """
    points = materialize(
        sources.where(has_position())
        .selectExpr(
            *MONITOR_KEY,
            "x",
            "y",
            f"row_number() {window_clause(['x', 'y'], MONITOR_KEY)} AS turn",
        )
        .where(f"turn <= {k}")
    )
    side = max_m
    probes = sites.selectExpr(
        *FEATURE_KEY, "x AS site_x", "y AS site_y", around("x", "y", side)
    )
    while True:
        targets = points.selectExpr("*", *grid_square_columns("x", "y", side))
        boxes, n_dense_squares = materialize_and_count(
            targets.groupBy(*SQUARE).agg(*aliased_exprs(n="count(*)", box=BBOX_AGG)),
            f"n > {CROWDED}",
        )
        if not n_dense_squares or side < FINEST_SQUARE_M:
            break
        side /= REFINEMENT
        probes = materialize(
            _refine_search_boxes(probes.join(boxes, SQUARE), k, max_m, side)
        )
    return (
        probes.join(targets, SQUARE)
        .selectExpr(
            *FEATURE_KEY,
            *MONITOR_KEY,
            f"{distance('site_x', 'site_y', 'x', 'y')} AS distance_m",
        )
        .where(f"distance_m <= {max_m}")
        .selectExpr(
            "*",
            f"row_number() {window_clause(FEATURE_KEY, ['distance_m', *MONITOR_KEY])} AS near_rank",
        )
        .where(f"near_rank <= {k}")
        .select(*FEATURE_KEY, "near_rank", *MONITOR_KEY, "distance_m")
    )


def _refine_search_boxes(
    candidate_boxes: DataFrame, k: int, max_m: float, side: float
) -> DataFrame:
    """Prune each site's candidate boxes and cover the rest with finer squares of size ``side``."""
    farthest_distance = distance(
        "greatest(site_x - box.west, box.east - site_x)",
        "greatest(site_y - box.south, box.north - site_y)",
        "0",
        "0",
    )
    site_window = window_clause(FEATURE_KEY, ["farthest"], UNBOUNDED_FRAME)
    kth_distance_bound = f"min(IF(n_within >= {k}, farthest, NULL)) {site_window}"
    x_indices = (
        f"sequence({grid_index('box.west', side)}, {grid_index('box.east', side)})"
    )
    y_indices = (
        f"sequence({grid_index('box.south', side)}, {grid_index('box.north', side)})"
    )
    return (
        candidate_boxes.selectExpr(
            "* EXCEPT (square_x, square_y)", f"{farthest_distance} AS farthest"
        )
        .selectExpr(
            "*",
            f"sum(n) {window_clause(FEATURE_KEY, ['farthest'], CUMULATIVE_FRAME)} AS n_within",
        )
        .selectExpr("*", f"least({kth_distance_bound}, {max_m}) AS radius")
        .where(f"{bbox_distance(point_bbox('site_x', 'site_y'), 'box')} <= radius")
        .selectExpr("*", f"explode({x_indices}) AS square_x")
        .selectExpr(
            *FEATURE_KEY,
            "site_x",
            "site_y",
            "square_x",
            f"explode({y_indices}) AS square_y",
        )
    )
