"""Spatial overlays of discharge impact on user-supplied points and polygons, and on map tiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.operators.impact import upstream_count
from tailwater.operators.network.river import (
    RiverNetwork,
    min_measure,
    explode_legs,
    aggregate_stretches,
    total,
)
from tailwater.schemas import FEATURE_KEY, NODE_KEY, STEM_KEY
from tailwater.session import materialize
from tailwater.sources.tables import join_provider

TILE_SIZES_M = (250, 1000, 10_000, 100_000)
# Polygons are joined to cells in buckets one raster row high and this many columns wide.
COLUMNS_PER_KEY = 256
# Floating-point tolerance for summed step lengths. Distinct path lengths always differ by more.
TOLERANCE_M = 1e-6


def impact_at_sites(
    sites: DataFrame, placed_sources: DataFrame, network: RiverNetwork
) -> DataFrame:
    """Count the current and recent sources upstream of each site. Off-network sites get nulls."""
    stretches = aggregate_stretches(
        explode_legs(placed_sources),
        n_current=total("int(is_current)"),
        n_recent=total("1"),
        near_m=min_measure("source_m"),
    )
    impacted = network.cells(stretches).select(
        *NODE_KEY, "n_current", "n_recent", "near_m"
    )
    placed_sites = (
        network.place(sites)
        .join(impacted, NODE_KEY, "left")
        .fillna(0, ["n_current", "n_recent"])
    )
    return sites.join(placed_sites.drop("provider"), FEATURE_KEY, "left").selectExpr(
        *FEATURE_KEY,
        *NODE_KEY,
        "n_current",
        "n_recent",
        "near_m - distance_m AS nearest_m",
    )


def cell_pairs_within_distance(
    sources: DataFrame, targets: DataFrame, max_m: float
) -> DataFrame:
    """Return (``source_id``, ``node_id``) pairs where the target is at most ``max_m`` downstream.

    Both sides are deduplicated by cell and joined on distance buckets of length ``max_m``. Each
    source is compared with a bounded number of cells, regardless of how many points they contain.
    """
    source_cells = sources.select(*NODE_KEY, "hops", "distance_m", "route").distinct()
    lower_bound_m = f"source_m - {max_m + TOLERANCE_M}D"
    probes = (
        explode_legs(source_cells.selectExpr("*", "node_id AS source_id"))
        .where(f"top_m >= {lower_bound_m}")
        .selectExpr(
            "*",
            f"explode(sequence(floor(({lower_bound_m}) / {max_m}), floor(top_m / {max_m}))) AS key",
        )
    )
    target_cells = targets.selectExpr(
        *STEM_KEY,
        "node_id",
        "hops",
        "distance_m",
        f"floor(distance_m / {max_m}) AS key",
    ).distinct()
    return (
        probes.join(target_cells, [*STEM_KEY, "key"])
        .where(f"hops <= top AND distance_m >= {lower_bound_m}")
        .select("provider", "source_id", "node_id")
    )


def impact_by_tile(
    placed_sources: DataFrame,
    network: RiverNetwork,
    by: Sequence[str] = (),
    sizes_m: Sequence[int] = TILE_SIZES_M,
) -> DataFrame:
    """Aggregate impact by map tile at each size in ``sizes_m``, across all providers."""
    cells = (
        upstream_count(placed_sources, network, by)
        .selectExpr("*", f"explode(array({', '.join(map(str, sizes_m))})) AS tile_m")
        .selectExpr("*", "floor(x / tile_m) AS tile_x", "floor(y / tile_m) AS tile_y")
    )
    return summarise_regions(cells, [*by, "tile_m", "tile_x", "tile_y"])


def impact_by_area(
    areas: DataFrame, placed_sources: DataFrame, network: RiverNetwork
) -> DataFrame:
    """Return the impacted cell count, river length and distinct source count per polygon feature."""
    impacted = materialize(
        upstream_count(placed_sources, network).select(
            *NODE_KEY, "x", "y", "stem", "hops", "route", "step_m", "n_upstream"
        )
    )
    covered = find_covered_cells(areas, impacted, network.grid_meta).join(
        impacted, NODE_KEY
    )
    summaries = summarise_regions(covered, FEATURE_KEY).drop("max_upstream")
    return areas.select(*FEATURE_KEY).join(summaries, FEATURE_KEY, "left").fillna(0)


def summarise_regions(cells: DataFrame, region_key: list[str]) -> DataFrame:
    """Aggregate impacted cells per region, counting distinct sources without enumerating them.

    Each source that impacts a region passes through exactly one terminal cell: a cell in the
    region with no other downstream of it. Summing ``n_upstream`` over the terminal cells therefore
    counts each source once.
    """
    stems = materialize(
        cells.groupBy(*region_key, *STEM_KEY, "route").agg(
            *aliased_exprs(
                hops="min(hops)",
                n_cells="count(*)",
                length_m="sum(step_m)",
                n_upstream="max(n_upstream)",
            )
        )
    )
    paths = stems.selectExpr(
        *region_key, *STEM_KEY, "stem AS origin", "hops", "0D AS distance_m", "route"
    )
    non_terminal_stems = (
        explode_legs(paths)
        .where("via IS NOT NULL")
        .join(stems, [*region_key, *STEM_KEY])
        .where("hops <= top")
        .selectExpr(*region_key, "provider", "origin AS stem", "true AS counted_below")
        .distinct()
    )
    return (
        stems.join(non_terminal_stems, [*region_key, *STEM_KEY], "left")
        .groupBy(*region_key)
        .agg(
            *aliased_exprs(
                n_cells="sum(n_cells)",
                length_m="sum(length_m)",
                max_upstream="max(n_upstream)",
                n_sources="sum(IF(counted_below, 0, n_upstream))",
            )
        )
    )


def find_covered_cells(
    areas: DataFrame, cells: DataFrame, grid_meta: DataFrame
) -> DataFrame:
    """Match each polygon feature to the cells whose centres it covers, including on its boundary.

    This is a scanline join: each cell is tested only against the few edges that intersect its row.
    """
    centres = join_provider(cells, grid_meta).selectExpr(
        *NODE_KEY,
        "x",
        "y",
        "node_id div n_cols AS r",
        f"node_id % n_cols div {COLUMNS_PER_KEY} AS column_key",
    )
    cross_product = "((e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1))"
    on_edge = (
        f"{cross_product} = 0 AND x >= least(e.x1, e.x2) AND x <= greatest(e.x1, e.x2)"
    )
    crosses_east_ray = (
        f"(e.y1 > y) != (e.y2 > y) AND ({cross_product} > 0) = (e.y2 > e.y1)"
    )
    return (
        _ring_edges_by_row(areas, grid_meta)
        .join(centres, ["provider", "r", "column_key"])
        .where("x BETWEEN west AND east")
        .selectExpr(
            "*",
            f"exists(edges, e -> {on_edge}) AS on_ring",
            f"size(filter(edges, e -> {crosses_east_ray})) % 2 = 1 AS in_ring",
        )
        .where("IF(ring_no = 0, in_ring OR on_ring, in_ring AND NOT on_ring)")
        .groupBy(*FEATURE_KEY, "polygon_no", *NODE_KEY)
        .agg(*aliased_exprs(in_hole="max(ring_no) > 0"))
        .where("NOT in_hole")
        .select(*FEATURE_KEY, *NODE_KEY)
        .distinct()
    )


def _ring_edges_by_row(areas: DataFrame, grid_meta: DataFrame) -> DataFrame:
    """Collect each ring's edges by the raster rows they intersect, replicated per column bucket."""
    is_closed = (
        "size(ring) > 3 AND slice(ring[0], 1, 2) = slice(element_at(ring, -1), 1, 2)"
    )
    edges_expr = """transform(slice(ring, 2, size(ring)), (b, i) ->
        named_struct('x1', ring[i][0], 'y1', ring[i][1], 'x2', b[0], 'y2', b[1]))"""
    row_template = "greatest(least(floor((y0 - {}) / cell_m), n_rows - 1), 0)"
    bucket_template = f"greatest(least(floor(({{}} - x0) / cell_m), n_cols - 1), 0) div {COLUMNS_PER_KEY}"
    north = "greatest(e.y1, e.y2)"
    south = "least(e.y1, e.y2)"
    return (
        areas.where(f"forall(flatten(parts), ring -> {is_closed})")
        .selectExpr(
            *FEATURE_KEY, "provider", "posexplode(parts) AS (polygon_no, polygon)"
        )
        .selectExpr("* EXCEPT (polygon)", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr("* EXCEPT (ring)", f"explode({edges_expr}) AS e")
        .transform(join_provider, grid_meta)
        .selectExpr(
            "*",
            f"explode(sequence({row_template.format(north)}, {row_template.format(south)})) AS r",
        )
        .where(f"y0 - (r + 0.5D) * cell_m BETWEEN {south} AND {north}")
        .groupBy(
            *FEATURE_KEY,
            "provider",
            "polygon_no",
            "ring_no",
            "r",
            "x0",
            "cell_m",
            "n_cols",
        )
        .agg(
            *aliased_exprs(
                edges="collect_list(e)",
                west="min(least(e.x1, e.x2))",
                east="max(greatest(e.x1, e.x2))",
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence({bucket_template.format('west')}, {bucket_template.format('east')})) AS column_key",
        )
    )
