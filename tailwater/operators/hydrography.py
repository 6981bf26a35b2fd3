"""Hydrography operators: channel segments, stream orders, main stems and catchments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.operators.network.river import RiverNetwork, explode_legs
from tailwater.operators.sequences import CUMULATIVE_FRAME, window_clause
from tailwater.schemas import NODE_KEY, STEM_KEY
from tailwater.session import materialize, materialize_and_count, materialize_lookup

IS_SIDE_MOUTH = "node_id = stem AND hops > 0"


def build_channel_segments(channels: DataFrame) -> DataFrame:
    """Group channel nodes (those meeting the drainage threshold) into segments between confluences.

    A stem follows the largest inflow, so a segment always lies within one stem. It starts at the
    stem's most upstream channel cell, or where a tributary channel joins.
    """
    confluences = (
        channels.where(IS_SIDE_MOUTH)
        .selectExpr("provider", "next_id AS node_id", "true AS is_confluence")
        .distinct()
    )
    segments = (
        channels.join(confluences, NODE_KEY, "left")
        .selectExpr(
            "*",
            f"count(is_confluence) {window_clause(STEM_KEY, ['hops DESC'], CUMULATIVE_FRAME)} AS segment",
        )
        .groupBy(*STEM_KEY, "segment")
        .agg(
            *aliased_exprs(
                segment_id="max_by(node_id, hops)",
                last_node_id="min_by(node_id, hops)",
                n_cells="count(*)",
                length_m="sum(step_m)",
                next_segment_id="min_by(next_id, hops)",
                upstream_m2="max(upstream_m2)",
            )
        )
    )
    return segments.drop("stem", "segment")


def with_strahler_order(nodes: DataFrame) -> DataFrame:
    """Add ``strahler_order`` to the nodes of a complete network.

    Order never decreases downstream, so each stem only needs the most upstream cell of each order.
    Cells at or downstream of one with two inflows of order >= k have order >= k + 1. This takes
    one iteration per order, each over a fraction of the previous iteration's stems.
    """
    confluences = nodes.where("n_inflows > 1")
    tops_by_order = []
    while True:
        stem_tops, n_stems = materialize_and_count(_highest_reached(confluences))
        tops_by_order.append(stem_tops.select(*STEM_KEY, "hops"))
        if n_stems < 2:
            break
        confluences = _find_confluences(stem_tops)
    thresholds = (
        reduce(DataFrame.union, tops_by_order)
        .groupBy(*STEM_KEY)
        .agg(*aliased_exprs(tops="collect_list(hops)"))
    )
    return nodes.join(materialize_lookup(thresholds), STEM_KEY, "left").selectExpr(
        *nodes.columns,
        "1 + coalesce(array_size(filter(tops, top -> top >= hops)), 0) AS strahler_order",
    )


def _highest_reached(cells: DataFrame) -> DataFrame:
    """Return the highest cell reached and the route of each stem at or downstream of ``cells``."""
    entries = cells.selectExpr(
        "provider", "hops", "route", "posexplode(route.stem) AS (n, stem)"
    )
    return entries.groupBy(
        *STEM_KEY, *aliased_exprs(route="slice(route, n + 1, size(route))")
    ).agg(*aliased_exprs(hops="max(coalesce(get(route, n - 1).mouth_hops - 1, hops))"))


def _find_confluences(stem_tops: DataFrame) -> DataFrame:
    """Return the most upstream cell of each stem where two of the given streams meet."""
    streams = stem_tops.selectExpr(*STEM_KEY, "route", "hops", "false AS joins").union(
        stem_tops.where("size(route) > 1").selectExpr(
            "provider",
            "route[1].stem",
            "slice(route, 2, size(route))",
            "route[0].mouth_hops - 1",
            "true",
        )
    )
    # At most seven tributaries join per cell, so the list is bounded by the stem's length.
    stems = streams.groupBy(*STEM_KEY, "route").agg(
        *aliased_exprs(
            top="max(hops)",
            entries="sort_array(collect_list(IF(joins, hops, NULL)), false)",
        )
    )
    # If the highest tributary joins at `top`, the stem has no stream of its own there, so the
    # confluence is at the second tributary.
    confluences = stems.selectExpr(
        "*", "get(entries, int(get(entries, 0) = top)) AS hops"
    )
    return confluences.where("hops IS NOT NULL")


def impact_by_order(sources: DataFrame, network: RiverNetwork) -> DataFrame:
    """Aggregate total cells, impacted cells and source counts by provider and stream order."""
    nodes = materialize(
        network.count_points(sources).selectExpr(
            *STEM_KEY,
            *("hops", "step_m", "n_inflows", "n_points"),
            "IF(n_inflows > 1 OR n_points > 0, route, NULL) AS route",
        )
    )
    impacted_stems = _highest_reached(nodes.where("n_points > 0")).selectExpr(
        *STEM_KEY, "hops AS top"
    )
    return (
        with_strahler_order(nodes)
        .join(materialize_lookup(impacted_stems), STEM_KEY, "left")
        .groupBy("provider", "strahler_order")
        .agg(
            *aliased_exprs(
                n_cells="count(*)",
                length_m="sum(step_m)",
                n_impacted="count_if(hops <= top)",
                impacted_m="sum(IF(hops <= top, step_m, 0))",
                n_sources="sum(n_points)",
            )
        )
    )


def main_stem_profile(sources: DataFrame, network: RiverNetwork) -> DataFrame:
    """Return each basin's main stem cells, numbered from the outlet, with upstream source counts."""
    nodes = materialize(
        network.count_points(sources).where("stem = outlet_id OR n_points > 0")
    )
    entry_counts = (
        explode_legs(nodes.where("n_points > 0"))
        .where("bottom = 0")
        .groupBy(*STEM_KEY, *aliased_exprs(hops="top"))
        .agg(*aliased_exprs(n_entering="sum(n_points)"))
    )
    return (
        nodes.where("stem = outlet_id")
        .join(entry_counts, [*STEM_KEY, "hops"], "left")
        .selectExpr(
            *(
                "provider",
                "outlet_id",
                "hops AS pos",
                "node_id",
                "distance_m",
                "upstream_m2",
            ),
            f"coalesce(sum(n_entering) {window_clause(STEM_KEY, ['hops DESC'], CUMULATIVE_FRAME)}, 0) AS n_upstream",
        )
    )


def catchments(placed_monitors: DataFrame, network: RiverNetwork) -> DataFrame:
    """Return each monitored cell with its incremental catchment area and next downstream site."""
    sites = materialize(
        placed_monitors.groupBy(*NODE_KEY)
        .agg(*aliased_exprs(n_monitors="count(*)"))
        .join(network.nodes, NODE_KEY)
        .selectExpr(
            *STEM_KEY,
            "node_id AS site",
            "n_monitors",
            "upstream_m2",
            "hops",
            "distance_m",
            "route",
        )
    )
    links = materialize(_next_downstream_sites(sites))
    upstream_site_areas = links.groupBy(
        "provider", *aliased_exprs(site="next.site")
    ).agg(*aliased_exprs(claimed_m2="sum(upstream_m2)"))
    return (
        sites.join(links.drop("upstream_m2"), ["provider", "site"], "left")
        .join(upstream_site_areas, ["provider", "site"], "left")
        .selectExpr(
            "provider",
            "site AS node_id",
            "n_monitors",
            "upstream_m2 - coalesce(claimed_m2, 0) AS own_m2",
            "upstream_m2",
            "next.site AS next_node_id",
            "distance_m - next.source_m AS next_distance_m",
        )
    )


def _next_downstream_sites(sites: DataFrame) -> DataFrame:
    """Return each site's nearest downstream site as ``next``, omitting sites that have none."""
    site_legs = explode_legs(sites)
    entries = site_legs.groupBy(*STEM_KEY, "top").agg(
        *aliased_exprs(
            here="max(struct(source_hops, source_m, site)) FILTER (WHERE via IS NULL)"
        )
    )
    downstream_sites = entries.selectExpr(
        "*", f"lag(here) IGNORE NULLS {window_clause(STEM_KEY, ['top'])} AS further"
    )
    return (
        site_legs.join(downstream_sites, [*STEM_KEY, "top"])
        .groupBy("provider", "site", "upstream_m2")
        .agg(
            *aliased_exprs(
                next="max(IF(via IS NULL, further, coalesce(here, further)))"
            )
        )
        .where("next IS NOT NULL")
    )
