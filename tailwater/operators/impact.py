"""Downstream impact of discharges.

A source impacts its own cell and every cell downstream. Throughout this module,
``placed_sources`` is the output of ``RiverNetwork.place``, and ``by`` lists grouping columns, such
as the scenario. Each group is traced separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.operators.network.river import (
    RiverNetwork,
    first_cell_measure,
    max_measure,
    split_legs,
    min_measure,
    explode_legs,
    aggregate_stretches,
    total,
)
from tailwater.operators.sequences import CUMULATIVE_FRAME, window_clause
from tailwater.schemas import MONITOR_KEY, NODE_KEY, STEM_KEY
from tailwater.session import get_parallelism

PER_KM2 = "n_upstream * 1e6 / upstream_m2"


def trace_downstream(placed_sources: DataFrame, network: RiverNetwork) -> DataFrame:
    """Return one row per source and impacted cell, with the hops and metres between them."""
    # Each source fans out to hundreds of rows, so even a small input is worth repartitioning.
    repartitioned = placed_sources.repartition(
        get_parallelism(placed_sources.sparkSession), *MONITOR_KEY
    )
    return network.cells(explode_legs(repartitioned)).selectExpr(
        *MONITOR_KEY,
        "node_id",
        "source_hops - hops AS hop",
        "source_m - distance_m AS distance_m",
        "is_current",
    )


def upstream_count(
    placed_sources: DataFrame, network: RiverNetwork, by: Sequence[str] = ()
) -> DataFrame:
    """Return the impacted nodes with ``n_upstream``, the number of sources impacting each."""
    return network.cells(
        aggregate_stretches(explode_legs(placed_sources), by, n_upstream=total("1"))
    )


def upstream_labels(
    placed_sources: DataFrame, network: RiverNetwork, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``upstream_count``, but also return the sorted source ``labels``, including duplicates.

    Label arrays skew the work towards large rivers, so stems are split into pieces and distributed
    across tasks. Each piece has one array, which is filtered per cell only after the last shuffle.
    """
    pieces = (
        split_legs(explode_legs(placed_sources))
        .repartition(get_parallelism(placed_sources.sparkSession), "piece", *STEM_KEY)
        .groupBy("piece", *STEM_KEY, *by)
        .agg(
            *aliased_exprs(
                top="max(top)", sources="sort_array(collect_list(struct(label, top)))"
            )
        )
    )
    return (
        network.cells_of_pieces(pieces)
        .selectExpr(
            "* EXCEPT (sources)",
            "filter(sources, s -> s.top >= hops).label AS upstream",
        )
        .selectExpr(
            "* EXCEPT (upstream)",
            "bigint(size(upstream)) AS n_upstream",
            "array_compact(upstream) AS labels",
        )
    )


def upstream_density(cell_counts: DataFrame) -> DataFrame:
    """Add ``per_km2``: sources per square kilometre of the cell's upstream area."""
    return cell_counts.selectExpr("*", f"{PER_KM2} AS per_km2")


def downstream_info(
    placed_sources: DataFrame, network: RiverNetwork, by: Sequence[str] = ()
) -> DataFrame:
    """Return the impact points: each impacted cell with its source count, density and labels."""
    return upstream_density(upstream_labels(placed_sources, network, by)).select(
        "provider",
        *by,
        "node_id",
        "x",
        "y",
        "n_upstream",
        "upstream_m2",
        "per_km2",
        "labels",
    )


def impacted_extent(placed_sources: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_placed``, ``n_cells``, ``length_m`` and ``max_upstream`` per provider and group.

    A stem is impacted from its highest entry point down, so no cell-level data is needed.
    """
    stems = (
        explode_legs(placed_sources)
        .groupBy(*by, *STEM_KEY)
        .agg(
            *aliased_exprs(
                n_placed="count_if(via IS NULL)",
                n_cells="max(top - bottom) + 1",
                length_m="max(top_m - below_m)",
                n_upstream="count(*)",
            )
        )
    )
    return stems.groupBy("provider", *by).agg(
        *aliased_exprs(
            n_placed="sum(n_placed)",
            n_cells="sum(n_cells)",
            length_m="sum(length_m)",
            max_upstream="max(n_upstream)",
        )
    )


def nearest_source(
    placed_sources: DataFrame, network: RiverNetwork, by: Sequence[str] = ()
) -> DataFrame:
    """Return each impacted cell's nearest source and its min and max river distance to a source."""
    stretches = aggregate_stretches(
        explode_legs(placed_sources),
        by,
        near=min_measure("struct(source_m, monitor_id)"),
        far=max_measure("source_m"),
    )
    return network.cells(stretches).selectExpr(
        "provider",
        *by,
        "node_id",
        "near.monitor_id",
        "near.source_m - distance_m AS nearest_m",
        "far - distance_m AS farthest_m",
    )


def impact_changes(placed_sources: DataFrame, network: RiverNetwork) -> DataFrame:
    """Return the cells whose set of sources differs between two polls, identified by ``is_newer``.

    A monitor may have moved between polls. On a stem shared by its old and new paths, it remains a
    source for the cells at and downstream of the lower of its two entry points.
    """
    entry_expr = "struct(top, top_m)"
    entries = (
        explode_legs(placed_sources)
        .groupBy(*MONITOR_KEY, "stem", "bottom", "below_m")
        .agg(
            *aliased_exprs(
                older=f"max({entry_expr}) FILTER (WHERE NOT is_newer)",
                newer=f"max({entry_expr}) FILTER (WHERE is_newer)",
                stayed=f"IF(count(*) = 2, min({entry_expr}), NULL)",
            )
        )
        .unpivot(
            [*STEM_KEY, "bottom", "below_m"],
            ["older", "newer", "stayed"],
            "role",
            "entry",
        )
        .where("entry IS NOT NULL")
        .selectExpr("*", "entry.*")
    )
    count_measures = {
        role: total(f"int(role = '{role}')") for role in ("older", "newer", "stayed")
    }
    changed_stretches = aggregate_stretches(entries, **count_measures).where(
        "stayed < greatest(older, newer)"
    )
    return network.cells(changed_stretches).select(
        *NODE_KEY,
        *aliased_exprs(
            n_before="older",
            n_after="newer",
            n_joined="newer - stayed",
            n_left="older - stayed",
            change_kind="CASE 0 WHEN older THEN 'new' WHEN newer THEN 'cleared' ELSE 'changed' END",
        ),
    )


def hotspots(
    placed_sources: DataFrame,
    network: RiverNetwork,
    by: Sequence[str] = (),
    top_n: int = 20,
    min_sources: int = 3,
) -> DataFrame:
    """Return each provider's ``top_n`` cells by density, among those where the source count rises."""
    stretches = aggregate_stretches(
        explode_legs(placed_sources),
        by,
        n_upstream=total("1"),
        n_entering=first_cell_measure("count(*)"),
        by_one_inflow=first_cell_measure(
            "count(via) = count(*) AND min(via) = max(via)"
        ),
    )
    candidates = stretches.where(
        f"n_upstream >= {min_sources} AND NOT (by_one_inflow AND n_entering = n_upstream)"
    ).selectExpr(*by, *STEM_KEY, "top AS hops", "n_upstream")
    rank_expr = (
        f"row_number() {window_clause(['provider', *by], ['per_km2 DESC', 'node_id'])}"
    )
    return (
        upstream_density(candidates.join(network.nodes, [*STEM_KEY, "hops"]))
        .selectExpr(
            "provider",
            *by,
            f"{rank_expr} AS hotspot_rank",
            *("node_id", "x", "y", "n_upstream", "upstream_m2", "per_km2"),
        )
        .where(f"hotspot_rank <= {top_n}")
    )


def length_per_source(placed_sources: DataFrame) -> DataFrame:
    """Return each source's path length, exclusively impacted length and apportioned length.

    The apportioned length splits each stretch equally among the sources that impact it.
    """
    source_legs = explode_legs(placed_sources)
    length_expr = "(top_m - below_m)"
    cumulative_window = window_clause(STEM_KEY, ["top"], CUMULATIVE_FRAME)
    shares = aggregate_stretches(source_legs, n=total("1")).selectExpr(
        *STEM_KEY,
        "top",
        f"sum(IF(n = 1, {length_expr}, 0)) {cumulative_window} AS sole_m",
        f"sum({length_expr} / n) {cumulative_window} AS shared_m",
    )
    return (
        source_legs.join(shares, [*STEM_KEY, "top"])
        .groupBy(*MONITOR_KEY)
        .agg(
            *aliased_exprs(
                path_m="max(source_m)", sole_m="sum(sole_m)", shared_m="sum(shared_m)"
            )
        )
    )


def basin_summary(monitors: DataFrame, network: RiverNetwork) -> DataFrame:
    """Aggregate monitor counts and impacted river length per basin.

    ``monitors`` must be placed and have ``is_offline``, ``is_current`` and ``is_recent`` flags.
    """
    stem_aggs = {
        "n_monitors": "count_if(via IS NULL)",
        "n_offline": "count_if(via IS NULL AND is_offline)",
        "n_current": "count_if(via IS NULL AND is_current)",
        "n_recent": "count_if(via IS NULL AND is_recent)",
        "current_m": "max(IF(is_current, top_m - below_m, 0))",
        "recent_m": "max(IF(is_recent, top_m - below_m, 0))",
    }
    basins = (
        explode_legs(monitors.selectExpr("*", "outlet_id AS basin"))
        .groupBy(*STEM_KEY, "basin")
        .agg(*aliased_exprs(**stem_aggs))
        .groupBy("provider", *aliased_exprs(node_id="basin"))
        .agg(*aliased_exprs(**{name: f"sum({name})" for name in stem_aggs}))
    )
    return basins.join(network.nodes.where("hops = 0"), NODE_KEY).selectExpr(
        "provider", "outlet_id", "upstream_m2 AS area_m2", *stem_aggs
    )
