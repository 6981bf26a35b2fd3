"""Queries for the downstream river impact of current and recent discharges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailwater.functions.columns import aliased_exprs, sql_string_list
from tailwater.operators import impact, overlay, reaches, status
from tailwater.queries.inputs import AS_OF, Inputs
from tailwater.schemas import SCENARIOS, SNAPSHOT_KEY
from tailwater.session import materialize
from tailwater.sources.geojson import select_areas, select_sites

BY_SCENARIO = ["scenario"]


def downstream_info(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Return the count, density and labels of upstream discharges for each impacted cell."""
    inputs = Inputs(spark, tables, as_of, network)
    points = impact.downstream_info(*inputs.scenarios_on_rivers(), BY_SCENARIO)
    return points.selectExpr("* EXCEPT (labels)", "array_join(labels, '|') AS labels")


def trace_downstream(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Trace each current or recent discharge cell by cell to its outlet."""
    inputs = Inputs(spark, tables, as_of, network)
    return impact.trace_downstream(*inputs.on_rivers(inputs.recent_sources()))


def impacted_length_timeline(
    spark: SparkSession, tables: str, network: str | None = None
) -> DataFrame:
    """Compute the impacted river length in kilometres per poll, provider and scenario."""
    inputs = Inputs(spark, tables, network=network)
    key_cols = [*SNAPSHOT_KEY, "scenario"]
    sources = status.get_recent_discharges(status.deduplicate_status(inputs.status()))
    sources = materialize(sources.select(*SNAPSHOT_KEY, "is_current", "x", "y"))
    snapped_sources = status.with_scenarios(inputs.on_rivers(sources)[0])
    polls = inputs.status().select(*SNAPSHOT_KEY).distinct()
    return (
        polls.selectExpr(
            "*", f"explode(array({sql_string_list(SCENARIOS)})) AS scenario"
        )
        .join(
            status.with_scenarios(sources)
            .groupBy(*key_cols)
            .agg(*aliased_exprs(n_sources="count(*)")),
            key_cols,
            "left",
        )
        .join(
            impact.impacted_extent(snapped_sources, ["snapshot_ts", "scenario"]),
            key_cols,
            "left",
        )
        .selectExpr(
            *key_cols,
            "n_sources",
            "n_placed",
            "n_cells",
            "length_m / 1000 AS length_km",
        )
        .fillna(0)
    )


def impact_changes(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Return cells whose active discharges changed since the previous poll, for subscribers."""
    inputs = Inputs(spark, tables, as_of, network)
    status_df = inputs.status()
    latest_filter = status.build_poll_filter(
        status.get_latest_poll_times(status_df, as_of)
    )
    previous_filter = status.build_poll_filter(
        status.get_latest_poll_times(status_df.where(f"NOT {latest_filter}"), as_of)
    )
    sources = status.get_current_discharges(
        status.deduplicate_status(
            status_df.where(f"{latest_filter} OR {previous_filter}")
        )
    )
    return impact.impact_changes(
        *inputs.on_rivers(sources.selectExpr("*", f"{latest_filter} AS is_newer"))
    )


def impact_hotspots(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Return the top 20 hotspots per provider and scenario by discharges per unit upstream area."""
    inputs = Inputs(spark, tables, as_of, network)
    return impact.hotspots(*inputs.scenarios_on_rivers(), BY_SCENARIO)


def basin_impact_summary(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Summarise each basin's current monitors, discharges, outages and impacted length."""
    inputs = Inputs(spark, tables, as_of, network)
    flags = aliased_exprs(
        is_offline=f"{status.STATE} = 'offline'",
        is_current=status.IS_DISCHARGING,
        is_recent=status.is_recent(),
    )
    monitors = inputs.snapshot().select("provider", "x", "y", *flags)
    return impact.basin_summary(*inputs.on_rivers(monitors))


def nearest_upstream_discharge(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Return the nearest upstream discharge and its flow distance for each impacted cell."""
    inputs = Inputs(spark, tables, as_of, network)
    return impact.nearest_source(*inputs.scenarios_on_rivers(), BY_SCENARIO)


def river_length_per_source(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Attribute impacted river length to each active discharge, to help prioritise repairs."""
    inputs = Inputs(spark, tables, as_of, network)
    snapped_sources, _ = inputs.on_rivers(inputs.current_sources())
    return impact.length_per_source(snapped_sources)


def sites_downstream_of_discharges(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Report upstream discharges for each point feature, such as a bathing site or intake."""
    inputs = Inputs(spark, tables, as_of, network)
    sites = materialize(select_sites(inputs.features()))
    sources = materialize(inputs.recent_sources())
    _, downstream_network = inputs.on_rivers(
        sites.unionByName(sources, allowMissingColumns=True)
    )
    return overlay.impact_at_sites(
        sites, downstream_network.place(sources), downstream_network
    )


def impact_by_area(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Aggregate river impact within each user-supplied polygon, such as a protected area."""
    inputs = Inputs(spark, tables, as_of, network)
    snapped_sources, downstream_network = inputs.on_rivers(inputs.recent_sources())
    return overlay.impact_by_area(
        materialize(select_areas(inputs.features())),
        snapped_sources,
        downstream_network,
    )


def impact_map_tiles(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Aggregate impact into tiles at four zoom levels, for maps that cannot render every cell."""
    inputs = Inputs(spark, tables, as_of, network)
    return overlay.impact_by_tile(*inputs.scenarios_on_rivers(), BY_SCENARIO)


def simplify_reaches(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Simplify each impacted reach with a 50 m tolerance and return the retained vertices."""
    inputs = Inputs(spark, tables, as_of, network)
    snapped_sources, downstream_network = inputs.on_rivers(inputs.recent_sources())
    return reaches.simplify(
        reaches.reach_vertices(
            reaches.reach_extents(snapped_sources), downstream_network
        )
    )
