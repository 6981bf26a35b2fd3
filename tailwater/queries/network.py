"""Queries on river network topology and the distribution of discharges across it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailwater.operators import hydrography, network
from tailwater.queries.inputs import AS_OF, MIN_CHANNEL_CELLS, Inputs
from tailwater.schemas import NODE_KEY
from tailwater.session import materialize, new_workspace_path


def build_network(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the river graph used for all tracing and return its nodes and edges."""
    graph = (
        Inputs(spark, tables)
        .rasters()
        .store(output or new_workspace_path(spark, "network"))
    )
    return graph.nodes.select(
        *NODE_KEY, "next_id", "outlet_reason", "x", "y", "area_m2", "n_inflows"
    )


def upstream_area(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each cell's upstream drainage area, the denominator of discharge density."""
    rasters = Inputs(spark, tables).rasters()
    return network.upstream_area(rasters.flow_cells, rasters.grid_meta)


def basin_membership(spark: SparkSession, tables: str) -> DataFrame:
    """Return each cell's basin outlet and the flow distance to it."""
    nodes = Inputs(spark, tables).rasters().whole().nodes
    return nodes.select(*NODE_KEY, "outlet_id", "hops", "distance_m")


def channel_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Build the base river map: channel segments between confluences, with lengths and links."""
    channels = Inputs(spark, tables).rasters().whole(MIN_CHANNEL_CELLS).nodes
    return hydrography.build_channel_segments(materialize(channels.drop("route")))


def impact_by_strahler_order(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate the impact of recent discharges by Strahler stream order."""
    inputs = Inputs(spark, tables, as_of)
    return hydrography.impact_by_order(
        inputs.recent_sources(), inputs.rasters().whole()
    )


def main_stem_profile(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return drainage area and current discharge counts along each main stem, outlet to source."""
    inputs = Inputs(spark, tables, as_of)
    return hydrography.main_stem_profile(
        inputs.current_sources(), inputs.rasters().whole()
    )


def monitor_catchments(
    spark: SparkSession, tables: str, network: str | None = None
) -> DataFrame:
    """Return each outfall's incremental catchment area and the next outfall downstream."""
    inputs = Inputs(spark, tables, network=network)
    return hydrography.catchments(*inputs.on_rivers(inputs.positions()))
