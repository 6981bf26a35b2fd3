"""Queries on monitor status, location and attributes from the live feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailwater.operators import audit, placement, proximity, status
from tailwater.plans import ingest
from tailwater.plans.history import publish_derived_alerts
from tailwater.plans.incremental import MonitorRegister, split_by_arrival
from tailwater.queries.inputs import AS_OF, MIN_CHANNEL_CELLS, Inputs
from tailwater.schemas import MONITOR_KEY
from tailwater.session import materialize, new_workspace_path
from tailwater.sinks.publication import Run
from tailwater.sources.geojson import select_sites

REGISTER_SPLITS = ("2024-01-30 08:00", "2024-01-31 00:20")


def latest_snapshot(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all monitors in each provider's latest snapshot, with corrections applied."""
    return Inputs(spark, tables, as_of).snapshot().drop("record_id", "landed_ts")


def current_discharges(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the currently discharging monitors and their coordinates."""
    return Inputs(spark, tables, as_of).current_sources().drop("is_current")


def recent_discharges(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return monitors that are currently discharging or stopped within the last 48 hours."""
    return Inputs(spark, tables, as_of).recent_sources().drop("x", "y")


def monitor_map_layer(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each monitor's current state with its longitude and latitude."""
    return status.build_map_layer(Inputs(spark, tables, as_of).snapshot())


def snap_monitors(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Snap each live monitor to a drainage cell, or report why it could not be matched."""
    inputs = Inputs(spark, tables, as_of)
    rasters = inputs.rasters()
    output = output or new_workspace_path(spark, "snapped")
    return ingest.snap_monitors(
        inputs.snapshot(), rasters.flow_cells, rasters.grid_meta, output
    )


def snap_to_channels(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Snap each live monitor to its nearest channel, as reported positions are often off-river."""
    inputs = Inputs(spark, tables, as_of)
    channels = inputs.rasters().whole(MIN_CHANNEL_CELLS).nodes
    monitors = materialize(inputs.snapshot().select(*MONITOR_KEY, "x", "y"))
    return placement.snap_to_channels(monitors, channels)


def discharge_clusters(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster current and recent discharges into incidents by proximity."""
    return proximity.cluster_sources(Inputs(spark, tables, as_of).recent_sources())


def discharges_near_sites(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the three nearest current discharges within 1 km of each point in a user's layer."""
    inputs = Inputs(spark, tables, as_of)
    return proximity.nearest_sources(
        select_sites(inputs.features()), inputs.current_sources()
    )


def monitor_attribute_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build an SCD Type 2 history of changes to each monitor's name, permit and position."""
    return status.build_attribute_history(Inputs(spark, tables).status())


def alerts_from_snapshots(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Publish start/stop alerts derived from all snapshots, for providers with no alert log."""
    output = output or new_workspace_path(spark, "derived-alerts")
    alerts = publish_derived_alerts(
        Inputs(spark, tables).status(), output, Run.at(as_of)
    )
    return alerts.select(*MONITOR_KEY, "ts", "previous_ts", "kind")


def reconcile_status_with_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile polled status with the alert log to detect stale feeds and missing alerts."""
    inputs = Inputs(spark, tables)
    return audit.reconcile_status(inputs.status(), inputs.alerts())


def upsert_monitor_register(
    spark: SparkSession,
    tables: str,
    splits: Sequence[str] = REGISTER_SPLITS,
    output: str | None = None,
) -> DataFrame:
    """Upsert into the monitor register in batches by arrival time, replaying the last batch."""
    register = MonitorRegister(spark, output or new_workspace_path(spark, "register"))
    batches = split_by_arrival(Inputs(spark, tables).status(), "landed_ts", splits)
    for batch in [*batches, batches[-1]]:
        register.apply(batch)
    return register.read()
