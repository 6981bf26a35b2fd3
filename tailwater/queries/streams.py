"""Queries that run the streaming jobs over stored tables.

Each query replays its input tables in arrival order, stopping and restarting the stream along the
way, and returns the job's final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailwater.queries.inputs import Inputs
from tailwater.session import new_workspace_path
from tailwater.sources.geojson import select_sites
from tailwater.sources.tables import collect_provider_names, read_table
from tailwater.streaming import alerts, status
from tailwater.streaming.base import StreamJob, replay


def stream_refresh_impact(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Refresh the published impact as polls arrive, instead of on a 15-minute schedule."""
    inputs = Inputs(spark, tables, network=network)
    output = output or new_workspace_path(spark, "impact")
    rivers = (
        inputs.rivers()
        if network
        else inputs.rasters().store(new_workspace_path(spark, "network"))
    )
    job = status.ImpactRefreshJob(
        spark, output, rivers, collect_provider_names(rivers.grid_meta)
    )
    return _replay_from_tables(job, tables).select(
        "provider", "scenario", "node_id", "snapshot_ts", "n_upstream", "per_km2"
    )


def stream_ingest_status_feeds(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate incoming feed lines, with running counts of states and rejected lines per poll."""
    output = output or new_workspace_path(spark, "feeds")
    return _replay_from_tables(
        status.FeedIngestJob(spark, output, read_table(spark, tables, "providers")),
        tables,
    )


def stream_feed_gaps(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect monitors that drop out of the live feed, which would leave stale data on the map."""
    return _replay_from_tables(
        status.FeedGapsJob(spark, output or new_workspace_path(spark, "gaps")), tables
    )


def stream_discharge_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Pair incoming start and stop alerts, correcting the history for late-arriving data."""
    output = output or new_workspace_path(spark, "history")
    return _replay_from_tables(alerts.DischargeHistoryJob(spark, output), tables)


def stream_monitor_state(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track each monitor's latest state. Late alerts never overwrite newer state."""
    return _replay_from_tables(
        alerts.MonitorStateJob(spark, output or new_workspace_path(spark, "board")),
        tables,
    )


def stream_alert_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count alerts per provider and 15-minute window, deduplicating replays and resends."""
    return _replay_from_tables(
        alerts.AlertCountsJob(spark, output or new_workspace_path(spark, "counts")),
        tables,
    )


def stream_recent_dischargers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track how many outfalls began discharging within a sliding 48-hour window."""
    output = output or new_workspace_path(spark, "dischargers")
    return _replay_from_tables(alerts.RecentDischargersJob(spark, output), tables)


def stream_chatter_bursts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect chattering monitors in real time from bursts of alerts in quick succession."""
    return _replay_from_tables(
        alerts.ChatterBurstsJob(spark, output or new_workspace_path(spark, "bursts")),
        tables,
    )


def stream_site_warnings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Warn bathing sites and intakes when an outfall up to 2 km upstream starts discharging."""
    inputs = Inputs(spark, tables, network=network)
    output = output or new_workspace_path(spark, "warnings")
    sites = select_sites(inputs.features())
    job = alerts.SiteWarningsJob(
        spark, output, inputs.positions(), sites, inputs.rivers()
    )
    return _replay_from_tables(job, tables)


def stream_start_confirmation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Measure the delay between a discharge start alert and its confirmation in the live feed."""
    output = output or new_workspace_path(spark, "confirmations")
    return _replay_from_tables(alerts.StartConfirmationJob(spark, output), tables)


def _replay_from_tables(job: StreamJob, tables: str) -> DataFrame:
    return replay(job, *(read_table(job.spark, tables, name) for name in job.inputs))
