"""Ingestion queries for live feeds, alert history pages and user-supplied GeoJSON layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailwater.operators import geometry
from tailwater.plans import ingest, layers
from tailwater.schemas import FEATURE_KEY
from tailwater.session import materialize, new_workspace_path
from tailwater.sources import status_feeds
from tailwater.sources.alert_pages import read_alerts
from tailwater.sources.tables import read_table


def ingest_status_feeds(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write stored feed lines to landing files and load them into a validated status table."""
    output = output or new_workspace_path(spark, "feeds")
    providers = read_table(spark, tables, "providers")
    landing_dir = new_workspace_path(spark, "landing")
    status_feeds.land_lines(
        read_table(spark, tables, "status_lines"), providers, landing_dir
    )
    store = ingest.StatusStore(spark, output)
    store.load(status_feeds.read_status(spark, landing_dir, providers))
    return store.status.read().drop("record_id")


def quarantine_status_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected and superseded feed lines, with reasons to report to the provider."""
    lines, providers = (
        read_table(spark, tables, name) for name in ("status_lines", "providers")
    )
    parsed_lines = materialize(status_feeds.parse_lines(lines, providers))
    quarantine = ingest.StatusStore(
        spark, output or new_workspace_path(spark, "feeds")
    ).quarantine
    quarantine.upsert(
        status_feeds.get_rejected_lines(parsed_lines).union(
            status_feeds.get_superseded_lines(parsed_lines)
        )
    )
    return quarantine.read()


def ingest_alert_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the history service's pages into an alert table, deduplicating across pages."""
    pages = read_table(spark, tables, "alert_pages")
    return ingest.ingest_pages(pages, output or new_workspace_path(spark, "pages"))


def merge_alert_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge fetched pages into the stored alert log, then merge again to simulate a retry."""
    alert_log = ingest.AlertLog(spark, output or new_workspace_path(spark, "alert-log"))
    alert_log.start_from(read_table(spark, tables, "monitor_alerts"))
    fetched_alerts = materialize(read_alerts(read_table(spark, tables, "alert_pages")))
    alert_log.merge(fetched_alerts)
    alert_log.merge(fetched_alerts)
    return alert_log.merge_report(fetched_alerts)


def unnest_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Flatten GeoJSON collections to one row per feature and summarise each feature."""
    collections = read_table(spark, tables, "geo_collections")
    output = output or new_workspace_path(spark, "features")
    return geometry.describe_features(ingest.ingest_collections(collections, output))


def reproject_feature_collections(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Reproject GeoJSON collections to longitude/latitude and return every output position."""
    collections = read_table(spark, tables, "geo_collections")
    reprojected = ingest.reproject_collections(
        collections, output or new_workspace_path(spark, "wgs84")
    )
    return geometry.positions(reprojected).selectExpr(
        *FEATURE_KEY,
        "geometry_type",
        "position_path",
        "position[0] AS lon",
        "position[1] AS lat",
    )


def convert_layer_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the stored layers as files, convert each to WGS84, and summarise the output."""
    export_dir = new_workspace_path(spark, "layers")
    output = output or new_workspace_path(spark, "wgs84")
    layers.export_collections(read_table(spark, tables, "geo_collections"), export_dir)
    layers.convert_layers(spark, export_dir, output)
    return layers.describe_layers(spark, output)
