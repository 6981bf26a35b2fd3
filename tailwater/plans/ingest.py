"""Ingestion jobs that load landed payloads into tables and quarantine invalid records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tailwater.functions.columns import aliased_exprs
from tailwater.operators.geometry import reproject_features
from tailwater.operators.periods import filter_usable_alerts
from tailwater.operators.placement import snap_to_network
from tailwater.operators.sequences import window_clause
from tailwater.schemas import FEATURE_KEY, MONITOR_KEY, SNAPSHOT_KEY
from tailwater.session import materialize, get_parallelism
from tailwater.sinks.geojson import read_written_features, write_features
from tailwater.sinks.keyed_table import KeyedTable
from tailwater.sources import alert_pages, status_feeds
from tailwater.sources.alert_pages import ALERT_KEY
from tailwater.sources.geojson import parse_collections
from tailwater.storage import Folder

ALERT_SCHEMA = "provider string, monitor_id string, ts timestamp, kind string"
LOADED_POLLS_FILE = "loaded_polls.json"


class StatusStore:
    """Validated status rows for all providers, plus a quarantine table of rejected lines."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root)
        self.status = KeyedTable(
            spark,
            f"{root}/status",
            status_feeds.STATUS_SCHEMA,
            [*MONITOR_KEY, "snapshot_ts"],
            dated_by="snapshot_ts",
            regroup=False,
        )
        self.quarantine = KeyedTable(
            spark,
            f"{root}/quarantine",
            status_feeds.QUARANTINE_SCHEMA,
            [*SNAPSHOT_KEY, "line_id"],
            dated_by="snapshot_ts",
        )

    def load(self, parsed: DataFrame, batch_no: int | None = None) -> None:
        """Idempotently upsert lines in any order, keeping the highest ``record_id`` per key."""
        self.quarantine.upsert(status_feeds.get_rejected_lines(parsed), batch_no)
        incoming = status_feeds.get_valid_status(parsed).selectExpr(
            "*", "true AS is_new"
        )
        candidates = incoming.unionByName(
            self.status.around(incoming), allowMissingColumns=True
        )
        rank_expr = f"row_number() {window_clause(self.status.keys, ['record_id DESC', 'is_new DESC'])} AS rank"
        self.status.upsert(
            candidates.selectExpr("*", rank_expr).where("rank = 1 AND is_new"), batch_no
        )

    def catch_up(self, landing: str, providers: DataFrame) -> list[str]:
        """Load the polls in ``landing`` that are new or have changed size, and return their names.

        Sizes are checkpointed last, so an interrupted load is retried. Reloading is idempotent.
        """
        spark = providers.sparkSession
        landed_sizes = status_feeds.get_landed_poll_sizes(spark, landing)
        loaded_sizes = json.loads(self._folder.read_text(LOADED_POLLS_FILE) or "{}")
        pending_polls = sorted(
            poll
            for poll, size in landed_sizes.items()
            if loaded_sizes.get(poll) != size
        )
        if pending_polls:
            self.load(
                status_feeds.read_status(spark, landing, providers, polls=pending_polls)
            )
            self._folder.write_text(LOADED_POLLS_FILE, json.dumps(landed_sizes))
        return pending_polls


class AlertLog:
    """Deduplicated alerts for all providers. ``origin`` is 'stored' or 'fetched'."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(
            spark, root, f"{ALERT_SCHEMA}, origin string", ALERT_KEY, "ts"
        )

    def start_from(self, stored_alerts: DataFrame) -> None:
        """Initialize the log from stored alerts. An existing log is left unchanged."""
        alerts = filter_usable_alerts(stored_alerts).select(*ALERT_KEY).distinct()
        self.table.replace(alerts.selectExpr("*", "'stored' AS origin"), batch_no=0)

    def merge(self, fetched_alerts: DataFrame) -> None:
        """Insert alerts missing from the log. ``fetched_alerts`` must already be deduplicated."""
        new_alerts = fetched_alerts.join(
            self.table.around(fetched_alerts), ALERT_KEY, "left_anti"
        )
        self.table.append(new_alerts.selectExpr("*", "'fetched' AS origin"))

    def merge_report(self, fetched_alerts: DataFrame) -> DataFrame:
        """Count each monitor's stored alerts, their matches in ``fetched_alerts``, and inserts."""
        flagged_alerts = self.table.read().join(
            fetched_alerts.selectExpr(*ALERT_KEY, "true AS seen"), ALERT_KEY, "left"
        )
        return flagged_alerts.groupBy(*MONITOR_KEY).agg(
            *aliased_exprs(
                n_stored="count_if(origin = 'stored')",
                n_matched="count_if(origin = 'stored' AND seen)",
                n_inserted="count_if(origin = 'fetched')",
                last_ts="max(ts)",
            )
        )


def ingest_pages(pages: DataFrame, output: str) -> DataFrame:
    """Write ``alerts`` and ``quarantine`` under a new folder, and return the written alerts."""
    parsed = materialize(alert_pages.parse_pages(pages))
    _write_and_reload(alert_pages.get_rejected_items(parsed), f"{output}/quarantine")
    return _write_and_reload(alert_pages.get_valid_alerts(parsed), f"{output}/alerts")


def ingest_collections(collections: DataFrame, output: str) -> DataFrame:
    """Write ``features`` and ``quarantine`` under a new folder, and return the features."""
    parsed = materialize(parse_collections(collections))
    _quarantine_features(parsed.where("feature_idx IS NULL"), output)
    return _write_and_reload(
        parsed.where("feature_idx IS NOT NULL").drop("payload"), f"{output}/features"
    )


def reproject_collections(collections: DataFrame, output: str) -> DataFrame:
    """Write WGS84 GeoJSON ``features`` and ``quarantine`` under a new folder; return the features.

    Reading the files in filename order preserves each collection's feature order.
    """
    parsed = materialize(parse_collections(collections))
    _quarantine_features(parsed.where("fault IS NOT NULL"), output)
    sorted_features = (
        parsed.where("fault IS NULL")
        .repartitionByRange(get_parallelism(parsed.sparkSession), *FEATURE_KEY)
        .sortWithinPartitions(*FEATURE_KEY)
    )
    write_features(reproject_features(sorted_features), f"{output}/features")
    return read_written_features(collections.sparkSession, f"{output}/features")


def snap_monitors(
    monitors: DataFrame, flow_cells: DataFrame, grid_meta: DataFrame, output: str
) -> DataFrame:
    """Write ``placed`` and ``rejected`` monitors under a new folder, and return their union."""
    outcomes = materialize(
        snap_to_network(materialize(monitors), flow_cells, grid_meta)
    )
    placed = _write_and_reload(outcomes.where("outcome = 'placed'"), f"{output}/placed")
    return placed.union(
        _write_and_reload(outcomes.where("outcome != 'placed'"), f"{output}/rejected")
    )


def _quarantine_features(invalid_features: DataFrame, output: str) -> None:
    quarantine_df = invalid_features.selectExpr(
        *FEATURE_KEY, "provider", "fault AS reason", "payload"
    )
    _write_and_reload(quarantine_df, f"{output}/quarantine")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
