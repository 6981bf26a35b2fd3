"""Streaming jobs that consume the start/stop alert log."""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwater.functions.columns import floor_to, aliased_exprs
from tailwater.functions.times import HOUR, MINUTE, elapsed_micros
from tailwater.operators.network import Rivers
from tailwater.operators.overlay import cell_pairs_within_distance
from tailwater.operators.periods import STATE_AFTER, filter_usable_alerts
from tailwater.operators.status import IS_DISCHARGING
from tailwater.plans.incremental import (
    MONITOR_SCHEMA,
    IncrementalPeriodTable,
    IncrementalSpanTable,
)
from tailwater.schemas import (
    ALERT_KINDS,
    FEATURE_KEY,
    LOOK_BACK_HOURS,
    MONITOR_KEY,
    NODE_KEY,
)
from tailwater.session import materialize, materialize_lookup
from tailwater.sinks.keyed_table import KeyedTable
from tailwater.streaming.base import StreamJob

WINDOW_KEY = ["provider", "window_start"]


class DistinctAlertJob(StreamJob):
    """Base class for jobs that aggregate alerts of the given ``kinds`` and need deduplicated input.

    With ``lateness``, alerts are deduplicated in Spark's state store within the watermark. Without
    it that state would be unbounded, so seen alerts are stored in a table instead, and each batch
    reads only the part that covers its own time range.
    """

    takes_lateness = True
    kinds = ALERT_KINDS
    # Schema of the deduplication key.
    identity = f"{MONITOR_SCHEMA}, ts timestamp, kind string, seq bigint"

    def __init__(self, spark: SparkSession, root: str, lateness: str | None = None):
        super().__init__(spark, root, lateness)
        self.rereads_batches = not lateness
        self.seen = KeyedTable(
            spark, f"{root}/seen", self.identity, [], "ts", regroup=False
        )

    @abstractmethod
    def add(self, alerts: DataFrame, batch_id: int) -> None:
        """Process the alerts not seen in any earlier batch."""

    def transform(self, alerts: DataFrame) -> DataFrame:
        filtered = filter_usable_alerts(alerts).where(F.col("kind").isin(*self.kinds))
        filtered = filtered.select(*self.seen.columns)
        return self.into_state(filtered).dropDuplicates() if self.lateness else filtered

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.add(
            batch_df if self.lateness else self._unseen(batch_df, batch_id), batch_id
        )

    def _unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        if not self.seen.has_batch(batch_id):
            new_alerts = df.distinct().join(
                self.seen.around(df), df.columns, "left_anti"
            )
            self.seen.append(new_alerts, batch_id)
        return self.seen.last_batch()


class DischargeHistoryJob(StreamJob):
    """Maintains the table of discharges and outages, correcting it for late-arriving alerts."""

    rereads_batches = True

    @cached_property
    def table(self) -> IncrementalPeriodTable:
        return IncrementalPeriodTable(self.spark, self.root)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class MonitorStateJob(StreamJob):
    """Tracks each monitor's latest alert by event time. Late alerts never overwrite newer state."""

    output_mode = "update"

    @cached_property
    def board(self) -> KeyedTable:
        schema = f"""{MONITOR_SCHEMA}, state string, last_seq bigint, last_ts timestamp,
            last_start_ts timestamp, last_stop_ts timestamp"""
        return KeyedTable(self.spark, f"{self.root}/board", schema, MONITOR_KEY)

    def transform(self, alerts: DataFrame) -> DataFrame:
        by_monitor = filter_usable_alerts(alerts).groupBy(*MONITOR_KEY)
        return by_monitor.agg(
            *aliased_exprs(
                last=f"max(struct(ts AS last_ts, seq AS last_seq, {STATE_AFTER} AS state))",
                last_start_ts="max(IF(kind = 'start', ts, NULL))",
                last_stop_ts="max(IF(kind = 'stop', ts, NULL))",
            )
        ).selectExpr("* EXCEPT (last)", "last.*")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.board.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.board.read()


class AlertCountsJob(DistinctAlertJob):
    """Counts alerts per provider, kind and 15-minute window, excluding replays and re-sends."""

    identity = f"{MONITOR_SCHEMA}, ts timestamp, kind string"

    @cached_property
    def counts(self) -> KeyedTable:
        count_fields = ", ".join(f"n_{kind}s bigint" for kind in ALERT_KINDS)
        schema = f"provider string, window_start timestamp, {count_fields}"
        return KeyedTable(
            self.spark, f"{self.root}/counts", schema, WINDOW_KEY, "window_start"
        )

    def add(self, alerts: DataFrame, batch_id: int) -> None:
        indicators = {f"n_{kind}s": f"int(kind = '{kind}')" for kind in ALERT_KINDS}
        window_start = F.window("ts", "15 minutes").start.alias("window_start")
        increments = alerts.select(
            "provider", window_start, *aliased_exprs(**indicators)
        )
        self.counts.merge(
            increments, batch_id, **{name: f"sum({name})" for name in indicators}
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class RecentDischargersJob(DistinctAlertJob):
    """Counts the outfalls that began discharging in each 48-hour window, sliding by six hours.

    Starts are pre-aggregated per monitor and six-hour step, which takes an eighth of the rows that
    full windows would need. Each batch then recomputes the windows containing the updated steps.
    """

    kinds = ("start",)
    STEP = "6 hours"

    @cached_property
    def steps(self) -> KeyedTable:
        schema = f"{MONITOR_SCHEMA}, step timestamp, n bigint"
        return KeyedTable(
            self.spark, f"{self.root}/steps", schema, [*MONITOR_KEY, "step"], "step"
        )

    @cached_property
    def windows(self) -> KeyedTable:
        schema = """provider string, window_start timestamp, n_starts bigint, n_monitors bigint,
            max_starts bigint"""
        return KeyedTable(
            self.spark, f"{self.root}/windows", schema, WINDOW_KEY, "window_start"
        )

    def add(self, alerts: DataFrame, batch_id: int) -> None:
        starts = alerts.withColumns(
            {"step": F.window("ts", self.STEP).start, "n": F.lit(1)}
        )
        self.steps.merge(starts, batch_id, n="sum(n)")
        affected_windows = self._in_windows(
            starts.select("provider", "step").distinct()
        )
        steps_in_range = self.steps.around(starts, margin=LOOK_BACK_HOURS * HOUR)
        windows = (
            self._in_windows(steps_in_range)
            .join(materialize_lookup(affected_windows), WINDOW_KEY, "left_semi")
            .groupBy(*WINDOW_KEY, "monitor_id")
            .agg(*aliased_exprs(n="sum(n)"))
            .groupBy(*WINDOW_KEY)
            .agg(
                *aliased_exprs(
                    n_starts="sum(n)", n_monitors="count(*)", max_starts="max(n)"
                )
            )
        )
        self.windows.upsert(windows, batch_id)

    def read(self) -> DataFrame:
        return self.windows.read()

    def _in_windows(self, steps: DataFrame) -> DataFrame:
        window = F.window("step", f"{LOOK_BACK_HOURS} hours", self.STEP)
        return steps.withColumn("window_start", window.start)


class ChatterBurstsJob(DistinctAlertJob):
    """Detects bursts of alerts in quick succession. A late alert can merge two bursts."""

    MAX_PAUSE = 10 * MINUTE
    MIN_ALERTS = 10

    @cached_property
    def bursts(self) -> IncrementalSpanTable:
        count_cols = ("n_alerts", "n_starts")
        return IncrementalSpanTable(
            self.spark, f"{self.root}/bursts", self.MAX_PAUSE, count_cols
        )

    def add(self, alerts: DataFrame, batch_id: int) -> None:
        increments = alerts.selectExpr(
            "*", "1 AS n_alerts", "int(kind = 'start') AS n_starts"
        )
        self.bursts.apply(increments, batch_id)

    def read(self) -> DataFrame:
        return (
            self.bursts.read()
            .where(f"n_alerts >= {self.MIN_ALERTS}")
            .selectExpr(
                *MONITOR_KEY,
                "timestamp_micros(start) AS first_ts",
                "timestamp_micros(stop) AS last_ts",
                "n_alerts",
                "n_starts",
            )
        )


class SiteWarningsJob(DistinctAlertJob):
    """Tracks sites where an outfall within ``max_m`` metres upstream has started discharging.

    Starts are aggregated per monitor and then per cell, to avoid joining individual alerts or
    monitors to every downstream site.
    """

    kinds = ("start",)
    FIGURES = (
        "n_warnings bigint, n_monitors bigint, first_ts timestamp, last_ts timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        monitors: DataFrame,
        sites: DataFrame,
        rivers: Rivers,
        lateness: str | None = None,
        max_m: float = 2000,
    ):
        super().__init__(spark, root, lateness)
        points, _ = rivers.trace(monitors.unionByName(sites, allowMissingColumns=True))
        points = materialize(points)
        outfalls = points.where("monitor_id IS NOT NULL")
        sites = points.where("monitor_id IS NULL")
        self._outfalls = outfalls.selectExpr(*MONITOR_KEY, "node_id AS source_id")
        self._sites = sites.select(*FEATURE_KEY, *NODE_KEY)
        self._reach = materialize_lookup(
            cell_pairs_within_distance(outfalls, sites, max_m)
        )
        totals_schema = f"{MONITOR_SCHEMA}, {self.FIGURES}"
        site_schema = f"collection_id bigint, feature_idx int, {self.FIGURES}"
        self.totals = KeyedTable(spark, f"{root}/monitors", totals_schema, MONITOR_KEY)
        self.warned = KeyedTable(spark, f"{root}/sites", site_schema, FEATURE_KEY)

    def add(self, alerts: DataFrame, batch_id: int) -> None:
        agg_exprs = {
            "n_warnings": "sum(n_warnings)",
            "n_monitors": "sum(n_monitors)",
            "first_ts": "min(first_ts)",
            "last_ts": "max(last_ts)",
        }
        starts = alerts.selectExpr(
            *MONITOR_KEY, "1 AS n_warnings", "ts AS first_ts", "ts AS last_ts"
        )
        self.totals.merge(starts, batch_id, **agg_exprs | {"n_monitors": "1L"})

        source_key = ["provider", "source_id"]
        changed = self._outfalls.join(
            starts.select(*MONITOR_KEY).distinct(), MONITOR_KEY
        )
        affected_cells = (
            self.totals.read()
            .join(self._outfalls, MONITOR_KEY)
            .groupBy(*source_key)
            .agg(*aliased_exprs(**agg_exprs))
            .join(self._reach, source_key)
            .join(
                self._reach.join(changed, source_key, "left_semi"),
                NODE_KEY,
                "left_semi",
            )
            .groupBy(*NODE_KEY)
            .agg(*aliased_exprs(**agg_exprs))
        )
        self.warned.upsert(self._sites.join(affected_cells, NODE_KEY), batch_id)

    def read(self) -> DataFrame:
        return self.warned.read()


class StartConfirmationJob(StreamJob):
    """Joins the alert and status streams to measure the live feed's delay in confirming each start.

    With ``lateness``, Spark's state store buffers both sides within the watermark. Without it, they
    are stored in a table, and each batch joins only the events around its own time range.
    """

    inputs = ("monitor_alerts", "monitor_status")
    takes_lateness = True
    WAIT_MINUTES = 30

    @cached_property
    def events(self) -> KeyedTable:
        """Table of start alerts and discharge reports. Reports have a null ``seq``."""
        schema = f"{MONITOR_SCHEMA}, seq bigint, ts timestamp"
        return KeyedTable(
            self.spark, f"{self.root}/events", schema, [], "ts", regroup=False
        )

    @cached_property
    def confirmed(self) -> KeyedTable:
        schema = f"{MONITOR_SCHEMA}, seq bigint, ts timestamp, confirmed_ts timestamp"
        return KeyedTable(
            self.spark,
            f"{self.root}/confirmed",
            schema,
            [*MONITOR_KEY, "seq"],
            "ts",
            regroup=False,
        )

    def transform(self, alerts: DataFrame, status: DataFrame) -> DataFrame:
        starts = (
            filter_usable_alerts(alerts)
            .where("kind = 'start'")
            .select(*MONITOR_KEY, "seq", "ts")
        )
        reports = status.where(IS_DISCHARGING).selectExpr(
            *MONITOR_KEY, "snapshot_ts AS ts"
        )
        if self.lateness:
            return self._matches(self.into_state(starts), self.into_state(reports))
        return starts.unionByName(reports, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.lateness:
            self.events.append(batch_df.distinct(), batch_id)
            events = self.events.around(batch_df, margin=self.WAIT_MINUTES * MINUTE)
            batch_df = self._matches(
                events.where("seq IS NOT NULL"), events.where("seq IS NULL")
            )
        self.confirmed.merge(
            batch_df, batch_id, ts="min(ts)", confirmed_ts="min(confirmed_ts)"
        )

    def read(self) -> DataFrame:
        delay = f"{elapsed_micros('ts', 'confirmed_ts')} / {MINUTE} AS delay_min"
        return self.confirmed.read().selectExpr("*", delay)

    def _matches(self, starts: DataFrame, reports: DataFrame) -> DataFrame:
        # Add a time bucket to the join key to spread a noisy monitor's rows across partitions.
        wait = self.WAIT_MINUTES * MINUTE
        slot = floor_to("unix_micros(ts)", wait)
        polls = reports.selectExpr(
            *MONITOR_KEY,
            "ts AS confirmed_ts",
            f"explode(array({slot}, {slot} - {wait})) AS slot",
        )
        deadline = f"ts + INTERVAL {self.WAIT_MINUTES} MINUTES"
        return (
            starts.selectExpr("*", f"{slot} AS slot")
            .join(polls, [*MONITOR_KEY, "slot"])
            .where(f"confirmed_ts >= ts AND confirmed_ts <= {deadline}")
        )
