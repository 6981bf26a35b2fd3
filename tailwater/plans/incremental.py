"""Incrementally maintained tables. Results match a full rebuild however the rows are batched."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs, sql_string_list
from tailwater.functions.times import instant
from tailwater.operators.periods import (
    DURATION_MIN,
    state_intervals,
    filter_usable_alerts,
)
from tailwater.operators.sequences import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    window_clause,
)
from tailwater.operators.spans import merge_spans
from tailwater.operators.status import ATTRIBUTE_COLUMNS
from tailwater.schemas import MONITOR_KEY
from tailwater.session import materialize, materialize_lookup
from tailwater.sinks.keyed_table import (
    UNDATED,
    WEEK,
    KeyedTable,
    week_partition_expr,
    collect_overlapping_weeks,
)
from tailwater.sources.tables import join_provider

MONITOR_SCHEMA = "provider string, monitor_id string"
LOG_SCHEMA = f"{MONITOR_SCHEMA}, seq bigint, ts timestamp, kind string"
PERIOD_SCHEMA = (
    f"{MONITOR_SCHEMA}, seq bigint, state string, start_ts timestamp, stop_ts timestamp"
)
REGISTER_SCHEMA = (
    f"{MONITOR_SCHEMA}, name string, permit string, x double, y double, "
    "first_seen timestamp, last_seen timestamp, record_id bigint"
)
PERIOD = [*MONITOR_KEY, "seq"]
CHANGE_SCHEMA = (
    f"batch_no bigint, change_kind string, {PERIOD_SCHEMA}, old_stop_ts timestamp"
)
# Initial look-ahead in weeks when searching for a repair range's end, and its growth factor.
LOOK_AHEAD = 4
FOR_EVER = (1 << 63) - 1
IN_REPAIR = "unix_micros(ts) BETWEEN since AND until"


def split_by_arrival(
    df: DataFrame, arrival_col: str, splits: Sequence[datetime | str]
) -> list[DataFrame]:
    """Split rows into batches by arrival time. A row on a boundary goes to the later batch."""
    split_conditions = [f"{arrival_col} >= {instant(split)}" for split in splits]
    bounds = zip(["true", *split_conditions], [*split_conditions, "false"], strict=True)
    return [df.where(f"{lower} AND NOT {upper}") for lower, upper in bounds]


class IncrementalPeriodTable:
    """Periods of the given states, repaired when late alerts split, move or close existing ones.

    Each batch recomputes only the monitors it contains, from each new alert to the end of the next
    period that the alert cannot affect. ``changes`` logs each batch's inserts, updates and deletes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        states: tuple[str, ...] = ("discharging", "offline"),
    ):
        self.states = states
        self.log = KeyedTable(spark, f"{root}/log", LOG_SCHEMA, [], "ts")
        self.periods = KeyedTable(
            spark, f"{root}/periods", PERIOD_SCHEMA, PERIOD, "stop_ts"
        )
        self.changes = KeyedTable(spark, f"{root}/changes", CHANGE_SCHEMA, [])

    def read(self) -> DataFrame:
        """Return all stored periods. Open periods have null ``stop_ts`` and ``duration_min``."""
        return self.periods.read().selectExpr("*", f"{DURATION_MIN} AS duration_min")

    def apply(self, alerts: DataFrame, batch_no: int) -> None:
        """Apply a batch of alerts. Retrying after a failure completes the remaining steps."""
        if self.periods.has_batch(batch_no):
            return
        self.log.append(filter_usable_alerts(alerts), batch_no)
        if not self.changes.has_batch(batch_no):
            changes = self._changes(self.log.last_batch())
            self.changes.append(
                changes.selectExpr("*", f"{batch_no}L AS batch_no"), batch_no
            )
        changes = self.changes.last_batch()
        old_partition_deletes = changes.where(
            f"change_kind = 'update' AND {week_partition_expr('stop_ts')} != {week_partition_expr('old_stop_ts')}"
        ).withColumns({"change_kind": F.lit("delete"), "stop_ts": F.col("old_stop_ts")})
        self.periods.upsert(
            changes.union(old_partition_deletes),
            batch_no,
            delete_if="change_kind = 'delete'",
        )

    def _changes(self, new_alerts: DataFrame) -> DataFrame:
        repair_ranges, weeks = self._repairs(new_alerts)
        stop_expr = f"coalesce(unix_micros(stop_ts), {FOR_EVER})"
        old_periods = materialize(
            self.periods.read({*weeks, UNDATED})
            .join(repair_ranges, MONITOR_KEY)
            .where(f"{stop_expr} BETWEEN since AND until")
        )
        # A period in progress at the range start supplies the state, so older alerts aren't needed.
        seed_alerts = old_periods.where("unix_micros(start_ts) < since").selectExpr(
            *PERIOD,
            "until",
            "start_ts AS ts",
            "IF(state = 'discharging', 'start', 'offline_start') AS kind",
        )
        logged_alerts = (
            self.log.earlier_batches(weeks)
            .join(repair_ranges, MONITOR_KEY)
            .where(IN_REPAIR)
        )
        existing_alerts = materialize(
            seed_alerts.union(logged_alerts.select(seed_alerts.columns))
        )
        alerts = existing_alerts.union(
            _with_repair_end(new_alerts, repair_ranges).select(seed_alerts.columns)
        )
        new_periods = state_intervals(alerts, by=["until"]).where(
            f"state IN ({sql_string_list(self.states)}) AND {stop_expr} <= until"
        )
        period_struct = "struct(state, start_ts, stop_ts)"
        return (
            old_periods.selectExpr(*PERIOD, f"{period_struct} AS old")
            .join(
                new_periods.selectExpr(*PERIOD, f"{period_struct} AS new"),
                PERIOD,
                "full",
            )
            .where("NOT old <=> new")
            .selectExpr(
                *PERIOD,
                "inline(array(coalesce(new, old)))",
                "old.stop_ts AS old_stop_ts",
                """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                    ELSE 'update' END AS change_kind""",
            )
        )

    def _repairs(self, new_alerts: DataFrame) -> tuple[DataFrame, set[int]]:
        """Return each monitor's disjoint repair ranges (``since``, ``until``) and their weeks.

        New alerts cannot affect anything beyond a stored period that starts and ends after them.
        Weeks after the last stored period contain no such period, so they form a single group.
        """
        stored_weeks = self.periods.weeks()
        overflow_week = max(stored_weeks, default=UNDATED) + 1
        alert_ranges = materialize_lookup(
            new_alerts.groupBy(
                *MONITOR_KEY,
                *aliased_exprs(
                    week=f"least({week_partition_expr('ts')}, {overflow_week})"
                ),
            ).agg(*aliased_exprs(since="min(unix_micros(ts))", last="max(ts)"))
        )
        affected_weeks = collect_overlapping_weeks(alert_ranges, "last", "last")
        log_weeks = self.log.weeks()
        end_of_log = (max(log_weeks, default=0) + 1) * WEEK - 1
        for look_ahead_weeks in (LOOK_AHEAD**n for n in count(1)):
            scanned_weeks = {
                week + offset
                for week in affected_weeks
                for offset in range(look_ahead_weeks)
            }
            repair_ranges = materialize_lookup(
                _until_settled(alert_ranges, self.periods.read(scanned_weeks))
            )
            range_end_expr = f"timestamp_micros(least(until, {end_of_log}))"
            weeks = (
                collect_overlapping_weeks(
                    repair_ranges, "timestamp_micros(since)", range_end_expr
                )
                & log_weeks
            )
            if weeks & stored_weeks <= scanned_weeks:
                return repair_ranges, weeks


def _with_repair_end(new_alerts: DataFrame, repair_ranges: DataFrame) -> DataFrame:
    """Add ``until``, the end of the repair range containing each new alert.

    Only late alerts have bounded ranges, so the lookup is limited to those few ranges.
    """
    bounded_ranges = repair_ranges.where(f"until < {FOR_EVER}").selectExpr(
        *(f"{name} AS late_{name}" for name in MONITOR_KEY), "since", "until"
    )
    join_condition = " AND ".join(
        [*(f"{name} = late_{name}" for name in MONITOR_KEY), IN_REPAIR]
    )
    return (
        new_alerts.dropna(subset=MONITOR_KEY)
        .join(materialize_lookup(bounded_ranges), F.expr(join_condition), "left")
        .selectExpr(*new_alerts.columns, f"coalesce(until, {FOR_EVER}) AS until")
    )


def _until_settled(news: DataFrame, periods: DataFrame) -> DataFrame:
    """Extend each weekly range of new alerts to the end of the next period, and merge overlaps."""
    next_period_end = (
        f"coalesce(min(IF(start_ts > last, unix_micros(stop_ts), NULL)), {FOR_EVER})"
    )
    return (
        news.join(periods.join(news, MONITOR_KEY, "left_semi"), MONITOR_KEY, "left")
        .groupBy(*MONITOR_KEY, "since")
        .agg(*aliased_exprs(until=next_period_end))
        .selectExpr(
            "*",
            f"since > max(until) {window_clause(MONITOR_KEY, ['since'], PRECEDING_FRAME)} AS is_apart",
        )
        .selectExpr(
            "*",
            f"count_if(is_apart) {window_clause(MONITOR_KEY, ['since'], CUMULATIVE_FRAME)} AS number",
        )
        .groupBy(*MONITOR_KEY, "number")
        .agg(*aliased_exprs(since="min(since)", until="max(until)"))
    )


class IncrementalSpanTable:
    """Each monitor's events, sessionized into spans with gaps of at most ``max_gap``.

    Stored spans never cross a week boundary, so a batch reads only its own weekly partitions.
    Spans are merged across weeks on read.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_gap: int, counts: tuple[str, ...] = ()
    ):
        self.max_gap, self.counts = max_gap, counts
        schema = ", ".join(
            [MONITOR_SCHEMA, *(f"{name} bigint" for name in ("start", "stop", *counts))]
        )
        self.spans = KeyedTable(
            spark,
            root,
            schema,
            [*MONITOR_KEY, "start"],
            "timestamp_micros(start)",
            regroup=False,
        )

    def read(self) -> DataFrame:
        # Spans are merged on write, except those near a week boundary or with a null monitor key.
        is_merge_candidate = f"""least(pmod(start, {WEEK}), {WEEK} - pmod(stop, {WEEK})) <= {self.max_gap}
            OR provider IS NULL OR monitor_id IS NULL"""
        spans = self.spans.read()
        merged = self._merged(spans.where(is_merge_candidate), MONITOR_KEY)
        return merged.unionByName(spans.where(f"NOT ({is_merge_candidate})"))

    def apply(self, events: DataFrame, batch_no: int) -> None:
        """Apply events with ``ts`` and the count columns. One event can merge two stored spans."""
        if self.spans.has_batch(batch_no):
            return
        key = [*MONITOR_KEY, "week"]
        week_expr = f"{week_partition_expr(self.spans.dated_by)} AS week"
        new_spans = events.selectExpr(
            "*", "unix_micros(ts) AS start", "unix_micros(ts) AS stop"
        )
        new_spans = new_spans.selectExpr(*self.spans.columns, week_expr)
        merge_bounds = materialize_lookup(
            new_spans.where(F.col("week").isin(*self.spans.weeks()))
            .groupBy(*key)
            .agg(
                *aliased_exprs(
                    low=f"min(start) - {self.max_gap}",
                    high=f"max(stop) + {self.max_gap}",
                )
            )
        )
        affected_spans = materialize(
            self.spans.read(
                {week for (week,) in merge_bounds.select("week").distinct().collect()}
            )
            .selectExpr("*", week_expr)
            .join(merge_bounds, key)
            .where("stop >= low AND start <= high")
            .drop("low", "high")
        )
        merged = self._merged(affected_spans.unionByName(new_spans), key)
        changes = merged.unionByName(
            affected_spans.select(*self.spans.keys), allowMissingColumns=True
        )
        self.spans.upsert(changes, batch_no, delete_if="stop IS NULL")

    def _merged(self, spans: DataFrame, key: list[str]) -> DataFrame:
        return merge_spans(
            spans, key, self.max_gap, **{name: name for name in self.counts}
        )


class MonitorRegister:
    """Every monitor ever reported, with the attributes from its latest status record."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, REGISTER_SCHEMA, MONITOR_KEY)

    def apply(self, status: DataFrame, batch_no: int | None = None) -> None:
        """Upsert status rows. A late-arriving older poll never overwrites a newer one."""
        updates = status.where("monitor_id IS NOT NULL").selectExpr(
            "*", "snapshot_ts AS first_seen", "snapshot_ts AS last_seen"
        )
        value_columns = [*ATTRIBUTE_COLUMNS, "record_id"]
        latest_record_expr = (
            f"max_by(struct({', '.join(value_columns)}), struct(last_seen, record_id))"
        )
        self.table.merge(
            updates,
            batch_no,
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
            **{name: f"{latest_record_expr}.{name}" for name in value_columns},
        )

    def read(self) -> DataFrame:
        """Return all monitors, with ``listed`` true for those in their provider's latest poll."""
        monitors = self.table.read()
        latest_polls = monitors.groupBy("provider").agg(
            *aliased_exprs(newest_poll="max(last_seen)")
        )
        return join_provider(monitors, latest_polls).selectExpr(
            *MONITOR_KEY,
            *ATTRIBUTE_COLUMNS,
            "first_seen",
            "last_seen",
            "last_seen = newest_poll AS listed",
        )
