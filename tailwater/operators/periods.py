"""Convert the start/stop alert log into periods of constant state.

'start' sets a monitor's state to discharging, 'offline_start' sets it to offline, and either stop
alert sets it to idle. Alerts are ordered by ``ts``, then ``seq``. An alert that repeats the current
state has no effect. Any other alert ends the current period, so going offline ends a discharge.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import normalize_text
from tailwater.functions.times import MINUTE, elapsed_micros, instant
from tailwater.operators.sequences import Sequences
from tailwater.schemas import ALERT_KINDS, MONITOR_KEY

NORMALIZED_KIND = normalize_text("kind", ALERT_KINDS)
IS_USABLE = f"(monitor_id IS NOT NULL AND ts IS NOT NULL AND {NORMALIZED_KIND} IN {ALERT_KINDS})"
STATE_AFTER = """CASE kind WHEN 'start' THEN 'discharging' WHEN 'offline_start' THEN 'offline'
    ELSE 'idle' END"""
DURATION_MIN = f"{elapsed_micros('start_ts', 'stop_ts')} / {MINUTE}"


def filter_usable_alerts(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Keep alerts with a monitor ID, a timestamp and a known ``kind``, which is normalised.

    If ``as_of`` is given, later alerts are dropped.
    """
    if as_of is not None:
        alerts = alerts.where(f"ts <= {instant(as_of)}")
    return alerts.where(IS_USABLE).withColumn("kind", F.expr(NORMALIZED_KIND))


def state_intervals(
    alerts: DataFrame, as_of: datetime | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Build a timeline of contiguous state intervals for each monitor and ``by`` group.

    ``seq`` identifies the alert that opened the interval. The last interval has a null ``stop_ts``.
    """
    runs = _build_timelines(alerts, as_of, by).runs("state", carried="start_ts")
    return runs.rows().selectExpr(
        *MONITOR_KEY, *by, "seq", "state", "start_ts", "next_run AS stop_ts"
    )


def pair_alerts(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Like ``state_intervals``, adding ``stop_seq`` to identify the alert that ended each period."""
    runs = _build_timelines(alerts, as_of).runs(
        "state", "struct(start_ts AS stop_ts, seq AS stop_seq)"
    )
    return runs.rows().selectExpr(
        *MONITOR_KEY, "seq", "state", "start_ts", "next_run.*"
    )


def state_periods(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Like ``state_intervals``, adding each period's next state and distinct alert count."""
    runs = (
        _build_timelines(alerts, as_of)
        .without_copies()
        .runs("state", "struct(start_ts, state)")
    )
    return runs.rows().selectExpr(
        *MONITOR_KEY,
        "seq",
        "state",
        "start_ts",
        "next_run.start_ts AS stop_ts",
        "next_run.state AS next_state",
        "run_length AS n_alerts",
    )


def close_open_intervals(intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Fill null ``stop_ts`` values with ``as_of``, leaving closed intervals unchanged."""
    return intervals.withColumn(
        "stop_ts", F.expr(f"coalesce(stop_ts, {instant(as_of)})")
    )


def build_histories(intervals: DataFrame, as_of: datetime, *states: str) -> DataFrame:
    """Return the periods in the given states, adding ``duration_min`` and an ``ongoing`` flag.

    Ongoing periods are closed at ``as_of``.
    """
    flagged = intervals.where(F.col("state").isin(*states)).selectExpr(
        "*", "stop_ts IS NULL AS ongoing"
    )
    return close_open_intervals(flagged, as_of).selectExpr(
        *intervals.columns, f"{DURATION_MIN} AS duration_min", "ongoing"
    )


def to_spans(periods: DataFrame) -> DataFrame:
    """Convert closed periods to analysis spans, with ``start`` and ``stop`` in epoch microseconds."""
    return periods.selectExpr(
        *MONITOR_KEY,
        "seq",
        "state",
        "unix_micros(start_ts) AS start",
        "unix_micros(stop_ts) AS stop",
    )


def _build_timelines(
    alerts: DataFrame, as_of: datetime | None, by: Sequence[str] = ()
) -> Sequences:
    state_events = filter_usable_alerts(alerts, as_of).selectExpr(
        *MONITOR_KEY, *by, "seq", f"{STATE_AFTER} AS state", "ts AS start_ts"
    )
    return Sequences.of(state_events, [*MONITOR_KEY, *by], ["start_ts", "seq"])
