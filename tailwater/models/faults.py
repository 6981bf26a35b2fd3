"""Anomaly scores for detecting dead, stuck, chattering and misplaced sensors.

Each score compares a monitor with its own history or with its peers, and is normalized so that 1
is the threshold for manual review:

``dead_score``
    Expected number of days with a discharge start since the monitor's last alert, based on its
    historical activity relative to its peers.
``stuck_score``
    How far an ongoing discharge exceeds the monitor's typical duration, or the fraction of its
    status polls that contradict its alert log.
``chatter_score``
    Starts per active day relative to the monitor's peers.
``position_score``
    Distance from the provider's other monitors. Set to 1 if the position is missing or invalid.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.plane import distance, has_position
from tailwater.functions.times import MINUTE, epoch_day, instant, to_micros
from tailwater.models.peers import PEER_GROUP_KEY, explode_peer_groups, with_peer_groups
from tailwater.operators.audit import reconcile_status
from tailwater.operators.periods import to_spans, close_open_intervals, state_intervals
from tailwater.operators.status import get_latest_positions
from tailwater.schemas import MONITOR_KEY
from tailwater.session import materialize, materialize_lookup
from tailwater.sources.tables import join_provider

# Thresholds at which each score reaches 1.
DEAD_MISSED_DAYS = 7
STUCK_STDDEVS = 4
CONTRADICTED_SHARE = 0.5
CHATTER_START_RATIO = 10
MISPLACED_SPREAD_RATIO = 8
# Lower bounds that prevent inflated scores for short or low-variance histories and tight clusters.
MIN_DEVIATION = 0.75
MIN_POLLS = 8
MIN_SPREAD_M = 1000

FAULT_BY_SCORE = {
    "dead_score": "dead",
    "stuck_score": "stuck",
    "chatter_score": "chattering",
    "position_score": "misplaced",
}


def score_monitors(alerts: DataFrame, status: DataFrame, as_of: datetime) -> DataFrame:
    """Return each monitor's scores, their maximum, and ``likely_fault`` if that is at least 1."""
    status = status.where(f"snapshot_ts <= {instant(as_of)}")
    positions = materialize(get_latest_positions(status))
    timeline = to_spans(close_open_intervals(state_intervals(alerts, as_of), as_of))
    monitor_stats = materialize(
        with_peer_groups(_activity_stats(timeline, as_of), positions)
    )
    score_structs = ", ".join(
        f"struct({score} AS score, '{name}' AS name)"
        for score, name in FAULT_BY_SCORE.items()
    )
    return (
        _compare_with_peers(monitor_stats)
        .join(_position_scores(positions), MONITOR_KEY, "full")
        .join(_contradiction_scores(status, alerts), MONITOR_KEY, "left")
        .selectExpr("*", "greatest(overrun, contradicted, 0) AS stuck_score")
        .fillna(0, list(FAULT_BY_SCORE))
        .selectExpr("*", f"greatest({score_structs}) AS worst")
        .selectExpr(
            *MONITOR_KEY,
            *FAULT_BY_SCORE,
            "worst.score AS fault_score",
            "IF(worst.score >= 1, worst.name, NULL) AS likely_fault",
        )
    )


def _activity_stats(timeline: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each monitor's date range, active days, log start rate and duration overrun."""
    log_duration = f"log1p((stop - start) / {MINUTE})"
    completed_filter = (
        f"FILTER (WHERE state = 'discharging' AND stop < {to_micros(as_of)})"
    )
    ongoing_filter = (
        f"FILTER (WHERE state = 'discharging' AND stop = {to_micros(as_of)})"
    )
    daily_stats = timeline.groupBy(
        *MONITOR_KEY, *aliased_exprs(day=epoch_day("start"))
    ).agg(
        *aliased_exprs(
            n_starts="count_if(state = 'discharging')",
            n_ended=f"count(*) {completed_filter}",
            lengths=f"sum({log_duration}) {completed_filter}",
            squares=f"sum(pow({log_duration}, 2)) {completed_filter}",
            running=f"max({log_duration}) {ongoing_filter}",
        )
    )
    mean = "try_divide(sum(lengths), sum(n_ended))"
    mean_square = "try_divide(sum(squares), sum(n_ended))"
    variance = f"greatest({mean_square} - pow({mean}, 2), {MIN_DEVIATION**2})"
    return daily_stats.groupBy(*MONITOR_KEY).agg(
        *aliased_exprs(
            first_day="min(day)",
            last_day="max(day)",
            active_days="collect_list(IF(n_starts > 0, day, NULL))",
            busyness="ln(try_divide(sum(n_starts), count_if(n_starts > 0)))",
            overrun=f"(max(running) - {mean}) / sqrt({variance}) / {STUCK_STDDEVS}",
        )
    )


def _compare_with_peers(monitor_stats: DataFrame) -> DataFrame:
    members = explode_peer_groups(monitor_stats)
    peer_medians = members.groupBy(*PEER_GROUP_KEY).agg(
        *aliased_exprs(usual_busyness="percentile_approx(busyness, 0.5)")
    )
    daily_active_counts = materialize_lookup(
        members.selectExpr(*PEER_GROUP_KEY, "explode(active_days) AS day")
        .groupBy(*PEER_GROUP_KEY, "day")
        .count()
    )
    # Scale later peer activity by the monitor-to-peer ratio of active days while it was reporting.
    missed_days = (
        "n_active / greatest(peers_meanwhile - n_active, n_active, 1) * peers_since"
    )
    log_start_ratio = "busyness - usual_busyness"
    return (
        members.selectExpr("*", "size(active_days) AS n_active")
        .join(daily_active_counts, PEER_GROUP_KEY, "left")
        .groupBy(
            *PEER_GROUP_KEY, "monitor_id", "weight", "n_active", "busyness", "overrun"
        )
        .agg(
            *aliased_exprs(
                peers_meanwhile="sum(IF(day BETWEEN first_day AND last_day, count, 0))",
                peers_since="sum(IF(day > last_day, count, 0))",
            )
        )
        .join(materialize_lookup(peer_medians), PEER_GROUP_KEY)
        .groupBy(*MONITOR_KEY, "overrun")
        .agg(
            *aliased_exprs(
                missed=f"sum(weight * {missed_days})",
                busier=f"sum(weight * ({log_start_ratio}))",
            )
        )
        .selectExpr(
            *MONITOR_KEY,
            "overrun",
            f"IF(overrun IS NULL, missed / {DEAD_MISSED_DAYS}, 0) AS dead_score",
            f"greatest(busier, 0) / ln({CHATTER_START_RATIO}) AS chatter_score",
        )
    )


def _contradiction_scores(status: DataFrame, alerts: DataFrame) -> DataFrame:
    n_contradicted = "sum(IF(reported_state = logged_state, 0, n_reports))"
    contradiction_rate = f"{n_contradicted} / greatest(sum(n_reports), {MIN_POLLS})"
    return (
        reconcile_status(status, alerts)
        .where("reported_state != 'unknown' AND logged_state != 'none'")
        .groupBy(*MONITOR_KEY)
        .agg(
            *aliased_exprs(contradicted=f"{contradiction_rate} / {CONTRADICTED_SHARE}")
        )
    )


def _position_scores(positions: DataFrame) -> DataFrame:
    quartile_exprs = {
        f"q{axis}": f"percentile_approx({axis}, array(0.25, 0.5, 0.75))"
        for axis in "xy"
    }
    quartiles = (
        positions.where(has_position())
        .groupBy("provider")
        .agg(*aliased_exprs(**quartile_exprs))
    )
    spread = f"greatest({distance('qx[0]', 'qy[0]', 'qx[2]', 'qy[2]')}, {MIN_SPREAD_M})"
    distance_score = f"log1p({distance('x', 'y', 'qx[1]', 'qy[1]')} / {spread}) / log1p({MISPLACED_SPREAD_RATIO})"
    return join_provider(positions, quartiles, "left").selectExpr(
        *MONITOR_KEY, f"IF({has_position()}, {distance_score}, 1) AS position_score"
    )
