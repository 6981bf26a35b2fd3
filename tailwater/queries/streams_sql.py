"""DuckDB SQL reference queries for the final results of ``queries.streams``."""

from tailwater.queries.inputs_sql import (
    ALL_ALERTS,
    DRAINAGE,
    MAX_TIMESTAMP,
    FEATURES,
    FEED_LINES,
    INTERVALS,
    LAST_POSITIONS,
    SCENARIO_SOURCES,
    TRACE,
    build_grid_join,
    build_snapshot_ctes,
    build_query,
    micros_to_timestamp,
)

STREAM_REFRESH_IMPACT = build_query(
    build_snapshot_ctes(MAX_TIMESTAMP),
    SCENARIO_SOURCES,
    TRACE,
    DRAINAGE,
    """SELECT provider, layer AS scenario, node_id, snapshot_ts, n_upstream,
           n_upstream * 1e6 / upstream_m2 AS per_km2
    FROM impacted JOIN drained USING (provider, node_id) JOIN polls USING (provider)""",
)

STREAM_INGEST_STATUS_FEEDS = build_query(
    FEED_LINES,
    """SELECT provider, snapshot_ts, count(*) AS n_lines, count(fault) AS n_rejected,
           count(*) FILTER (reason = 'superseded') AS n_superseded,
           count(*) FILTER (reason IS NULL AND state = 'discharging') AS n_discharging,
           count(*) FILTER (reason IS NULL AND state = 'idle') AS n_idle,
           count(*) FILTER (reason IS NULL AND state = 'offline') AS n_offline
    FROM feed_lines GROUP BY ALL""",
)

STREAM_FEED_GAPS = build_query(
    """seen AS (
        SELECT provider, monitor_id, snapshot_ts AS last_seen, max(snapshot_ts) OVER () AS newest,
               lead(snapshot_ts) OVER (PARTITION BY provider, monitor_id ORDER BY snapshot_ts)
                   AS back_at
        FROM monitor_status WHERE monitor_id IS NOT NULL)""",
    """SELECT provider, monitor_id, last_seen, back_at,
           (epoch_us(coalesce(back_at, newest)) - epoch_us(last_seen)) / 6e7 AS gap_min
    FROM seen WHERE gap_min > 40""",
)

STREAM_DISCHARGE_HISTORY = build_query(
    ALL_ALERTS,
    INTERVALS,
    """SELECT *, (epoch_us(stop_ts) - epoch_us(start_ts)) / 6e7 AS duration_min
    FROM intervals WHERE state != 'idle'""",
)

STREAM_MONITOR_STATE = build_query(
    ALL_ALERTS,
    """SELECT provider, monitor_id, last(state ORDER BY ts, seq) AS state,
           last(seq ORDER BY ts, seq) AS last_seq, max(ts) AS last_ts,
           max(ts) FILTER (kind = 'start') AS last_start_ts,
           max(ts) FILTER (kind = 'stop') AS last_stop_ts
    FROM alerts GROUP BY provider, monitor_id""",
)

STREAM_ALERT_COUNTS = build_query(
    ALL_ALERTS,
    f"""SELECT provider, {micros_to_timestamp("epoch_us(ts) // 900000000 * 900000000")} AS window_start,
           count(*) FILTER (kind = 'start') AS n_starts, count(*) FILTER (kind = 'stop') AS n_stops,
           count(*) FILTER (kind = 'offline_start') AS n_offline_starts,
           count(*) FILTER (kind = 'offline_stop') AS n_offline_stops
    FROM (SELECT DISTINCT provider, monitor_id, ts, kind FROM alerts) GROUP BY ALL""",
)

STREAM_RECENT_DISCHARGERS = build_query(
    ALL_ALERTS,
    f"""SELECT provider, {micros_to_timestamp("step * 21600000000")} AS window_start,
           sum(n)::BIGINT AS n_starts, count(*) AS n_monitors, max(n) AS max_starts
    FROM (SELECT provider, monitor_id, epoch_us(ts) // 21600000000 - back AS step, count(*) AS n
          FROM alerts, range(8) earlier(back) WHERE kind = 'start' GROUP BY ALL)
    GROUP BY provider, step""",
)

STREAM_CHATTER_BURSTS = build_query(
    ALL_ALERTS,
    """numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (
            PARTITION BY provider, monitor_id ORDER BY ts, seq) AS burst
        FROM (SELECT *, ts > INTERVAL 10 MINUTE + lag(ts) OVER (
                  PARTITION BY provider, monitor_id ORDER BY ts, seq) AS opens FROM alerts))""",
    """SELECT provider, monitor_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_alerts,
           count(*) FILTER (kind = 'start') AS n_starts
    FROM numbered GROUP BY provider, monitor_id, burst HAVING count(*) >= 10""",
)

STREAM_SITE_WARNINGS = build_query(
    ALL_ALERTS,
    LAST_POSITIONS,
    TRACE,
    FEATURES,
    f"""SELECT collection_id, feature_idx, count(*) AS n_warnings,
           count(DISTINCT monitor_id) AS n_monitors, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({build_grid_join("sites")}) JOIN trace USING (provider, node_id)
    JOIN alerts USING (provider, monitor_id)
    WHERE kind = 'start' AND distance_m <= 2000 GROUP BY ALL""",
)

STREAM_START_CONFIRMATION = build_query(
    ALL_ALERTS,
    """SELECT provider, monitor_id, seq, ts, min(snapshot_ts) AS confirmed_ts,
           (epoch_us(min(snapshot_ts)) - epoch_us(ts)) / 6e7 AS delay_min
    FROM alerts JOIN monitor_status s USING (provider, monitor_id)
    WHERE kind = 'start' AND lower(trim(s.state)) = 'discharging'
      AND snapshot_ts BETWEEN ts AND ts + INTERVAL 30 MINUTE
    GROUP BY provider, monitor_id, seq, ts""",
)
