"""DuckDB SQL reference queries that reproduce the exact results of ``queries.history``."""

from tailwater.queries.inputs_sql import (
    ALL_ALERTS,
    AS_OF,
    DRAINAGE,
    LAST_POSITIONS,
    PERIODS,
    TRACE,
    build_alerts_cte,
    micros_to_date,
    build_query,
    micros_to_timestamp,
)

DAY = 86_400_000_000

DAY_PIECES = f"""
pieces AS (
    SELECT provider, monitor_id, day, greatest(t0, day) AS t0, least(t1, day + {DAY}) AS t1
    FROM (SELECT *, unnest(range(t0 // {DAY} * {DAY}, t1, {DAY})) AS day
          FROM discharges WHERE t1 > t0))"""

NEIGHBOURS = """
located AS (SELECT * FROM sources WHERE x > 0 AND y > 0 AND isfinite(x + y)),
neighbours AS (
    SELECT provider, a.monitor_id, b.monitor_id AS other,
           sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance_m
    FROM located a JOIN located b USING (provider)
    WHERE a.monitor_id != b.monitor_id AND distance_m <= 250),
shared AS (
    SELECT p.*, other, distance_m, greatest(p.t0, d.t0) AS s0, least(p.t1, d.t1) AS s1
    FROM periods p JOIN neighbours USING (provider, monitor_id)
    JOIN discharges d ON d.provider = p.provider AND d.monitor_id = other
    WHERE p.state != 'idle' AND s0 < s1)"""

STATE_PERIODS = build_query(
    build_alerts_cte(AS_OF),
    """numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY provider, monitor_id ORDER BY ts, seq) AS n
        FROM (SELECT *, state IS DISTINCT FROM lag(state) OVER (
                  PARTITION BY provider, monitor_id ORDER BY ts, seq) AS opens FROM alerts))""",
    """SELECT provider, monitor_id, seq, state, start_ts, lead(start_ts) OVER w AS stop_ts,
           lead(state) OVER w AS next_state, n_alerts
    FROM (SELECT provider, monitor_id, n, state, first(seq ORDER BY ts, seq) AS seq,
                 min(ts) AS start_ts, count(*) AS n_alerts
          FROM numbered GROUP BY provider, monitor_id, n, state)
    WINDOW w AS (PARTITION BY provider, monitor_id ORDER BY n)""",
)

AUDIT_ALERT_LOG = build_query(
    ALL_ALERTS,
    """judged AS (
        SELECT *, lag(kind, 1, '') OVER (PARTITION BY provider, monitor_id ORDER BY ts, seq) AS was,
               max(ts) OVER (PARTITION BY provider, monitor_id ORDER BY seq) AS newest_so_far
        FROM alerts),
    sizes AS (
        SELECT provider, count(*) AS n_rows, count(DISTINCT seq) AS n_distinct
        FROM monitor_alerts GROUP BY provider)""",
    """SELECT provider, n_rows, n_rows - n_distinct AS n_replayed,
           n_distinct - count(seq) AS n_unusable,
           count(*) FILTER (received_ts > ts + INTERVAL 1 HOUR) AS n_late,
           count(*) FILTER (ts > received_ts) AS n_ahead,
           count(*) FILTER (newest_so_far > ts) AS n_out_of_order,
           count(*) FILTER (kind = was) AS n_restated,
           count(*) FILTER (kind = 'stop' AND was NOT IN ('start', 'stop') OR kind = 'offline_stop'
                            AND was NOT IN ('offline_start', 'offline_stop')) AS n_orphan_stops
    FROM sizes LEFT JOIN judged USING (provider) GROUP BY provider, n_rows, n_distinct""",
)

UPSERT_DISCHARGE_HISTORY = build_query(
    build_alerts_cte(AS_OF),
    """batches(batch_no, until) AS (
        VALUES (1, TIMESTAMPTZ '2024-01-01 00:00:00+00'), (2, TIMESTAMPTZ '2024-01-29 00:00:00+00'),
               (3, TIMESTAMPTZ '2024-01-30 18:00:00+00'), (4, TIMESTAMPTZ 'infinity')),
    rebuilt AS (
        SELECT batch_no, provider, monitor_id, seq, ts AS start_ts,
               lead(ts) OVER (PARTITION BY batch_no, provider, monitor_id ORDER BY ts, seq)
                   AS stop_ts
        FROM (SELECT * FROM alerts JOIN batches ON received_ts < until
              QUALIFY state IS DISTINCT FROM lag(state) OVER (
                  PARTITION BY batch_no, provider, monitor_id ORDER BY ts, seq))
        QUALIFY state = 'discharging')""",
    """SELECT batch_no, provider, monitor_id, seq,
           CASE WHEN a.start_ts IS NULL THEN 'insert' WHEN b.start_ts IS NULL THEN 'delete'
                ELSE 'update' END AS change_kind,
           coalesce(b.start_ts, a.start_ts) AS start_ts,
           CASE WHEN b.start_ts IS NULL THEN a.stop_ts ELSE b.stop_ts END AS stop_ts
    FROM (SELECT * REPLACE (batch_no + 1 AS batch_no) FROM rebuilt WHERE batch_no < 4) a
    FULL JOIN rebuilt b USING (batch_no, provider, monitor_id, seq)
    WHERE a.start_ts IS DISTINCT FROM b.start_ts OR a.stop_ts IS DISTINCT FROM b.stop_ts""",
)

MONITOR_ANNUAL_SUMMARY = build_query(
    PERIODS,
    f"""yearly AS (
        SELECT *, least(t1, epoch_us(make_date(utc_year + 1, 1, 1)))
                  - greatest(t0, epoch_us(make_date(utc_year, 1, 1))) AS inside
        FROM (SELECT *, unnest(range(year({micros_to_date("t0")}), year({micros_to_date("t1")}) + 1)) AS utc_year
              FROM periods))""",
    f"""SELECT provider, monitor_id, utc_year::INT AS utc_year,
           count(*) FILTER (state = 'discharging' AND year({micros_to_date("t0")}) = utc_year)
               AS n_discharges,
           sum(inside) / 3.6e9 AS observed_hours,
           sum(inside * (state = 'discharging')::INT) / 3.6e9 AS discharge_hours,
           sum(inside * (state = 'offline')::INT) / 3.6e9 AS offline_hours,
           sum(inside * (state != 'offline')::INT) / sum(inside) AS working_share
    FROM yearly GROUP BY provider, monitor_id, utc_year HAVING sum(inside) > 0""",
)

DAILY_DISCHARGE_HOURS = build_query(
    PERIODS,
    DAY_PIECES,
    f"""calendar AS (
        SELECT provider, unnest(range(min(t0) // {DAY} * {DAY}, epoch_us({AS_OF}), {DAY})) AS day
        FROM discharges GROUP BY provider),
    totals AS (
        SELECT provider, day, sum(t1 - t0) AS time, count(DISTINCT monitor_id) AS n_monitors
        FROM pieces GROUP BY ALL),
    peaks AS (
        SELECT provider, day, moment, count(*) AS running
        FROM (SELECT DISTINCT provider, day, t0 AS moment FROM pieces)
        JOIN pieces USING (provider, day) WHERE t0 <= moment AND moment < t1
        GROUP BY provider, day, moment
        QUALIFY row_number() OVER (
            PARTITION BY provider, day ORDER BY running DESC, moment) = 1)""",
    f"""SELECT provider, {micros_to_date("day")} AS utc_day, coalesce(time, 0) / 3.6e9 AS discharge_hours,
           coalesce(n_monitors, 0) AS n_monitors,
           sum(coalesce(time, 0)) OVER (PARTITION BY provider ORDER BY day ROWS 6 PRECEDING) / 3.6e9
               AS hours_7d,
           coalesce(running, 0) AS peak_concurrent, {micros_to_timestamp("moment")} AS peak_ts
    FROM calendar LEFT JOIN totals USING (provider, day) LEFT JOIN peaks USING (provider, day)""",
)

DISCHARGE_CUBE = build_query(
    PERIODS,
    f"""facts AS (
        SELECT provider AS owner, (provider, monitor_id) AS monitor, (t1 - t0) / 6e7 AS minutes,
               strftime({micros_to_date("t0")}, '%Y-%m') AS month,
               CASE WHEN minutes < 15 THEN 'short' WHEN minutes >= 720 THEN 'long'
                    ELSE 'medium' END AS length
        FROM discharges)""",
    """SELECT coalesce(owner, 'all') AS provider, coalesce(month, 'all') AS utc_month,
           coalesce(length, 'all') AS band, count(*) AS n_discharges,
           count(DISTINCT monitor) AS n_monitors, sum(minutes) / 60 AS discharge_hours,
           median(minutes) AS median_min
    FROM facts GROUP BY CUBE (owner, month, length) HAVING count(*) > 0""",
)

TOP_DISCHARGERS = build_query(
    PERIODS,
    f"""ranked AS (
        SELECT *, row_number() OVER (whole ORDER BY time DESC, monitor_id)::INT AS monitor_rank,
               time / nullif(sum(time) OVER whole, 0) AS time_share
        FROM (SELECT provider, date_trunc('month', {micros_to_date("t0")})::DATE AS month_start, monitor_id,
                     sum(t1 - t0) AS time FROM discharges GROUP BY ALL)
        WINDOW whole AS (PARTITION BY provider, month_start))""",
    """SELECT a.provider, a.month_start, a.monitor_rank, a.monitor_id,
           a.time / 3.6e9 AS discharge_hours, a.time_share, b.monitor_rank AS previous_rank
    FROM ranked a LEFT JOIN ranked b ON a.provider = b.provider AND a.monitor_id = b.monitor_id
                                    AND a.month_start = b.month_start + INTERVAL 1 MONTH
    WHERE a.monitor_rank <= 10""",
)

WARNING_SPELLS = build_query(
    PERIODS,
    f"""numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (
            PARTITION BY provider, monitor_id ORDER BY t0, seq) AS spell
        FROM (SELECT *, t0 - lag(t1) OVER (
                  PARTITION BY provider, monitor_id ORDER BY t0, seq) > {2 * DAY} AS opens
              FROM discharges))""",
    f"""SELECT provider, monitor_id, min(start_ts) AS start_ts,
           {micros_to_timestamp("max(t1)")} AS last_stop_ts,
           least({micros_to_timestamp(f"max(t1) + {2 * DAY}")}, {AS_OF}) AS shown_until,
           count(*) AS n_discharges, sum(t1 - t0) / 3.6e9 AS discharge_hours
    FROM numbered GROUP BY provider, monitor_id, spell""",
)

SPILL_BLOCK_COUNTS = build_query(
    PERIODS,
    f"""wet AS (SELECT * FROM discharges WHERE t1 > t0),
    blocks(provider, monitor_id, b0, b1) AS (
        SELECT provider, monitor_id, min(t0), min(t0) + {DAY // 2} FROM wet GROUP BY ALL
        UNION ALL
        SELECT provider, monitor_id,
               CASE WHEN min(t0) < b1 + {DAY} THEN b1 ELSE min(t0) END,
               CASE WHEN min(t0) < b1 + {DAY} THEN b1 + {DAY} ELSE min(t0) + {DAY // 2} END
        FROM blocks JOIN wet USING (provider, monitor_id) WHERE t1 > b1
        GROUP BY provider, monitor_id, b1)""",
    f"""SELECT provider, monitor_id, year({micros_to_date("b0")})::INT AS utc_year, count(*) AS n_spills,
           count(*) FILTER (b1 - b0 < {DAY}) AS n_sequences
    FROM blocks GROUP BY ALL""",
)

DAILY_IMPACT_FROM_HISTORY = build_query(
    PERIODS,
    DAY_PIECES,
    LAST_POSITIONS,
    TRACE,
    f"""SELECT provider, {micros_to_date("day")} AS utc_day, sum(n_here)::BIGINT AS n_monitors,
           count(*) AS n_cells, sum(step_m) / 1000 AS length_km, max(n_above) AS max_upstream
    FROM (SELECT provider, day, node_id, count(*) AS n_above, count(*) FILTER (hop = 0) AS n_here
          FROM (SELECT DISTINCT provider, monitor_id, day FROM pieces)
          JOIN trace USING (provider, monitor_id) GROUP BY ALL)
    JOIN nodes USING (provider, node_id) GROUP BY provider, day""",
)

UPSTREAM_DISCHARGE_HOURS = build_query(
    PERIODS,
    LAST_POSITIONS,
    TRACE,
    DRAINAGE,
    """SELECT provider, node_id, count(DISTINCT monitor_id) AS n_monitors, count(*) AS n_discharges,
           sum(t1 - t0) / 3.6e9 AS discharge_hours,
           sum(t1 - t0) / 3.6e3 / upstream_m2 AS hours_per_km2
    FROM discharges JOIN trace USING (provider, monitor_id) JOIN drained USING (provider, node_id)
    GROUP BY provider, node_id, upstream_m2""",
)

RIVER_EXPOSURE_HOURS = build_query(
    PERIODS,
    LAST_POSITIONS,
    TRACE,
    """flagged AS (
        SELECT provider, node_id, t0, t1,
               t0 > max(t1) OVER (PARTITION BY provider, node_id ORDER BY t0
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
        FROM discharges JOIN trace USING (provider, monitor_id) WHERE t1 > t0),
    spells AS (
        SELECT provider, node_id, spell, (max(t1) - min(t0)) / 3.6e9 AS hours
        FROM (SELECT *, count(*) FILTER (opens) OVER (
                  PARTITION BY provider, node_id ORDER BY t0) AS spell FROM flagged)
        GROUP BY ALL)""",
    """SELECT provider, node_id, count(*) AS n_spells, sum(hours) AS exposed_hours,
           max(hours) AS longest_hours
    FROM spells GROUP BY ALL""",
)

ISOLATED_DISCHARGES = build_query(
    PERIODS,
    LAST_POSITIONS,
    TRACE,
    DRAINAGE,
    """members AS (
        SELECT provider, monitor_id, outlet_id,
               count(*) OVER (PARTITION BY provider, outlet_id) AS n_monitors
        FROM placed JOIN basins USING (provider, node_id)
        SEMI JOIN alerts USING (provider, monitor_id)),
    in_basins AS (SELECT * FROM discharges JOIN members USING (provider, monitor_id))""",
    f"""SELECT provider, monitor_id, seq, start_ts, (t1 - t0) / 6e7 AS duration_min, outlet_id,
           n_monitors
    FROM in_basins d
    WHERE n_monitors >= 5 AND duration_min >= 30 AND NOT EXISTS (
        FROM in_basins o
        WHERE o.provider = d.provider AND o.outlet_id = d.outlet_id
          AND o.monitor_id != d.monitor_id AND abs(o.t0 - d.t0) <= {DAY})""",
)

OUTAGES_DURING_NEARBY_DISCHARGE = build_query(
    PERIODS,
    LAST_POSITIONS,
    NEIGHBOURS,
    """steps AS (
        SELECT *, sum(change) OVER w AS running, lead(moment) OVER w - moment AS lasts
        FROM (SELECT *, unnest([s0, s1]) AS moment, unnest([1, -1]) AS change
              FROM shared WHERE state = 'offline')
        WINDOW w AS (PARTITION BY provider, monitor_id, seq ORDER BY moment))""",
    """SELECT provider, monitor_id, seq, start_ts, (t1 - t0) / 3.6e9 AS outage_hours,
           count(DISTINCT other) AS n_neighbours,
           sum(lasts) FILTER (running > 0) / 3.6e9 AS suspect_hours
    FROM steps GROUP BY provider, monitor_id, seq, start_ts, t0, t1""",
)

CO_DISCHARGING_NEIGHBOURS = build_query(
    PERIODS,
    LAST_POSITIONS,
    NEIGHBOURS,
    "totals AS (SELECT provider, monitor_id, sum(t1 - t0) AS time FROM discharges GROUP BY ALL)",
    """SELECT s.provider, s.monitor_id AS monitor_a, other AS monitor_b, distance_m,
           sum(s1 - s0) / 3.6e9 AS both_hours,
           sum(s1 - s0) / (a.time + b.time - sum(s1 - s0)) AS overlap_share
    FROM shared s JOIN totals a USING (provider, monitor_id)
    JOIN totals b ON b.provider = s.provider AND b.monitor_id = other
    WHERE state = 'discharging' AND s.monitor_id < other
    GROUP BY s.provider, s.monitor_id, other, distance_m, a.time, b.time""",
)
