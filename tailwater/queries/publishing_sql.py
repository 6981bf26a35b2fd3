"""DuckDB SQL reference queries for the results of ``queries.publishing``."""

from tailwater.queries.inputs_sql import (
    ALL_ALERTS,
    AS_OF,
    DRAINAGE,
    FEED_LINES,
    FETCHED_ALERTS,
    PERIODS,
    REACHES,
    RECENT_SOURCES,
    REPORTS,
    SCENARIO_SOURCES,
    SCENARIOS,
    SNAPSHOT,
    TRACE,
    build_wgs84_ctes,
    build_query,
)

CENTRES = f"""{build_wgs84_ctes("SELECT cx AS x, cy AS y FROM impacted")},
centres AS (SELECT provider, node_id, lon, lat FROM nodes JOIN wgs84 ON x = cx AND y = cy)"""

POINTS = """
points AS (
    SELECT provider, scenario, node_id, snapshot_ts, upstream_m2, count(*) AS n_upstream,
           count(*) * 1e6 / upstream_m2 AS per_km2, string_agg(label, '|' ORDER BY label) AS labels
    FROM trace JOIN drained USING (provider, node_id)
    GROUP BY provider, scenario, node_id, snapshot_ts, upstream_m2)"""

POINT_COUNTS = """
point_counts AS (
    SELECT provider, layer, count(*) AS n_points, max(n_upstream) AS max_upstream
    FROM impacted GROUP BY ALL)"""

REFRESH_ALL_PROVIDERS = build_query(
    SNAPSHOT,
    SCENARIO_SOURCES,
    TRACE,
    REACHES,
    POINT_COUNTS,
    """SELECT provider, layer AS scenario, coalesce(n_points, 0) AS n_points,
           coalesce(max_upstream, 0) AS max_upstream, coalesce(n_reaches, 0) AS n_reaches,
           coalesce(n_vertices, 0) AS n_vertices,
           strftime(timezone('UTC', snapshot_ts), '%Y-%m-%dT%H:%M:%S') AS updated_at,
           CASE WHEN NOT EXISTS (FROM providers ANTI JOIN polls USING (provider))
                THEN '2024-01-31T00:00:00' END AS global_updated_at
    FROM (SELECT *, scenario AS layer FROM polls, scenarios)
    LEFT JOIN point_counts USING (provider, layer)
    LEFT JOIN (SELECT provider, layer, count(DISTINCT reach_id) AS n_reaches, count(*) AS n_vertices
               FROM vertices GROUP BY ALL) USING (provider, layer)""",
)

PUBLISH_IMPACT_POINTS = build_query(
    SNAPSHOT,
    SCENARIO_SOURCES,
    TRACE,
    DRAINAGE,
    CENTRES,
    POINTS,
    """SELECT provider, scenario, node_id, lon, lat, n_upstream, upstream_m2, per_km2, labels
    FROM points JOIN centres USING (provider, node_id)""",
)

PUBLISH_IMPACTED_REACHES = build_query(
    SNAPSHOT,
    SCENARIO_SOURCES,
    TRACE,
    REACHES,
    CENTRES,
    """SELECT provider, layer AS scenario, reach_id, pos, node_id, lon, lat
    FROM vertices JOIN centres USING (provider, node_id)""",
)

HISTORY = f"""
    SELECT provider, monitor_id, seq, start_ts, coalesce(stop_ts, {AS_OF}) AS stop_ts,
           (t1 - t0) / 6e7 AS duration_min, periods.stop_ts IS NULL AS ongoing
    FROM periods"""
PUBLISH_DISCHARGE_HISTORY = build_query(
    PERIODS, f"{HISTORY} WHERE state = 'discharging'"
)
PUBLISH_OFFLINE_HISTORY = build_query(PERIODS, f"{HISTORY} WHERE state = 'offline'")

REFRESH_LEGACY_PROVIDER = build_query(
    SNAPSHOT,
    RECENT_SOURCES,
    TRACE,
    REACHES,
    PERIODS,
    """items(provider, product, amount) AS (
        SELECT provider, unnest(['now', 'past']), count(*)::DOUBLE
        FROM vertices GROUP BY provider, reach_id
        UNION ALL SELECT provider, 'info_now', n_upstream FROM impacted
        UNION ALL SELECT provider, 'up_to_now', (t1 - t0) / 6e7 FROM discharges
        UNION ALL SELECT provider, 'up_to_now_offline', (t1 - t0) / 6e7
                  FROM periods WHERE state = 'offline')""",
    """SELECT product, count(amount) AS n_items, coalesce(sum(amount), 0) AS total,
           CASE product WHEN 'past' THEN '240131_000000' ELSE '2024-01-31T00:00:00' END AS stamp
    FROM (SELECT 'avenmere' AS provider,
                 unnest(['now', 'past', 'info_now', 'up_to_now', 'up_to_now_offline']) AS product)
    LEFT JOIN items USING (provider, product) GROUP BY product""",
)

REFRESH_FROM_LANDED_FEEDS = build_query(
    FEED_LINES,
    """snapshot AS (
        SELECT *, coalesce(name, permit, monitor_id) AS label, state = 'discharging' AS is_current,
               last_discharge_stop >= snapshot_ts - INTERVAL 48 HOUR AS is_recent
        FROM feed_lines WHERE reason IS NULL
        QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY provider))""",
    SCENARIO_SOURCES,
    TRACE,
    DRAINAGE,
    POINTS,
    "SELECT provider, scenario, node_id, snapshot_ts, n_upstream, per_km2, labels FROM points",
)

REFRESH_RESUME_AFTER_STOP = build_query(
    REPORTS,
    f"""phases(layer, global_ts) AS (
        VALUES ('stopped', TIMESTAMPTZ '2024-01-30 12:00:00+00'), ('resumed', {AS_OF})),
    shown AS (
        SELECT layer, global_ts, provider, max(snapshot_ts) AS snapshot_ts
        FROM monitor_status, phases
        WHERE snapshot_ts <= CASE WHEN provider < 'e' THEN {AS_OF} ELSE global_ts END GROUP BY ALL),
    sources AS (SELECT * FROM reports JOIN shown USING (provider, snapshot_ts) WHERE is_recent)""",
    TRACE,
    POINT_COUNTS,
    """SELECT layer AS phase, provider, snapshot_ts, coalesce(n_points, 0) AS n_points,
           coalesce(max_upstream, 0) AS max_upstream, global_ts
    FROM shown LEFT JOIN point_counts USING (provider, layer)""",
)

REPLACE_LATEST_IMPACT = build_query(
    REPORTS,
    f"""runs(run_no, run_ts) AS (
        VALUES (1, TIMESTAMPTZ '2024-01-30 17:00:00+00'), (2, {AS_OF}), (3, {AS_OF}),
               (4, TIMESTAMPTZ '2024-01-30 12:00:00+00')),
    shown AS (
        SELECT layer, provider, max(snapshot_ts) AS snapshot_ts
        FROM monitor_status,
             (SELECT run_no AS layer, max(run_ts) OVER (ORDER BY run_no) AS newest_run FROM runs)
        WHERE snapshot_ts <= newest_run GROUP BY ALL),
    sources AS (SELECT * FROM reports JOIN shown USING (provider, snapshot_ts) WHERE is_current)""",
    TRACE,
    POINT_COUNTS,
    """SELECT layer AS run_no, provider, snapshot_ts, coalesce(n_points, 0) AS n_points,
           coalesce(max_upstream, 0) AS max_upstream
    FROM shown LEFT JOIN point_counts USING (provider, layer)""",
)

ARCHIVE_REACHES = build_query(
    REPORTS,
    "sources AS (SELECT provider, snapshot_ts AS layer, x, y FROM reports WHERE is_recent)",
    TRACE,
    REACHES,
    """SELECT provider, layer AS snapshot_ts,
           strftime(timezone('UTC', layer), '%y%m%d_%H%M%S') AS stamp,
           count(DISTINCT reach_id) AS n_reaches, count(pos) AS n_vertices,
           coalesce(max(along_m), 0) AS longest_m
    FROM (SELECT DISTINCT provider, snapshot_ts AS layer FROM monitor_status)
    LEFT JOIN vertices USING (provider, layer) GROUP BY provider, layer""",
)

PUBLISH_MAP_SITE = build_query(
    REPORTS,
    SCENARIOS,
    f"""runs(run_no, run_ts) AS (VALUES (1, TIMESTAMPTZ '2024-01-30 12:00:00+00'), (2, {AS_OF})),
    shown AS (
        SELECT run_no, provider, max(snapshot_ts) AS snapshot_ts
        FROM monitor_status, runs WHERE snapshot_ts <= run_ts GROUP BY ALL),
    layers AS (
        SELECT *, run_no || scenario AS layer, provider || '/' || provider AS stem
        FROM shown, scenarios),
    sources AS (
        SELECT * FROM reports JOIN layers USING (provider, snapshot_ts)
        WHERE is_current OR is_recent AND scenario = 'incl_48hrs')""",
    TRACE,
    REACHES,
    """files(run_no, name, n_items, n_positions, ts) AS (
        SELECT run_no, stem || '_now_' || scenario || '.geojson',
               count(DISTINCT reach_id), count(pos), NULL::TIMESTAMPTZ
        FROM layers LEFT JOIN vertices USING (provider, layer) GROUP BY 1, 2
        UNION ALL
        SELECT run_no, stem || '_info_now_' || scenario || '.geojson',
               count(node_id), count(node_id), NULL
        FROM layers LEFT JOIN impacted USING (provider, layer) GROUP BY 1, 2
        UNION ALL
        SELECT DISTINCT run_no, stem || '_timestamp.txt', NULL, NULL, snapshot_ts FROM layers
        UNION ALL
        SELECT run_no, 'global_timestamp.txt', NULL, NULL, max(run_ts)
        FROM runs LEFT JOIN shown USING (run_no)
        GROUP BY run_no HAVING count(provider) = (SELECT count(*) FROM providers))""",
    """SELECT run_no, 'downstream_impact/' || name AS path, n_items, n_positions,
           strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S') AS stamp
    FROM files""",
)

REPLAY_MAP_ARCHIVE = build_query(
    REPORTS,
    "sources AS (SELECT provider, snapshot_ts AS layer, x, y FROM reports WHERE is_recent)",
    TRACE,
    REACHES,
    CENTRES,
    """frames AS (
        SELECT provider, frame_ts,
               (SELECT max(snapshot_ts) FROM monitor_status s WHERE s.provider = p.provider
                    AND snapshot_ts < frame_ts + INTERVAL 1 SECOND) AS layer
        FROM providers p, generate_series(TIMESTAMPTZ '2024-01-30 00:00:00+00',
            TIMESTAMPTZ '2024-01-31 00:30:00+00', INTERVAL 15 MINUTE) AS times(frame_ts))""",
    """SELECT provider, frame_ts,
           provider || strftime(timezone('UTC', layer), '/past/%y%m%d_%H%M%S.geojson') AS path,
           epoch_us(frame_ts) // 1000000 - epoch_us(layer) // 1000000 AS age_s,
           IF(layer IS NULL, NULL, count(DISTINCT reach_id)) AS n_lines,
           IF(layer IS NULL, NULL, count(pos)) AS n_vertices,
           min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
    FROM frames
    LEFT JOIN vertices USING (provider, layer) LEFT JOIN centres USING (provider, node_id)
    GROUP BY provider, frame_ts, layer""",
)

PAGES_AS_OF = "TIMESTAMPTZ '2024-01-31 01:30:00+00'"
REFRESH_HISTORY_FROM_PAGES = build_query(
    FETCHED_ALERTS,
    ALL_ALERTS,
    f"""merged AS (
        SELECT provider, monitor_id, ts, kind, false AS is_added, seq FROM alerts
        UNION ALL
        SELECT provider, monitor_id, ts, kind, true,
               list_position(['start', 'offline_start', 'stop', 'offline_stop'], kind)
        FROM fetched ANTI JOIN alerts USING (provider, monitor_id, ts, kind)),
    turns AS (
        SELECT * FROM merged WHERE ts <= {PAGES_AS_OF}
        QUALIFY kind IS DISTINCT FROM
            lag(kind) OVER (PARTITION BY provider, monitor_id ORDER BY ts, is_added, seq)),
    paired AS (
        SELECT *, lead(ts) OVER w AS ended_at, lead(is_added, 1, false) OVER w AS ended_by_added
        FROM turns WINDOW w AS (PARTITION BY provider, monitor_id ORDER BY ts, is_added, seq))""",
    f"""SELECT provider, monitor_id, IF(kind = 'start', 'discharge', 'offline') AS history,
           row_number() OVER (PARTITION BY provider, monitor_id, kind ORDER BY ts, is_added, seq)
               AS period_no,
           ts AS start_ts, coalesce(ended_at, {PAGES_AS_OF}) AS stop_ts,
           (epoch_us(stop_ts) - epoch_us(ts)) / 6e7 AS duration_min,
           ended_at IS NULL AS ongoing, is_added OR ended_by_added AS from_pages
    FROM paired WHERE kind IN ('start', 'offline_start')""",
)

EXPORT_LEGACY_MULTILINE = build_query(
    SNAPSHOT,
    SCENARIO_SOURCES,
    TRACE,
    REACHES,
    CENTRES,
    """SELECT provider, layer AS scenario, provider || '_now_' || layer || '.geojson' AS file_name,
           count(DISTINCT reach_id) AS n_lines, count(pos) AS n_vertices,
           min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
    FROM (SELECT provider, scenario AS layer FROM polls, scenarios)
    LEFT JOIN vertices USING (provider, layer) LEFT JOIN centres USING (provider, node_id)
    GROUP BY provider, layer""",
)

EXPORT_POINT_COLLECTIONS = build_query(
    SNAPSHOT,
    SCENARIO_SOURCES,
    TRACE,
    DRAINAGE,
    POINTS,
    """SELECT provider, scenario, provider || '_info_now_' || scenario || '.geojson' AS file_name,
           count(node_id) AS n_points, coalesce(sum(n_upstream), 0)::BIGINT AS n_labels,
           max(per_km2) AS max_per_km2
    FROM (SELECT provider, scenario FROM polls, scenarios)
    LEFT JOIN points USING (provider, scenario) GROUP BY provider, scenario""",
)

EXPORT_HISTORY_COLUMNS = build_query(
    PERIODS,
    """SELECT provider, CASE state WHEN 'offline' THEN 'offline' ELSE 'discharge' END AS history,
           row_number() OVER (PARTITION BY provider, state ORDER BY monitor_id, t0, seq) - 1
               AS row_idx,
           monitor_id, t0 // 1000 AS start_ms, t1 // 1000 AS stop_ms,
           (t1 - t0) / 6e7 AS duration_min
    FROM periods WHERE state != 'idle'""",
)

PRODUCT_FRESHNESS = build_query(
    """expected AS (
        SELECT provider, unnest(['reaches_incl_48hrs', 'reaches_excl_48hrs',
                                 'points_incl_48hrs', 'points_excl_48hrs']) AS product
        FROM providers),
    complete AS (
        SELECT run_id, max(run_ts) AS run_ts
        FROM run_manifest JOIN expected USING (provider, product)
        GROUP BY run_id HAVING count(DISTINCT (provider, product)) = (SELECT count(*) FROM expected)
        ORDER BY run_ts DESC, run_id DESC LIMIT 1),
    entries AS (
        SELECT provider, product, run_id, snapshot_ts AS updated_at, n_rows
        FROM expected LEFT JOIN run_manifest USING (provider, product)
        QUALIFY row_number() OVER (
            PARTITION BY provider, product ORDER BY snapshot_ts DESC, run_ts DESC, run_id DESC) = 1
        UNION ALL
        SELECT '*', '*', max(run_id), max(run_ts), NULL FROM complete)""",
    f"""SELECT provider, product, run_id, updated_at,
           (epoch_us({AS_OF}) - epoch_us(updated_at)) / 6e7 AS age_min, n_rows
    FROM entries""",
)
