"""DuckDB SQL reference queries for ``queries.ingest``."""

from tailwater.queries.inputs_sql import (
    ALL_ALERTS,
    FEATURES,
    FEED_LINES,
    FETCHED_ALERTS,
    build_wgs84_ctes,
    build_query,
)

INGEST_STATUS_FEEDS = build_query(
    FEED_LINES,
    """SELECT provider, monitor_id, snapshot_ts, name, permit, x, y, state, last_discharge_stop
    FROM feed_lines WHERE reason IS NULL""",
)

QUARANTINE_STATUS_LINES = build_query(
    FEED_LINES,
    """SELECT line_id, provider, snapshot_ts, reason, payload
    FROM feed_lines WHERE reason IS NOT NULL""",
)

INGEST_ALERT_PAGES = build_query(FETCHED_ALERTS, "SELECT * FROM fetched")

MERGE_ALERT_PAGES = build_query(
    FETCHED_ALERTS,
    ALL_ALERTS,
    """SELECT provider, monitor_id, count(was_stored) AS n_stored,
           count(n_copies) FILTER (was_stored) AS n_matched,
           count(*) - count(was_stored) AS n_inserted, max(ts) AS last_ts
    FROM (SELECT DISTINCT provider, monitor_id, ts, kind, true AS was_stored FROM alerts)
    FULL JOIN fetched USING (provider, monitor_id, ts, kind) GROUP BY provider, monitor_id""",
)

UNNEST_FEATURES = build_query(
    FEATURES,
    """SELECT collection_id, feature_idx, feature ->> 'id' AS feature_id,
           feature ->> '$.properties.name' AS name, f.geometry_type, count(x) AS n_positions,
           min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
    FROM features f LEFT JOIN positions USING (collection_id, feature_idx) GROUP BY ALL""",
)

REPROJECT_FEATURE_COLLECTIONS = build_query(
    FEATURES,
    build_wgs84_ctes("SELECT * FROM positions"),
    """SELECT collection_id, feature_idx, geometry_type,
           CASE padding WHEN 3 THEN '' WHEN 2 THEN k::VARCHAR WHEN 1 THEN j || '.' || k
                ELSE i || '.' || j || '.' || k END AS position_path,
           lon, lat
    FROM positions JOIN wgs84 USING (x, y)""",
)
