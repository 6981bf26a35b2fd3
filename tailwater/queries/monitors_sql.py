"""DuckDB reference SQL for ``queries.monitors``."""

from tailwater.queries.inputs_sql import (
    ALL_ALERTS,
    DRAINAGE,
    FEATURES,
    NODES,
    REPORTS,
    SNAPSHOT,
    build_wgs84_ctes,
    build_query,
)

LATEST_SNAPSHOT = build_query(
    SNAPSHOT,
    """SELECT provider, monitor_id, snapshot_ts, name, permit, x, y, state, last_discharge_stop
    FROM snapshot""",
)

CURRENT_DISCHARGES = build_query(
    SNAPSHOT,
    """SELECT provider, monitor_id, label, snapshot_ts, last_discharge_stop, x, y
    FROM snapshot WHERE is_current""",
)

RECENT_DISCHARGES = build_query(
    SNAPSHOT,
    """SELECT provider, monitor_id, label, snapshot_ts, is_current, last_discharge_stop
    FROM snapshot WHERE is_recent""",
)

MONITOR_MAP_LAYER = build_query(
    SNAPSHOT,
    build_wgs84_ctes(
        "SELECT * FROM snapshot WHERE x > 0 AND x <= 700000 AND y > 0 AND y <= 1300000"
    ),
    """SELECT provider, monitor_id, snapshot_ts, label, known_state AS state, lon, lat
    FROM snapshot LEFT JOIN wgs84 USING (x, y)""",
)

SNAP_MONITORS = build_query(
    SNAPSHOT,
    NODES,
    """SELECT provider, monitor_id,
           CASE WHEN NOT coalesce(isfinite(x) AND isfinite(y), false) THEN 'no_position'
                WHEN r < 0 OR r >= n_rows OR c < 0 OR c >= n_cols THEN 'off_grid'
                WHEN node_id IS NULL THEN 'no_cell' ELSE 'placed' END AS outcome,
           node_id, sqrt((x - cx) ** 2 + (y - cy) ** 2) AS offset_m
    FROM (SELECT *, floor((y0 - y) / cell_m) AS r, floor((x - x0) / cell_m) AS c
          FROM snapshot JOIN grid_meta USING (provider))
    LEFT JOIN nodes USING (provider, r, c)""",
)

SNAP_TO_CHANNELS = build_query(
    SNAPSHOT,
    NODES,
    DRAINAGE,
    """nearest AS (
        SELECT provider, monitor_id, node_id, upstream_m2,
               sqrt((x - cx) ** 2 + (y - cy) ** 2) AS distance_m
        FROM nodes JOIN drained USING (provider, node_id) JOIN snapshot USING (provider)
        WHERE n_drained >= 50 AND distance_m <= 150
        QUALIFY row_number() OVER (
            PARTITION BY provider, monitor_id ORDER BY distance_m, node_id) = 1)""",
    """SELECT provider, monitor_id, node_id, distance_m, upstream_m2
    FROM snapshot LEFT JOIN nearest USING (provider, monitor_id)""",
)

DISCHARGE_CLUSTERS = build_query(
    SNAPSHOT,
    """points AS (
        SELECT * FROM snapshot WHERE is_recent AND x > 0 AND y > 0 AND isfinite(x + y)),
    links AS (
        SELECT provider, a.monitor_id AS member, b.monitor_id AS other
        FROM points a JOIN points b USING (provider)
        WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 150),
    reached(provider, monitor_id, member) AS (
        SELECT provider, monitor_id, monitor_id FROM points
        UNION
        SELECT provider, monitor_id, other FROM reached JOIN links USING (provider, member))""",
    """SELECT provider, monitor_id, cluster_id, count(*) OVER whole AS n_members,
           avg(x) OVER whole AS centre_x, avg(y) OVER whole AS centre_y
    FROM (SELECT provider, monitor_id, min(member) AS cluster_id FROM reached GROUP BY ALL)
    JOIN points USING (provider, monitor_id)
    WINDOW whole AS (PARTITION BY provider, cluster_id)""",
)

DISCHARGES_NEAR_SITES = build_query(
    SNAPSHOT,
    FEATURES,
    """SELECT collection_id, feature_idx,
           row_number() OVER (PARTITION BY collection_id, feature_idx
                              ORDER BY distance_m, provider, monitor_id)::INT AS near_rank,
           provider, monitor_id, distance_m
    FROM (SELECT collection_id, feature_idx, m.provider, monitor_id,
                 sqrt((s.x - m.x) ** 2 + (s.y - m.y) ** 2) AS distance_m
          FROM sites s, snapshot m WHERE is_current AND m.x > 0 AND m.y > 0)
    WHERE distance_m <= 1000 QUALIFY near_rank <= 3""",
)

MONITOR_ATTRIBUTE_HISTORY = build_query(
    REPORTS,
    """flagged AS (
        SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
                  OR permit IS DISTINCT FROM lag(permit) OVER w OR x IS DISTINCT FROM lag(x) OVER w
                  OR y IS DISTINCT FROM lag(y) OVER w AS opens
        FROM reports WINDOW w AS (PARTITION BY provider, monitor_id ORDER BY snapshot_ts)),
    versions AS (
        SELECT provider, monitor_id, version_no, name, permit, x, y,
               min(snapshot_ts) AS valid_from, count(*) AS n_snapshots
        FROM (SELECT *, sum(opens::INT) OVER (
                  PARTITION BY provider, monitor_id ORDER BY snapshot_ts)::INT AS version_no
              FROM flagged)
        GROUP BY ALL)""",
    """SELECT * EXCLUDE (n_snapshots),
           lead(valid_from) OVER (PARTITION BY provider, monitor_id ORDER BY version_no)
               AS valid_to,
           n_snapshots
    FROM versions""",
)

ALERTS_FROM_SNAPSHOTS = build_query(
    REPORTS,
    """SELECT provider, monitor_id, snapshot_ts AS ts, previous_ts,
           CASE WHEN known_state = 'discharging' THEN 'start'
                WHEN known_state = 'offline' THEN 'offline_start'
                WHEN was = 'discharging' THEN 'stop' ELSE 'offline_stop' END AS kind
    FROM (SELECT *, lag(known_state, 1, 'idle') OVER w AS was,
                 lag(snapshot_ts) OVER w AS previous_ts
          FROM reports WHERE known_state != 'unknown'
          WINDOW w AS (PARTITION BY provider, monitor_id ORDER BY snapshot_ts))
    WHERE known_state != was""",
)

RECONCILE_STATUS_WITH_ALERTS = build_query(
    REPORTS,
    ALL_ALERTS,
    """logged AS (
        SELECT provider, monitor_id, ts, arg_max(state, seq) AS after FROM alerts GROUP BY ALL)""",
    """SELECT r.provider, r.monitor_id, known_state AS reported_state,
           coalesce(l.after, 'none') AS logged_state, count(*) AS n_reports,
           min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts
    FROM reports r ASOF LEFT JOIN logged l
        ON r.provider = l.provider AND r.monitor_id = l.monitor_id AND r.snapshot_ts >= l.ts
    GROUP BY ALL""",
)

UPSERT_MONITOR_REGISTER = build_query(
    REPORTS,
    """SELECT provider, monitor_id, name, permit, x, y,
           min(snapshot_ts) OVER monitor AS first_seen, snapshot_ts AS last_seen,
           snapshot_ts = max(snapshot_ts) OVER (PARTITION BY provider) AS listed
    FROM reports WINDOW monitor AS (PARTITION BY provider, monitor_id)
    QUALIFY snapshot_ts = max(snapshot_ts) OVER monitor""",
)
