"""DuckDB SQL reference queries for ``queries.impact``."""

from tailwater.queries.inputs_sql import (
    AS_OF,
    CURRENT_SOURCES,
    DRAINAGE,
    FEATURES,
    RECENT_SOURCES,
    REPORTS,
    SCENARIO_SOURCES,
    SCENARIOS,
    SNAPSHOT,
    TRACE,
    build_grid_join,
    build_query,
)

DOWNSTREAM_INFO = build_query(
    SNAPSHOT,
    SCENARIO_SOURCES,
    TRACE,
    DRAINAGE,
    """SELECT provider, scenario, node_id, cx AS x, cy AS y, count(*) AS n_upstream, upstream_m2,
           count(*) * 1e6 / upstream_m2 AS per_km2, string_agg(label, '|' ORDER BY label) AS labels
    FROM trace JOIN nodes USING (provider, node_id) JOIN drained USING (provider, node_id)
    GROUP BY provider, scenario, node_id, cx, cy, upstream_m2""",
)

TRACE_DOWNSTREAM = build_query(
    SNAPSHOT,
    RECENT_SOURCES,
    TRACE,
    "SELECT provider, monitor_id, node_id, hop, distance_m, is_current FROM trace",
)

IMPACTED_LENGTH_TIMELINE = build_query(
    REPORTS,
    SCENARIOS,
    """layers AS (
        SELECT DISTINCT provider, snapshot_ts, scenario, scenario || epoch_us(snapshot_ts) AS layer
        FROM monitor_status, scenarios),
    sources AS (
        SELECT provider, layer, x, y FROM reports JOIN layers USING (provider, snapshot_ts)
        WHERE is_current OR is_recent AND scenario = 'incl_48hrs')""",
    TRACE,
    """SELECT provider, snapshot_ts, scenario, coalesce(n_sources, 0) AS n_sources,
           coalesce(n_placed, 0) AS n_placed, coalesce(n_cells, 0) AS n_cells,
           coalesce(length_m, 0) / 1000 AS length_km
    FROM layers
    LEFT JOIN (SELECT provider, layer, count(*) AS n_sources FROM sources GROUP BY ALL)
        USING (provider, layer)
    LEFT JOIN (SELECT provider, layer, count(*) AS n_placed FROM placed GROUP BY ALL)
        USING (provider, layer)
    LEFT JOIN (SELECT provider, layer, count(*) AS n_cells, sum(step_m) AS length_m
               FROM impacted GROUP BY ALL) USING (provider, layer)""",
)

IMPACT_CHANGES = build_query(
    REPORTS,
    f"""two_polls AS (
        SELECT DISTINCT provider, snapshot_ts,
               dense_rank() OVER (PARTITION BY provider ORDER BY snapshot_ts DESC) AS layer
        FROM monitor_status WHERE snapshot_ts <= {AS_OF} QUALIFY layer <= 2),
    sources AS (
        SELECT * FROM reports JOIN two_polls USING (provider, snapshot_ts) WHERE is_current)""",
    TRACE,
    """SELECT *, CASE WHEN n_before = 0 THEN 'new' WHEN n_after = 0 THEN 'cleared'
                      ELSE 'changed' END AS change_kind
    FROM (SELECT provider, node_id, count(*) FILTER (older) AS n_before,
                 count(*) FILTER (newer) AS n_after, count(*) FILTER (NOT older) AS n_joined,
                 count(*) FILTER (NOT newer) AS n_left
          FROM (SELECT provider, node_id, monitor_id, bool_or(layer = 2) AS older,
                       bool_or(layer = 1) AS newer FROM trace GROUP BY ALL)
          GROUP BY ALL)
    WHERE n_joined + n_left > 0""",
)

IMPACT_HOTSPOTS = build_query(
    SNAPSHOT,
    SCENARIO_SOURCES,
    TRACE,
    DRAINAGE,
    """SELECT provider, layer AS scenario,
           row_number() OVER (PARTITION BY provider, layer
                              ORDER BY n_upstream / upstream_m2 DESC, node_id)::INT AS hotspot_rank,
           node_id, cx AS x, cy AS y, n_upstream, upstream_m2,
           n_upstream * 1e6 / upstream_m2 AS per_km2
    FROM impacted c JOIN drained USING (provider, node_id)
    WHERE n_upstream >= 3 AND NOT EXISTS (
        FROM impacted i WHERE i.provider = c.provider AND i.layer = c.layer
                          AND i.next_id = c.node_id AND i.n_upstream = c.n_upstream)
    QUALIFY hotspot_rank <= 20""",
)

BASIN_IMPACT_SUMMARY = build_query(
    SNAPSHOT,
    SCENARIO_SOURCES,
    TRACE,
    DRAINAGE,
    f"""counts AS (
        SELECT provider, outlet_id, count(*) AS n_monitors,
               count(*) FILTER (known_state = 'offline') AS n_offline,
               count(*) FILTER (is_current) AS n_current, count(*) FILTER (is_recent) AS n_recent
        FROM ({build_grid_join("snapshot")}) JOIN basins USING (provider, node_id) GROUP BY ALL),
    lengths AS (
        SELECT provider, outlet_id, sum(step_m) FILTER (layer = 'excl_48hrs') AS current_m,
               sum(step_m) FILTER (layer = 'incl_48hrs') AS recent_m
        FROM impacted JOIN basins USING (provider, node_id) GROUP BY ALL)""",
    """SELECT provider, outlet_id, area_m2, n_monitors, n_offline, n_current, n_recent,
           coalesce(current_m, 0) AS current_m, coalesce(recent_m, 0) AS recent_m
    FROM counts LEFT JOIN lengths USING (provider, outlet_id)
    JOIN (SELECT provider, node_id AS outlet_id, upstream_m2 AS area_m2 FROM drained)
        USING (provider, outlet_id)""",
)

NEAREST_UPSTREAM_DISCHARGE = build_query(
    SNAPSHOT,
    SCENARIO_SOURCES,
    TRACE,
    """SELECT provider, scenario, node_id,
           first(monitor_id ORDER BY round(distance_m, 5), monitor_id) AS monitor_id,
           min(distance_m) AS nearest_m, max(distance_m) AS farthest_m
    FROM trace GROUP BY provider, scenario, node_id""",
)

RIVER_LENGTH_PER_SOURCE = build_query(
    SNAPSHOT,
    CURRENT_SOURCES,
    TRACE,
    """SELECT provider, monitor_id, sum(step_m) AS path_m,
           sum(CASE WHEN n_upstream = 1 THEN step_m ELSE 0 END) AS sole_m,
           sum(step_m / n_upstream) AS shared_m
    FROM trace JOIN impacted USING (provider, node_id) GROUP BY ALL""",
)

SITES_DOWNSTREAM_OF_DISCHARGES = build_query(
    SNAPSHOT,
    RECENT_SOURCES,
    TRACE,
    FEATURES,
    f"""judged AS (
        SELECT collection_id, feature_idx, node_id, count(*) FILTER (is_current) AS n_current,
               count(monitor_id) AS n_recent, min(distance_m) AS nearest_m
        FROM ({build_grid_join("sites")}) LEFT JOIN trace USING (provider, node_id) GROUP BY ALL)""",
    """SELECT collection_id, feature_idx, provider, node_id, n_current, n_recent, nearest_m
    FROM sites LEFT JOIN judged USING (collection_id, feature_idx)""",
)

IMPACT_BY_AREA = build_query(
    SNAPSHOT,
    RECENT_SOURCES,
    TRACE,
    FEATURES,
    """corners AS (
        SELECT *, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2,
               k >= 3 AND x = first(x) OVER ring AND y = first(y) OVER ring AS closes
        FROM positions WHERE geometry_type IN ('Polygon', 'MultiPolygon')
        WINDOW ring AS (PARTITION BY collection_id, feature_idx, i, j ORDER BY k)),
    edges AS (
        SELECT * FROM corners
        QUALIFY bool_and(x2 IS NOT NULL OR closes) OVER (PARTITION BY collection_id, feature_idx)),
    in_rings AS (
        SELECT collection_id, feature_idx, i, j, provider, node_id, step_m,
               bool_or((x2 - x) * (cy - y) = (y2 - y) * (cx - x)
                       AND cx BETWEEN least(x, x2) AND greatest(x, x2)) AS on_edge,
               count(*) FILTER ((y > cy) != (y2 > cy)
                                AND cx < x + (x2 - x) * (cy - y) / (y2 - y)) % 2 = 1 AS inside
        FROM edges JOIN impacted USING (provider)
        WHERE x2 IS NOT NULL AND cy BETWEEN least(y, y2) AND greatest(y, y2) GROUP BY ALL),
    covered AS (
        SELECT DISTINCT collection_id, feature_idx, provider, node_id, step_m FROM in_rings
        GROUP BY collection_id, feature_idx, i, provider, node_id, step_m
        HAVING bool_or(j = 0 AND (inside OR on_edge))
           AND NOT bool_or(j > 0 AND inside AND NOT on_edge))""",
    """SELECT collection_id, feature_idx, coalesce(n_cells, 0) AS n_cells,
           coalesce(length_m, 0) AS length_m, coalesce(n_sources, 0) AS n_sources
    FROM features
    LEFT JOIN (SELECT collection_id, feature_idx, count(*) AS n_cells, sum(step_m) AS length_m
               FROM covered GROUP BY ALL) USING (collection_id, feature_idx)
    LEFT JOIN (SELECT collection_id, feature_idx, count(DISTINCT monitor_id) AS n_sources
               FROM covered JOIN trace USING (provider, node_id) GROUP BY ALL)
        USING (collection_id, feature_idx)
    WHERE geometry_type IN ('Polygon', 'MultiPolygon')""",
)

IMPACT_MAP_TILES = build_query(
    SNAPSHOT,
    SCENARIO_SOURCES,
    TRACE,
    """tiled AS (
        SELECT *, floor(cx / tile_m)::BIGINT AS tile_x, floor(cy / tile_m)::BIGINT AS tile_y
        FROM impacted, (VALUES (250), (1000), (10000), (100000)) sizes(tile_m))""",
    """SELECT *
    FROM (SELECT layer AS scenario, tile_m, tile_x, tile_y, count(*) AS n_cells,
                 sum(step_m) AS length_m, max(n_upstream) AS max_upstream FROM tiled GROUP BY ALL)
    JOIN (SELECT scenario, tile_m, tile_x, tile_y,
                 count(DISTINCT (provider, monitor_id)) AS n_sources
          FROM tiled JOIN trace USING (provider, layer, node_id) GROUP BY ALL)
        USING (scenario, tile_m, tile_x, tile_y)""",
)
