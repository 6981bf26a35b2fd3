"""DuckDB reference SQL for ``queries.network``."""

from tailwater.queries.inputs_sql import (
    CURRENT_SOURCES,
    DRAINAGE,
    LAST_POSITIONS,
    NODES,
    RECENT_SOURCES,
    SNAPSHOT,
    TRACE,
    build_query,
)

BUILD_NETWORK = build_query(
    NODES,
    """SELECT provider, node_id, next_id,
           CASE WHEN next_id IS NOT NULL THEN NULL WHEN direction = 0 THEN 'sink'
                WHEN direction IN (SELECT direction FROM compass) THEN 'no_target'
                ELSE 'bad_code' END AS outlet_reason,
           cx AS x, cy AS y, area_m2,
           (SELECT count(*) FROM nodes i
            WHERE i.provider = n.provider AND i.next_id = n.node_id)::INT AS n_inflows
    FROM nodes n""",
)

UPSTREAM_AREA = build_query(
    NODES,
    DRAINAGE,
    "SELECT provider, node_id, n_drained AS n_cells, upstream_m2 FROM drained",
)

BASIN_MEMBERSHIP = build_query(
    NODES,
    DRAINAGE,
    "SELECT provider, node_id, outlet_id, hops, outlet_m AS distance_m FROM basins",
)

CHANNEL_SEGMENTS = build_query(
    NODES,
    DRAINAGE,
    """channels AS (
        SELECT * FROM nodes JOIN drained USING (provider, node_id) WHERE n_drained >= 50),
    flagged AS (
        SELECT *, (SELECT count(*) FROM channels i
                   WHERE i.provider = c.provider AND i.next_id = c.node_id) != 1 AS opens
        FROM channels c),
    members AS (
        SELECT node_id AS segment_id, * FROM flagged WHERE opens
        UNION ALL
        SELECT segment_id, f.* FROM members m
        JOIN flagged f ON f.provider = m.provider AND f.node_id = m.next_id AND NOT f.opens)""",
    """SELECT provider, segment_id, node_id AS last_node_id, count(*) OVER whole AS n_cells,
           sum(step_m) OVER whole AS length_m, next_id AS next_segment_id, upstream_m2
    FROM members WINDOW whole AS (PARTITION BY provider, segment_id)
    QUALIFY upstream_m2 = max(upstream_m2) OVER whole""",
)

IMPACT_BY_STRAHLER_ORDER = build_query(
    SNAPSHOT,
    RECENT_SOURCES,
    TRACE,
    DRAINAGE,
    """levelled AS (SELECT * FROM nodes JOIN basins USING (provider, node_id)),
    orders(provider, node_id, next_id, hops, strahler_order) AS (
        SELECT provider, node_id, next_id, hops, 1 FROM levelled
        WHERE hops = (SELECT max(hops) FROM levelled)
        UNION ALL
        SELECT provider, node_id, next_id, hops,
               coalesce(inflows[1] + (inflows[1] = inflows[2])::INT, inflows[1], 1)
        FROM (SELECT n.provider, n.node_id, n.next_id, n.hops,
                     list(strahler_order ORDER BY strahler_order DESC) AS inflows
              FROM levelled n
              LEFT JOIN orders o ON o.provider = n.provider AND o.next_id = n.node_id
              WHERE n.hops = (SELECT max(hops) - 1 FROM orders) GROUP BY ALL))""",
    """SELECT provider, strahler_order, count(*) AS n_cells, sum(n.step_m) AS length_m,
           count(n_upstream) AS n_impacted, coalesce(sum(i.step_m), 0) AS impacted_m,
           coalesce(sum(n_here), 0)::BIGINT AS n_sources
    FROM orders JOIN nodes n USING (provider, node_id)
    LEFT JOIN impacted i USING (provider, node_id)
    LEFT JOIN (SELECT provider, node_id, count(*) AS n_here FROM placed GROUP BY ALL)
        USING (provider, node_id)
    GROUP BY provider, strahler_order""",
)

MAIN_STEM_PROFILE = build_query(
    SNAPSHOT,
    CURRENT_SOURCES,
    TRACE,
    DRAINAGE,
    """main_inflows AS (
        SELECT provider, next_id AS node_id,
               first(node_id ORDER BY n_drained DESC, node_id) AS above
        FROM nodes JOIN drained USING (provider, node_id) GROUP BY provider, next_id),
    stem(provider, node_id) AS (
        SELECT provider, node_id FROM nodes WHERE next_id IS NULL
        UNION ALL
        SELECT provider, above FROM stem JOIN main_inflows USING (provider, node_id))""",
    """SELECT provider, outlet_id, hops AS pos, node_id, outlet_m AS distance_m, upstream_m2,
           coalesce(n_upstream, 0) AS n_upstream
    FROM stem JOIN basins USING (provider, node_id) JOIN drained USING (provider, node_id)
    LEFT JOIN impacted USING (provider, node_id)""",
)

MONITOR_CATCHMENTS = build_query(
    LAST_POSITIONS,
    TRACE,
    DRAINAGE,
    """monitored AS (SELECT provider, node_id, count(*) AS n_monitors FROM placed GROUP BY ALL),
    met AS (SELECT * FROM flow SEMI JOIN monitored USING (provider, node_id)),
    owned AS (
        SELECT provider, node_id, count(*) AS n_owned
        FROM (SELECT provider, origin, arg_min(node_id, hop) AS node_id FROM met GROUP BY ALL)
        GROUP BY ALL),
    onward AS (
        SELECT provider, origin AS node_id, arg_min(node_id, hop) AS next_node_id,
               min(distance_m) AS next_distance_m
        FROM met WHERE hop > 0 GROUP BY provider, origin)""",
    """SELECT provider, node_id, n_monitors, n_owned * area_m2 AS own_m2, upstream_m2,
           next_node_id, next_distance_m
    FROM monitored JOIN owned USING (provider, node_id) JOIN nodes USING (provider, node_id)
    JOIN drained USING (provider, node_id) LEFT JOIN onward USING (provider, node_id)""",
)
