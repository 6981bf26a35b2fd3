"""DuckDB common table expressions (CTEs) shared by the reference SQL queries.

The queries favour clear correctness over performance and use algorithms independent of the Spark
implementation: cell-by-cell river traversal and all-pairs comparison.
"""

AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
MAX_TIMESTAMP = "TIMESTAMPTZ '9999-12-31 00:00:00+00'"


def build_query(*parts: str) -> str:
    """Build a query from CTE definitions followed by a final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def micros_to_date(micros: str) -> str:
    return f"CAST(make_timestamp({micros}) AS DATE)"


def micros_to_timestamp(micros: str) -> str:
    return f"timezone('UTC', make_timestamp({micros}))"


REPORTS = """
reports AS (
    SELECT *,
           coalesce(lower(trim(state)) = 'discharging', false) AS is_current,
           coalesce(lower(trim(state)) = 'discharging'
                    OR last_discharge_stop >= snapshot_ts - INTERVAL 48 HOUR, false) AS is_recent,
           coalesce(name, permit, monitor_id) AS label,
           CASE WHEN lower(trim(state)) IN ('discharging', 'idle', 'offline')
                THEN lower(trim(state)) ELSE 'unknown' END AS known_state
    FROM monitor_status WHERE monitor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provider, snapshot_ts, monitor_id ORDER BY record_id DESC) = 1)"""


def build_snapshot_ctes(as_of: str) -> str:
    return f"""{REPORTS},
polls AS (
    SELECT provider, max(snapshot_ts) AS snapshot_ts
    FROM monitor_status WHERE snapshot_ts <= {as_of} GROUP BY provider),
snapshot AS (SELECT * FROM reports JOIN polls USING (provider, snapshot_ts))"""


SNAPSHOT = build_snapshot_ctes(AS_OF)
SCENARIOS = "\nscenarios(scenario) AS (VALUES ('incl_48hrs'), ('excl_48hrs'))"

# Alternative definitions of the ``sources`` CTE. Each ``layer`` is traced independently.
CURRENT_SOURCES = "\nsources AS (SELECT *, 0 AS layer FROM snapshot WHERE is_current)"
RECENT_SOURCES = "\nsources AS (SELECT *, 0 AS layer FROM snapshot WHERE is_recent)"
SCENARIO_SOURCES = f"""{SCENARIOS},
sources AS (
    SELECT *, scenario AS layer FROM snapshot, scenarios
    WHERE is_current OR is_recent AND scenario = 'incl_48hrs')"""
LAST_POSITIONS = """
sources AS (
    SELECT provider, monitor_id, x, y, 0 AS layer FROM monitor_status WHERE monitor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provider, monitor_id ORDER BY snapshot_ts DESC, record_id DESC) = 1)"""

NODES = """
compass(direction, down, across) AS (
    VALUES (1, 0, 1), (2, 1, 1), (4, 1, 0), (8, 1, -1),
           (16, 0, -1), (32, -1, -1), (64, -1, 0), (128, -1, 1)),
nodes AS (
    SELECT f.provider, f.r, f.c, f.direction,
           f.r::BIGINT * n_cols + f.c AS node_id,
           t.r::BIGINT * n_cols + t.c AS next_id,
           x0 + (f.c + 0.5::DOUBLE) * cell_m AS cx,
           y0 - (f.r + 0.5::DOUBLE) * cell_m AS cy,
           cell_m::BIGINT * cell_m AS area_m2,
           CASE WHEN t.r IS NULL THEN 0 ELSE cell_m * sqrt(abs(down) + abs(across)) END AS step_m
    FROM flow_cells f
    JOIN grid_meta g ON g.provider = f.provider
    LEFT JOIN compass d ON d.direction = f.direction
    LEFT JOIN flow_cells t
        ON t.provider = f.provider AND t.r = f.r + down AND t.c = f.c + across)"""

DRAINAGE = """
flow(provider, origin, node_id, hop, distance_m) AS (
    SELECT provider, node_id, node_id, 0, 0::DOUBLE FROM nodes
    UNION ALL
    SELECT provider, origin, next_id, hop + 1, distance_m + step_m
    FROM flow JOIN nodes USING (provider, node_id) WHERE next_id IS NOT NULL),
drained AS (
    SELECT provider, node_id, count(*) AS n_drained, count(*) * area_m2 AS upstream_m2
    FROM flow JOIN nodes USING (provider, node_id) GROUP BY provider, node_id, area_m2),
basins AS (
    SELECT provider, origin AS node_id, arg_max(node_id, hop) AS outlet_id,
           max(hop) AS hops, max(distance_m) AS outlet_m
    FROM flow GROUP BY provider, origin)"""


def build_grid_join(points_table: str) -> str:
    return f"""
    SELECT p.*, n.node_id FROM {points_table} p
    JOIN grid_meta g ON g.provider = p.provider
    JOIN nodes n ON n.provider = p.provider
        AND n.r = floor((y0 - p.y) / cell_m) AND n.c = floor((p.x - x0) / cell_m)"""


TRACE = f"""{NODES},
placed AS ({build_grid_join("sources")}),
paths(provider, origin, node_id, hop, distance_m) AS (
    SELECT DISTINCT provider, node_id, node_id, 0, 0::DOUBLE FROM placed
    UNION ALL
    SELECT provider, origin, next_id, hop + 1, distance_m + step_m
    FROM paths JOIN nodes USING (provider, node_id) WHERE next_id IS NOT NULL),
trace AS (
    SELECT s.* EXCLUDE (node_id), p.node_id, hop, distance_m
    FROM placed s JOIN paths p ON p.provider = s.provider AND p.origin = s.node_id),
impacted AS (
    SELECT * FROM (SELECT provider, layer, node_id, count(*) AS n_upstream FROM trace GROUP BY ALL)
    JOIN nodes USING (provider, node_id))"""

REACHES = """
junctions AS (
    SELECT i.*, coalesce(n_inflows, 0) AS n_inflows FROM impacted i
    LEFT JOIN (SELECT provider, layer, next_id AS node_id, count(*) AS n_inflows
               FROM impacted GROUP BY provider, layer, next_id) USING (provider, layer, node_id)),
vertices(provider, layer, reach_id, pos, node_id, along_m) AS (
    SELECT provider, layer, node_id, 0, node_id, 0::DOUBLE
    FROM junctions WHERE n_inflows != 1 AND next_id IS NOT NULL
    UNION ALL
    SELECT provider, layer, reach_id, pos + 1, next_id, along_m + step_m
    FROM vertices JOIN junctions USING (provider, layer, node_id)
    WHERE next_id IS NOT NULL AND (pos = 0 OR n_inflows = 1))"""


def build_alerts_cte(as_of: str) -> str:
    return f"""
alerts AS (
    SELECT DISTINCT provider, monitor_id, seq, ts, received_ts, lower(trim(kind)) AS kind,
           CASE lower(trim(kind)) WHEN 'start' THEN 'discharging'
                WHEN 'offline_start' THEN 'offline' ELSE 'idle' END AS state
    FROM monitor_alerts
    WHERE monitor_id IS NOT NULL AND ts <= {as_of}
      AND lower(trim(kind)) IN ('start', 'stop', 'offline_start', 'offline_stop'))"""


ALL_ALERTS = build_alerts_cte(MAX_TIMESTAMP)

INTERVALS = """
intervals AS (
    SELECT provider, monitor_id, seq, state, ts AS start_ts,
           lead(ts) OVER (PARTITION BY provider, monitor_id ORDER BY ts, seq) AS stop_ts
    FROM (SELECT * FROM alerts QUALIFY state IS DISTINCT FROM
              lag(state) OVER (PARTITION BY provider, monitor_id ORDER BY ts, seq)))"""

PERIODS = f"""{build_alerts_cte(AS_OF)}, {INTERVALS},
periods AS (
    SELECT *, epoch_us(start_ts) AS t0, epoch_us(coalesce(stop_ts, {AS_OF})) AS t1 FROM intervals),
discharges AS (SELECT * FROM periods WHERE state = 'discharging')"""

FEATURES = """
features AS (
    SELECT collection_id, provider, feature_idx::INT AS feature_idx, feature,
           feature ->> '$.geometry.type' AS geometry_type,
           CASE geometry_type WHEN 'Point' THEN 3 WHEN 'MultiPoint' THEN 2 WHEN 'LineString' THEN 2
                WHEN 'MultiLineString' THEN 1 WHEN 'Polygon' THEN 1 WHEN 'MultiPolygon' THEN 0
                END AS padding,
           TRY_CAST((repeat('[', padding) || (feature -> '$.geometry.coordinates')
                     || repeat(']', padding))::JSON AS DOUBLE[][][][]) AS parts
    FROM (SELECT collection_id, provider, unnest(entries) AS feature,
                 unnest(range(len(entries))) AS feature_idx
          FROM (SELECT *, CASE WHEN json_valid(payload)
                               THEN json_extract(payload, '$.features[*]') END AS entries
                FROM geo_collections))),
positions AS (
    SELECT collection_id, provider, feature_idx, geometry_type, padding, i, j, k,
           parts[i + 1][j + 1][k + 1][1] AS x, parts[i + 1][j + 1][k + 1][2] AS y
    FROM (SELECT *, unnest(range(len(parts[i + 1][j + 1]))) AS k
          FROM (SELECT *, unnest(range(len(parts[i + 1]))) AS j
                FROM (SELECT *, unnest(range(len(parts))) AS i FROM features)))
    QUALIFY bool_and(x IS NOT NULL AND y IS NOT NULL)
        OVER (PARTITION BY collection_id, feature_idx)),
sites AS (
    SELECT collection_id, feature_idx, f.provider, x, y
    FROM features f LEFT JOIN positions USING (collection_id, feature_idx)
    WHERE f.geometry_type = 'Point')"""

FEED_LINES = r"""
split_lines AS (
    SELECT *,
           CASE WHEN feed_layout != 'csv' AND json_valid(payload) THEN payload END AS doc,
           CASE WHEN regexp_full_match(payload || ',', '(("([^"]|"")*"|[^",\r\n]*),){7}')
                THEN regexp_extract_all(payload || ',', '("(?:[^"]|"")*"|[^",]*),', 1) END AS cells
    FROM status_lines JOIN providers USING (provider)),
fields AS (
    SELECT *, CASE
        WHEN feed_layout = 'csv' THEN list_transform(cells, lambda cell: nullif(
            CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, ''))
        WHEN json_type(doc) = 'OBJECT' AND feed_layout = 'flat' THEN json_extract_string(doc,
            ['$.id', '$.name', '$.permit', '$.x', '$.y', '$.status', '$.last_stop'])
        WHEN json_type(doc) = 'OBJECT' THEN json_extract_string(doc,
            ['$.attributes.id', '$.attributes.name', '$.attributes.permit', '$.geometry.x',
             '$.geometry.y', '$.attributes.status', '$.attributes.last_stop']) END AS f
    FROM split_lines),
checked_lines AS (
    SELECT line_id, provider, snapshot_ts, payload, f[1] AS monitor_id, f[2] AS name,
           f[3] AS permit, TRY_CAST(f[4] AS DOUBLE) AS x, TRY_CAST(f[5] AS DOUBLE) AS y,
           ['discharging', 'idle', 'offline'][list_position(
               CASE feed_layout WHEN 'flat' THEN ['discharging', 'not discharging', 'offline']
                    WHEN 'nested' THEN ['1', '0', '-1'] ELSE ['spill', 'dry', 'no_signal'] END,
               lower(trim(f[6])))] AS state,
           timezone('UTC', CASE feed_layout
               WHEN 'flat' THEN try_strptime(f[7], '%Y-%m-%dT%H:%M:%S')
               WHEN 'nested' THEN epoch_ms(TRY_CAST(f[7] AS BIGINT))
               ELSE try_strptime(f[7], '%d/%m/%Y %H:%M:%S') END) AS last_discharge_stop,
           CASE WHEN f IS NULL THEN 'malformed' WHEN coalesce(f[1], '') = '' THEN 'no_id'
                WHEN state IS NULL THEN 'bad_status'
                WHEN f[7] IS NOT NULL AND last_discharge_stop IS NULL THEN 'bad_time' END AS fault
    FROM fields),
feed_lines AS (
    SELECT *, coalesce(fault, CASE WHEN line_id < max(line_id) OVER (
        PARTITION BY provider, snapshot_ts, monitor_id, fault) THEN 'superseded' END) AS reason
    FROM checked_lines)"""

FETCHED_ALERTS = r"""
items AS (
    SELECT page_id, provider, item ->> 'id' AS monitor_id, lower(trim(item ->> 'alert')) AS word,
           CASE WHEN regexp_full_match(item ->> 'time', '[\d-]{10}T[\d:]{8}(\.\d+)?Z')
                THEN TRY_CAST(item ->> 'time' AS TIMESTAMPTZ) END AS ts
    FROM (SELECT *, unnest(CASE WHEN json_valid(payload)
                                THEN json_extract(payload, '$.items[*]') END) AS item
          FROM alert_pages)),
fetched AS (
    SELECT provider, monitor_id, ts, replace(word, ' ', '_') AS kind,
           count(*) AS n_copies, min(page_id) AS first_page_id
    FROM items
    WHERE monitor_id != '' AND ts IS NOT NULL
      AND word IN ('start', 'stop', 'offline start', 'offline stop')
    GROUP BY ALL)"""


def build_wgs84_ctes(points_query: str) -> str:
    """Build ``wgs84(x, y, lon, lat)`` from a query's distinct x, y using Krueger's series."""
    return f"""
conformal AS (
    SELECT x, y, n,
           xi - b1 * sin(2 * xi) * cosh(2 * eta) - b2 * sin(4 * xi) * cosh(4 * eta)
              - b3 * sin(6 * xi) * cosh(6 * eta) AS u,
           eta - b1 * cos(2 * xi) * sinh(2 * eta) - b2 * cos(4 * xi) * sinh(4 * eta)
               - b3 * cos(6 * xi) * sinh(6 * eta) AS v
    FROM (SELECT *, (x - 400000) / radius AS eta,
                 (y + 100000) / radius + radians(49)
                     - (1.5 * n - 9 / 16 * n ** 3) * sin(radians(98))
                     + 15 / 16 * n ** 2 * sin(radians(196))
                     - 35 / 48 * n ** 3 * sin(radians(294)) AS xi
          FROM (SELECT DISTINCT x, y FROM ({points_query})),
               (SELECT n, 0.9996012717 * 6377563.396::DOUBLE / (1 + n) * (1 + n * n / 4) AS radius,
                       n / 2 - 2 / 3 * n ** 2 + 37 / 96 * n ** 3 AS b1,
                       n ** 2 / 48 + n ** 3 / 15 AS b2, 17 / 480 * n ** 3 AS b3
                FROM (SELECT (6377563.396 - 6356256.909)::DOUBLE
                             / (6377563.396 + 6356256.909) AS n)))),
airy AS (
    SELECT x, y, 4 * n / (1 + n) ** 2 AS e2, radians(-2) + atan2(sinh(v), cos(u)) AS lam,
           chi + (2 * n - 2 / 3 * n ** 2 - 2 * n ** 3) * sin(2 * chi)
               + (7 / 3 * n ** 2 - 1.6 * n ** 3) * sin(4 * chi)
               + 56 / 15 * n ** 3 * sin(6 * chi) AS phi
    FROM (SELECT *, asin(sin(u) / cosh(v)) AS chi FROM conformal)),
shifted AS (
    SELECT x, y, 1 - (1 - 1 / 298.257223563::DOUBLE) ** 2 AS w2,
           446.448 + s * (gx - arcsec * 0.842 * gy + arcsec * 0.247 * gz) AS wx,
           -125.157 + s * (arcsec * 0.842 * gx + gy - arcsec * 0.150 * gz) AS wy,
           542.060 + s * (-arcsec * 0.247 * gx + arcsec * 0.150 * gy + gz) AS wz
    FROM (SELECT x, y, nu * cos(phi) * cos(lam) AS gx, nu * cos(phi) * sin(lam) AS gy,
                 nu * (1 - e2) * sin(phi) AS gz, 1 - 20.489e-6 AS s, pi() / 648000 AS arcsec
          FROM (SELECT *, 6377563.396 / sqrt(1 - e2 * sin(phi) ** 2) AS nu FROM airy))),
wgs84 AS (
    SELECT x, y, degrees(atan2(wy, wx)) AS lon,
           degrees(atan2(wz + w2 * 6378137 * sin(guess) / sqrt(1 - w2 * sin(guess) ** 2),
                         sqrt(wx ** 2 + wy ** 2))) AS lat
    FROM (SELECT *, atan2(wz, sqrt(wx ** 2 + wy ** 2) * (1 - w2)) AS guess FROM shifted))"""
