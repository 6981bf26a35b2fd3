"""Generate small test tables with many edge cases.

All data, including the malformed payloads, is synthetic. Timestamps and positions use coarse steps
so that ties and boundary values are common: gaps of exactly 10 minutes or 48 hours, points on cell
edges, polygon edges through cell centres, and neighbours exactly 250 m apart.
"""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tailwater.operators.network.tiles import D8_STEPS
from tailwater.queries.inputs import AS_OF
from tailwater.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# The last provider never reports. The others' rasters overlap, and one grid has 64-bit node ids.
PROVIDER_LAYOUTS = {
    "avenmere": "flat",
    "007": "csv",
    "fen + brook": "nested",
    "silent": "flat",
}
REPORTING_PROVIDERS = list(PROVIDER_LAYOUTS)[:-1]
GRID_OFFSETS = {
    "avenmere": (0, 0),
    "007": (3, 5),
    "fen + brook": (20_000, 6_000),
    "silent": (0, 0),
}
WEST = 400_000
NORTH = 300_000
CELL_M = 50
SIDE = 26
INVALID_POSITIONS = [
    (None, None),
    (0.0, 0.0),
    (math.nan, NORTH - 60.0),
    (WEST + 60.0, math.inf),
    (WEST + 60.0, None),
    (-1.0 * WEST, NORTH - 60.0),
    (1e30, 1e30),
    (WEST + SIDE * CELL_M + 0.0, NORTH - 60.0),
]
NAMES = [
    None,
    None,
    "",
    " Weir ",
    "Weir",
    "weir",
    'Rear of "The Mill", \\ № 2 💧',
    "￮",
    "💧",
]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet. Tables that are not provided are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = [field.split() for field in ddl.split(",")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    return write_tables(
        output_dir,
        providers=list(PROVIDER_LAYOUTS.items()),
        grid_meta=[
            (
                name,
                WEST - c * CELL_M,
                NORTH + r * CELL_M,
                CELL_M,
                r + SIDE,
                c * 40 + SIDE,
            )
            for name, (r, c) in GRID_OFFSETS.items()
        ],
        flow_cells=[
            (name, top + r, left + c, direction)
            for name, (top, left) in GRID_OFFSETS.items()
            for (r, c), direction in random_raster(rng, SIDE).items()
        ],
        monitor_status=_generate_status_rows(rng),
        monitor_alerts=(alerts := _generate_alerts(rng)),
        status_lines=_generate_feed_lines(rng),
        alert_pages=_generate_alert_pages(rng, alerts),
        geo_collections=_generate_collections(rng),
        run_manifest=_generate_manifest(rng),
    )


def random_raster(rng: Random, side: int) -> dict[tuple[int, int], int | None]:
    """Generate a D8 raster with a few missing cells, growing basins upstream from each outlet type."""
    missing_cells = {
        (rng.randrange(side), rng.randrange(side)) for _ in range(side)
    } | {(8, 8)}
    last = side - 1
    cells = {
        (0, 3): 64,
        (5, last): 1,
        (last, 0): 16,
        (7, 7): 2,
        (12, 3): 0,
        (1, 1): None,
    }
    cells |= {(last, last): 255, (last, 9): 3}
    frontier = list(cells)
    while frontier:
        r, c = frontier[-1] if rng.random() < 0.9 else rng.choice(frontier)
        candidates = [
            ((r - dr, c - dc), code)
            for code, (dr, dc) in D8_STEPS.items()
            if 0 <= r - dr < side and 0 <= c - dc < side
            if (r - dr, c - dc) not in cells and (r - dr, c - dc) not in missing_cells
        ]
        if candidates:
            upstream_cell, cells[upstream_cell] = rng.choice(candidates)
            frontier.append(upstream_cell)
        else:
            frontier.remove((r, c))
    return cells


def _make_monitor_ids() -> list[str]:
    return [*(f"m{i}" for i in range(22)), " padded ", "", 'a,"b"\nc', "￮", "💧"]


def _random_position(rng: Random) -> tuple[float, float]:
    return WEST + 25.0 * rng.randrange(2 * SIDE), NORTH - 25.0 * rng.randrange(2 * SIDE)


def _generate_status_rows(rng: Random) -> list[tuple]:
    states = ["idle"] * 5 + [
        "discharging",
        " DISCHARGING ",
        "Offline",
        "maintenance",
        "",
        None,
    ]
    poll_offsets = [-1400, -1360, -960, -720, -719, -420, -100, -59, -30, 0, 20]
    rows = []
    for provider in REPORTING_PROVIDERS:
        positions = {
            monitor: _random_position(rng) for monitor in [*_make_monitor_ids(), None]
        }
        positions["m1"] = positions["m2"] = positions["m3"]
        names = {monitor: rng.choice(NAMES) for monitor in positions}
        for minutes in poll_offsets[:-3] if provider == "007" else poll_offsets:
            poll_ts = AS_OF + timedelta(
                minutes=minutes, microseconds=250 * (minutes == -100)
            )
            for monitor in rng.choices(list(positions), k=45):
                if rng.random() < 0.06:
                    positions[monitor], names[monitor] = _random_position(
                        rng
                    ), rng.choice(NAMES)
                x, y = (
                    rng.choice(INVALID_POSITIONS)
                    if rng.random() < 0.1
                    else positions[monitor]
                )
                stop_age = timedelta(
                    hours=rng.choice([-1, 48, 48, 99]), seconds=rng.randrange(2)
                )
                state = rng.choice(states)
                stop_ts = rng.choice([None, poll_ts - stop_age, poll_ts - stop_age])
                if provider == "007" and minutes == -59:
                    state = "idle"
                ingest_ts = poll_ts + timedelta(minutes=rng.choice([0, 0, 0, 20, 900]))
                permit = rng.choice(["P/1"] * 9 + [None])
                details = (names[monitor], permit, x, y, state, stop_ts, ingest_ts)
                rows.append((len(rows), provider, monitor, poll_ts, *details))
    null_monitor_ts = AS_OF - timedelta(minutes=500)
    rows.append(
        (
            len(rows),
            "007",
            None,
            null_monitor_ts,
            None,
            None,
            None,
            None,
            "idle",
            None,
            null_monitor_ts,
        )
    )
    return rows + rng.choices(rows, k=60) + [rows[200]] * 600


def _generate_alerts(rng: Random) -> list[tuple]:
    alert_types = ["start"] * 5 + ["stop"] * 6 + ["offline_start", "offline_stop"] * 2
    alert_types += [" START", "Stop ", "test", None]
    events = []
    for provider in ("avenmere", "fen + brook"):
        for monitor in [*_make_monitor_ids(), "unlisted", None]:
            for _ in range(rng.randrange(1, 9)):
                lookback_steps = rng.choice([20, 140, 900])
                ts = AS_OF - timedelta(hours=6 * rng.randrange(lookback_steps))
                for _ in range(rng.randrange(1, 6)):
                    events.append((provider, monitor, ts, rng.choice(alert_types)))
                    ts += timedelta(minutes=rng.choice([0, 10, 15, 30, 360, 720]))
                events.append(
                    (provider, monitor, ts, rng.choice(["stop"] * 6 + alert_types[:1]))
                )
    ts = AS_OF - timedelta(days=4)
    for _ in range(len(events) * 2 // 3):
        ts += timedelta(minutes=rng.choice([0, 1, 10, 10, 10] * 6 + [10.0000001, 45]))
        events.append(("avenmere", "m7", ts, rng.choice(alert_types)))
    events += [("007", "m1", None, "start"), ("avenmere", "last", AS_OF, "start")]
    delays = [timedelta(hours=hours) for hours in (0, 0, 0, 0, -1, 1, 30, 800)]
    ingested_events = [
        (*event, (event[2] or AS_OF) + rng.choice(delays)) for event in events
    ]
    rows = [
        (seq, *row)
        for seq, row in enumerate(sorted(ingested_events, key=lambda row: row[-1]))
    ]
    return rows + rng.choices(rows, k=60)


def make_feed_line(
    layout: str, record: dict, state: int, stop_ts: datetime | None
) -> str:
    """Serialize a monitor record in the given layout. States 0 to 2 are valid; 3 is unknown."""
    if layout == "flat":
        status = ["dISCHARGING ", "Not discharging", "Offline", "SPILL"][state]
        return json.dumps(
            record | {"status": status, "last_stop": stop_ts and f"{stop_ts:%FT%T}"}
        )
    if layout == "nested":
        status_fields = {
            "status": [1, 0, -1, 9][state],
            "last_stop": stop_ts and int(stop_ts.timestamp()) * 1000,
        }
        return json.dumps(
            {"geometry": record, "attributes": record | status_fields},
            indent=state or None,
        )
    buffer = io.StringIO()
    status_fields = [
        ["SPILL", " dry", "NO_SIGNAL", ""][state],
        stop_ts and f"{stop_ts:%d/%m/%Y %T}",
    ]
    csv.writer(buffer).writerow([*record.values(), *status_fields])
    return buffer.getvalue().removesuffix("\r\n")


def _generate_feed_lines(rng: Random) -> list[tuple]:
    rows = []
    for provider in REPORTING_PROVIDERS * 60:
        x, y = rng.choice([_random_position(rng)] * 5 + [("n/a", 5), (None, None)])
        monitor = rng.choice([*_make_monitor_ids(), None, 12, "012"])
        name = rng.choice(NAMES)
        record = {"id": monitor, "name": name, "permit": "P/1", "x": x, "y": y}
        stop_ts = rng.choice(
            [None, AS_OF - timedelta(days=1), AS_OF - timedelta(days=9)]
        )
        line = make_feed_line(
            PROVIDER_LAYOUTS[provider], record, rng.choice([0, 0, 1, 1, 2, 3]), stop_ts
        )
        invalid_date_line = line.replace("01-30", "02-30").replace("30/01", "30/02")
        malformed_lines = [
            line[:-9],
            f"{line},x",
            invalid_date_line,
            "",
            None,
            "<html>503</html>",
            "[]",
            "null",
        ]
        poll_ts = AS_OF + timedelta(minutes=rng.choice([30, 45]))
        rows.append(
            (len(rows), provider, poll_ts, rng.choice([line] * 20 + malformed_lines))
        )
    return [*rows, (len(rows), "007", AS_OF + timedelta(hours=1), "<html>503</html>")]


def _generate_alert_pages(rng: Random, alerts: list[tuple]) -> list[tuple]:
    invalid_items = [
        None,
        7,
        {},
        {"id": "m1", "time": "2024-02-30T00:00:00Z", "alert": "Start"},
    ]
    rows = []
    for page_id in range(40):
        items = [
            {
                "time": f"{ts:%FT%T.%f}Z".replace(".000000", ""),
                "alert": rng.choice(
                    [str(alert_type).replace("_", " "), "Offline stop", alert_type]
                ),
                "id": monitor,
                "site": {"ignored": [1]},
            }
            for _, _, monitor, ts, alert_type, _ in rng.choices(alerts[-120:], k=8)
            if ts
        ]
        page = json.dumps({"offset": 0, "items": [*items, rng.choice(invalid_items)]})
        malformed_pages = [
            page[:-1],
            page + "}",
            None,
            "",
            '{"items":[]}',
            '{"items":{}}',
            '{"error":429}',
        ]
        rows.append(
            (
                page_id,
                rng.choice(REPORTING_PROVIDERS),
                AS_OF,
                rng.choice([page] * 12 + malformed_pages),
            )
        )
    return rows


def _generate_collections(rng: Random) -> list[tuple]:
    def make_square_ring(x: float, y: float, half_width: float) -> list:
        corners = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)][:: rng.choice([1, -1])]
        return [[x + dx * half_width, y + dy * half_width] for dx, dy in corners]

    def generate_feature() -> dict:
        a, b, c = (list(_random_position(rng)) for _ in range(3))
        geometries = [("Point", a)] * 6 + [
            ("Point", [*b, 12.5]),
            ("Point", [WEST - 5000, NORTH]),
            ("LineString", [a, b, c]),
            ("LineString", [a, [1]]),
            ("MultiPoint", [a, a]),
            ("MultiLineString", [[a, b], [b, c]]),
            ("MultiLineString", []),
            ("Polygon", [[a, b, c, a]]),
            ("Polygon", [[a, b, c]]),
            ("Polygon", [a, b, c, a]),
            ("Polygon", [make_square_ring(*a, 300), make_square_ring(*a, 100)]),
            (
                "MultiPolygon",
                [
                    [make_square_ring(*a, 250), make_square_ring(*a, 150)],
                    [make_square_ring(*a, 50)],
                    [[a, b, c, a]],
                ],
            ),
            ("MultiPolygon", []),
            ("GeometryCollection", None),
            (None, None),
        ]
        geometry_type, coordinates = rng.choice(geometries)
        return {
            "geometry": geometry_type
            and {"coordinates": coordinates, "type": geometry_type},
            "type": rng.choice(["Feature", "MultiLineString"]),
            "properties": rng.choice(
                [None, {"name": rng.choice(NAMES), "tags": [1, {}]}]
            ),
        } | rng.choice([{}, {"id": 7}, {"id": "007"}, {"id": None}])

    rows = []
    for collection_id in range(30):
        features = [generate_feature() for _ in range(rng.randrange(12))]
        text = json.dumps(
            {"features": features + features[:1]}, indent=rng.choice([None, 1])
        )
        payload = rng.choice(
            [text] * 16 + [text[:-2], None, '{"message":"no such layer"}']
        )
        rows.append((collection_id, rng.choice(list(PROVIDER_LAYOUTS)), payload))
    return rows


def _generate_manifest(rng: Random) -> list[tuple]:
    products = [
        f"{k}_{s}_48hrs" for k in ("reaches", "points") for s in ("incl", "excl")
    ]
    rows = []
    for run_id in range(8):
        run_ts = AS_OF - timedelta(hours=4 - run_id // 2)
        for provider in PROVIDER_LAYOUTS:
            snapshot_ts = run_ts - timedelta(hours=rng.randrange(3))
            rows += [
                (
                    run_id,
                    provider,
                    product,
                    snapshot_ts,
                    run_ts,
                    rng.choice([None, 0, 5]),
                )
                for product in [*products, "log"]
                if run_id < 6 or rng.random() < 0.8
            ]
    return rows + rows[-9:]
