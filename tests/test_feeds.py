"""Tests for parsing feeds and history pages. All payloads, valid or malformed, are synthetic."""

from __future__ import annotations

import json

from tailwater.functions.times import utc
from tailwater.plans.ingest import AlertLog, StatusStore
from tailwater.plans.refresh import refresh_from_landing
from tailwater.queries.inputs import AS_OF
from tailwater.schemas import CURRENT_SCENARIO
from tailwater.sinks.geojson import POINTS, read_points
from tailwater.sinks.publication import Publication
from tailwater.sources import alert_pages, status_feeds
from tests.awkward_tables import make_feed_line
from tests.building import (
    NORTH,
    WEST,
    ago,
    make_alert_row,
    rows_of,
    table,
    make_valley_rasters,
)

PROVIDERS = [(layout, layout) for layout in status_feeds.LAYOUTS]
VALIDATION_CASES = [
    ("flat", '{"id":"m","status":"Offline"}', None),
    ("flat", ' {"status":"offline ",\n"more":[{}],"id":7,"x":"n/a"} ', None),
    ("flat", '{"id":"m","status":"Offline"} trailing', "malformed"),
    ("flat", '{"id":"m","status":"Offline"},{"id":"n"}', "malformed"),
    ("flat", '[{"id":"m","status":"Offline"}]', "malformed"),
    ("flat", "{'id':'m','status':'Offline'}", "malformed"),
    ("flat", '{"id":"m","status":"Offline"', "malformed"),
    ("flat", None, "malformed"),
    ("flat", "{}", "no_id"),
    ("flat", '{"id":"m","status":"DRY","last_stop":"never"}', "bad_status"),
    ("flat", '{"id":"m","status":"Offline","last_stop":""}', "bad_time"),
    ("flat", '{"id":"m","status":"Offline","last_stop":"2024-01-30"}', "bad_time"),
    (
        "flat",
        '{"id":"m","status":"Offline","last_stop":"2023-02-29T00:00:00"}',
        "bad_time",
    ),
    (
        "flat",
        '{"id":"m","status":"Offline","last_stop":"2024-01-30T25:00:00"}',
        "bad_time",
    ),
    ("nested", '{"attributes":{"id":"m","status":-1},"geometry":"n/a"}', None),
    ("nested", '{"attributes":[1]}', "no_id"),
    ("nested", '{"attributes":{"id":"m","status":true}}', "bad_status"),
    (
        "nested",
        '{"attributes":{"id":"m","status":1,"last_stop":"pending"}}',
        "bad_time",
    ),
    (
        "nested",
        '{"attributes":{"id":"m","status":1,"last_stop":99999999999999999}}',
        "bad_time",
    ),
    ("csv", 'm,"two\nlines",,,,dry ,', None),
    ("csv", "#m,ends with \\,,NaN,1d,DRY,\r\n", None),
    ("csv", "m,,,,,DRY", "malformed"),
    ("csv", "m,,,,,DRY,,", "malformed"),
    ("csv", 'm,,,,,DRY,"30/01', "malformed"),
    ("csv", "", "malformed"),
    ("csv", None, "malformed"),
    ("csv", '"",,,,,DRY,', "no_id"),
    ("csv", "m,,,,,DRY,01/30/2024 00:00:00", "bad_time"),
]


def create_status_lines(spark, payloads, first_id: int = 0):
    rows = [
        (n, layout, AS_OF, text)
        for n, (layout, text, *_) in enumerate(payloads, first_id)
    ]
    return table(spark, "status_lines", rows)


def test_reports_first_validation_failure_per_line(spark):
    parsed_df = status_feeds.parse_lines(
        create_status_lines(spark, VALIDATION_CASES),
        table(spark, "providers", PROVIDERS),
    )
    results = rows_of(parsed_df, "line_id", "provider", "payload", "reason")
    assert [row[1:] for row in results] == VALIDATION_CASES
    assert parsed_df.where("x IS NOT NULL OR y IS NOT NULL").isEmpty()


def test_landing_preserves_payloads_and_order(spark, tmp_path):
    lines_df = create_status_lines(
        spark, VALIDATION_CASES, first_id=status_feeds.LINE_IDS_PER_FILE - 5
    )
    status_feeds.land_lines(
        lines_df, table(spark, "providers", PROVIDERS), str(tmp_path)
    )
    landed = rows_of(status_feeds.read_landed_lines(spark, str(tmp_path)))
    for layout, _ in PROVIDERS:
        payloads = [text or "" for name, text, _ in VALIDATION_CASES if name == layout]
        expected = [(n, layout, AS_OF, text) for n, text in enumerate(payloads)]
        assert [row for row in landed if row[1] == layout] == expected


def test_refresh_quarantines_truncated_lines_and_publishes_late_files(spark, tmp_path):
    rasters = make_valley_rasters(spark)
    layouts = {"a": "flat", "b": "csv", "c": "nested", "silent": "flat"}
    rasters.flow_cells.write.parquet(f"{tmp_path}/flow_cells.parquet")
    rasters.grid_meta.write.parquet(f"{tmp_path}/grid_meta.parquet")
    table(spark, "providers", layouts.items()).write.parquet(
        f"{tmp_path}/providers.parquet"
    )

    def write_landing_file(name: str, monitor_id: str, *extra_lines: str) -> None:
        record = {
            "id": monitor_id,
            "name": None,
            "permit": None,
            "x": WEST + 1,
            "y": NORTH - 1,
        }
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "\r\n".join(
                [make_feed_line(layouts[name[0]], record, 0, AS_OF), *extra_lines]
            )
        )

    def run_refresh() -> tuple[list[str], list[tuple]]:
        dirs = (f"{tmp_path}/landing", str(tmp_path), f"{tmp_path}/out")
        report = refresh_from_landing(spark, *dirs, kinds=[POINTS])
        assert report.missing == ["silent"]
        points_df = read_points(Publication(spark, dirs[2]), [CURRENT_SCENARIO]).where(
            "node_id = 10"
        )
        return report.published, rows_of(points_df, "provider", "labels")

    write_landing_file("a/20240131T010000/feed.json", "old", '{"id": "cut')
    write_landing_file("b/20240131T011500/feed.csv", "B", 'cut,"open')
    write_landing_file("c/20240131T011500/feed.json", "C")
    write_landing_file("c/stray.json", "D")
    assert run_refresh() == (["a", "b", "c"], [("a", ["old"]), ("b", ["B"])])

    write_landing_file("a/20240131T011500/feed.json", "late")
    write_landing_file("b/20240131T011500/feed2.csv", "added")
    assert run_refresh() == (["a", "b"], [("a", ["late"]), ("b", ["B", "added"])])
    rejected_df = StatusStore(spark, f"{tmp_path}/out/feeds").quarantine.read()
    assert rows_of(rejected_df, "provider", "line_id", "reason") == [
        ("a", 1, "malformed"),
        ("b", 1, "malformed"),
        ("c", 0, "no_poll_time"),
    ]


def test_incremental_load_reads_only_new_or_appended_polls(spark, tmp_path):
    store = StatusStore(spark, f"{tmp_path}/out")
    providers_df = table(spark, "providers", PROVIDERS)

    def land_and_load(**files: str) -> list[str]:
        for monitor_id, name in files.items():
            path = tmp_path / "landing" / "csv" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(f"{monitor_id},,,,,DRY,\n")
        return store.catch_up(f"{tmp_path}/landing", providers_df)

    assert land_and_load() == []
    assert len(land_and_load(a="20240131T010000/1.csv", b="20240131T011500/1.csv")) == 2
    assert land_and_load() == []
    loaded_polls = land_and_load(c="20240131T010000/2.csv", d="stray [1].csv")
    assert loaded_polls == ["csv/20240131T010000", "csv/stray [1].csv"]
    assert rows_of(store.status.last_batch(), "monitor_id", "record_id") == [
        ("a", 0),
        ("c", 1),
    ]
    assert rows_of(store.status.read(), "monitor_id") == [("a",), ("b",), ("c",)]
    assert rows_of(store.quarantine.read(), "reason") == [("no_poll_time",)]


def test_all_layouts_parse_to_same_status(spark, tmp_path):
    name = ' Rear of "The Mill", \\ 💧 ' * 500
    stop = utc("2023-03-12 02:30")
    record = {"id": "007", "name": name, "permit": None, "x": 1.5, "y": -2}
    lines_df = create_status_lines(
        spark,
        [(layout, make_feed_line(layout, record, 0, stop)) for layout, _ in PROVIDERS],
    )
    providers_df = table(spark, "providers", PROVIDERS)
    status_feeds.land_lines(lines_df, providers_df, str(tmp_path))
    parsed_df = status_feeds.read_status(spark, str(tmp_path), providers_df)
    status_df = status_feeds.get_deduplicated_status(parsed_df).drop(
        "provider", "record_id"
    )
    assert (
        rows_of(status_df)
        == [("007", AS_OF, name, None, 1.5, -2, "discharging", stop)] * 3
    )


def test_keeps_highest_line_id_regardless_of_load_order(spark, tmp_path):
    store = StatusStore(spark, str(tmp_path))
    providers_df = table(spark, "providers", PROVIDERS)
    later_df = create_status_lines(
        spark, [("csv", "m,,,,,DRY,"), ("csv", "cut")], first_id=10
    )
    for lines_df in (
        later_df,
        create_status_lines(spark, [("csv", "m,Weir,,,,SPILL,")]),
        later_df,
    ):
        store.load(status_feeds.parse_lines(lines_df, providers_df))
    assert rows_of(store.status.read(), "name", "state") == [(None, "idle")]
    assert rows_of(store.quarantine.read(), "line_id", "reason") == [(11, "malformed")]


def build_alerts_page(*items) -> str:
    return json.dumps(
        {"items": [dict(zip(("id", "time", "alert"), item)) for item in items]}
    )


def test_rejects_invalid_items_individually_and_truncated_pages_entirely(spark):
    valid = ("m", "2024-01-30T10:00:00.25Z", " OFFLINE start")
    invalid = [
        ("", *valid[1:]),
        ("m", "0000-00-00T00:00:00Z", "Stop"),
        (*valid[:2], "offline_start"),
    ]
    payloads = [
        build_alerts_page(valid)[:-1],
        build_alerts_page(*invalid, valid),
        build_alerts_page(valid),
        build_alerts_page(),
    ]
    pages_df = table(
        spark, "alert_pages", [(n, "a", AS_OF, text) for n, text in enumerate(payloads)]
    )
    assert rows_of(alert_pages.read_alerts(pages_df)) == [
        ("a", "m", utc("2024-01-30 10:00:00.25"), "offline_start", 2, 1)
    ]
    rejected_df = alert_pages.get_rejected_items(alert_pages.parse_pages(pages_df))
    assert rows_of(rejected_df, "page_id", "item_idx", "reason") == [
        (0, None, "unreadable_page"),
        (1, 0, "no_id"),
        (1, 1, "bad_time"),
        (1, 2, "bad_alert"),
    ]


def test_merge_inserts_only_new_alerts(spark, tmp_path):
    stored_df = table(
        spark,
        "monitor_alerts",
        [make_alert_row(n, ago(days=1), "Start") for n in (1, 2)],
    )
    text = build_alerts_page(
        ("m", "2024-01-30T00:00:00Z", "Start"), ("m", "2024-01-31T00:00:00Z", "Stop")
    )
    fetched_df = alert_pages.read_alerts(
        table(spark, "alert_pages", [(1, "a", AS_OF, text)])
    )
    for _ in range(2):
        log = AlertLog(spark, str(tmp_path))
        log.start_from(stored_df)
        log.merge(fetched_df)
        assert rows_of(log.table.read(), "kind", "origin") == [
            ("start", "stored"),
            ("stop", "fetched"),
        ]
