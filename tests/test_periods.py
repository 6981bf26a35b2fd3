from __future__ import annotations

import pytest

from tailwater.functions.times import HOUR, to_micros
from tailwater.operators import periods, reports
from tailwater.queries.inputs import AS_OF
from tailwater.sources.tables import create_local_df
from tests.building import ago, make_alert_row, rows_of, table

ALERT_LOG = [
    make_alert_row(1, ago(hours=24), "stop"),
    make_alert_row(2, ago(hours=23), "start"),
    make_alert_row(2, ago(hours=23), "start"),
    make_alert_row(3, ago(hours=22.8), " START"),
    make_alert_row(4, ago(hours=22), "stop"),
    make_alert_row(5, ago(hours=21), "start"),
    make_alert_row(6, ago(hours=20.5), "offline_start"),
    make_alert_row(7, ago(hours=19), "offline_stop"),
    make_alert_row(8, ago(hours=1), "start"),
    make_alert_row(9, ago(hours=0.5), "heartbeat"),
    make_alert_row(10, ago(hours=-1), "stop"),
    make_alert_row(11, ago(hours=14), "start", "n"),
    make_alert_row(12, ago(hours=14), "stop", "n"),
    make_alert_row(13, ago(hours=2), "offline_start", "n"),
]
COLUMNS = ("seq", "start_ts", "stop_ts", "duration_min", "ongoing")


@pytest.fixture(scope="module")
def intervals(spark):
    return periods.state_intervals(table(spark, "monitor_alerts", ALERT_LOG), AS_OF)


def test_builds_discharge_history(intervals):
    assert rows_of(
        periods.build_histories(intervals, AS_OF, "discharging"), *COLUMNS
    ) == [
        (2, ago(hours=23), ago(hours=22), 60, False),
        (5, ago(hours=21), ago(hours=20.5), 30, False),
        (8, ago(hours=1), AS_OF, 60, True),
        (11, ago(hours=14), ago(hours=14), 0, False),
    ]


def test_builds_outage_history(intervals):
    assert rows_of(periods.build_histories(intervals, AS_OF, "offline"), *COLUMNS) == [
        (6, ago(hours=20.5), ago(hours=19), 90, False),
        (13, ago(hours=2), AS_OF, 120, True),
    ]


def test_close_open_intervals_fills_only_null_stop_timestamps(intervals):
    closed_rows = rows_of(periods.close_open_intervals(intervals, AS_OF))
    assert closed_rows == [(*row[:-1], row[-1] or AS_OF) for row in rows_of(intervals)]


def test_spill_counts_depend_on_gap_alignment_with_blocks(spark):
    discharge_hours = {
        "ends with the first block": [(0, 12)],
        "just into the second": [(0, 12.01)],
        "pause of 34 hours, no block empty": [(0, 1), (35, 35.5)],
        "pause of 25 hours, one block empty": [(0, 11), (36, 37)],
        "over new year": [(0, 24 * 11)],
    }
    base_micros = to_micros("2023-12-22")
    spans_df = create_local_df(
        spark,
        [
            ("a", name, base_micros + int(start * HOUR), base_micros + int(stop * HOUR))
            for name, hour_ranges in discharge_hours.items()
            for start, stop in hour_ranges
        ],
        "provider string, monitor_id string, start bigint, stop bigint",
    )
    assert rows_of(reports.count_spill_blocks(spans_df).drop("provider")) == [
        ("ends with the first block", 2023, 1, 1),
        ("just into the second", 2023, 2, 1),
        ("over new year", 2023, 11, 1),
        ("over new year", 2024, 1, 0),
        ("pause of 25 hours, one block empty", 2023, 2, 2),
        ("pause of 34 hours, no block empty", 2023, 2, 1),
    ]
