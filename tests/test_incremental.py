from __future__ import annotations

from random import Random

import pytest

from tailwater.operators.periods import state_intervals
from tailwater.plans import incremental
from tailwater.plans.incremental import (
    MonitorRegister,
    IncrementalPeriodTable,
    IncrementalSpanTable,
)
from tailwater.sinks import keyed_table
from tailwater.sinks.keyed_table import WEEK, KeyedTable
from tailwater.sources.tables import create_local_df
from tests.building import ago, make_alert_row, make_status_row, rows_of, table

SCHEMA = "key int, value int"


def test_keyed_table_matches_dict_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 3)
    rng, expected = Random(0), {}
    for batch_no in range(12):
        target = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        if batch_no in (2, 3, 4, 9):
            changes = {100 + batch_no: 1}
            target.append(create_local_df(spark, changes.items(), SCHEMA), batch_no)
        else:
            changes = {
                key: rng.randrange(-2, 5)
                for key in rng.sample([*range(6), *expected], 4)
            }
            target.upsert(
                create_local_df(spark, changes.items(), SCHEMA), batch_no, "value < 0"
            )
        target.upsert(create_local_df(spark, [(0, 999)], SCHEMA), batch_no)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert rows_of(target.read()) == sorted(expected.items())


def test_late_alerts_split_move_and_end_discharges(spark, tmp_path):
    period_table = IncrementalPeriodTable(spark, str(tmp_path))
    on_time_alerts = [
        make_alert_row(1, ago(hours=9), "start"),
        make_alert_row(2, ago(hours=5), "stop"),
        make_alert_row(3, ago(hours=2), "start"),
    ]
    late_alerts = [
        make_alert_row(4, ago(hours=8), "stop"),
        make_alert_row(5, ago(hours=7), "start"),
        make_alert_row(6, ago(hours=3), "start"),
    ]
    for batch_no, batch in enumerate([on_time_alerts, late_alerts, late_alerts]):
        period_table.apply(table(spark, "monitor_alerts", batch), batch_no)
    assert rows_of(
        period_table.changes.read(), "batch_no", "seq", "change_kind", "stop_ts"
    ) == [
        (0, 1, "insert", ago(hours=5)),
        (0, 3, "insert", None),
        (1, 1, "update", ago(hours=8)),
        (1, 3, "delete", None),
        (1, 5, "insert", ago(hours=5)),
        (1, 6, "insert", None),
    ]


@pytest.mark.parametrize("n_days", [12, 900])
def test_incremental_periods_match_full_rebuild_after_retries(
    spark, tmp_path, monkeypatch, n_days
):
    rng = Random(2)
    alert_types = ["start", "start", "stop", "offline_start", "offline_stop"]
    alerts = [
        make_alert_row(
            seq, ago(days=rng.randrange(n_days)), rng.choice(alert_types), f"m{seq % 7}"
        )
        for seq in range(300)
    ]
    rng.shuffle(alerts)
    period_table = IncrementalPeriodTable(spark, str(tmp_path))
    for batch_no, batch in enumerate([alerts[:230], alerts[220:270], alerts[270:]]):
        batch_df = table(spark, "monitor_alerts", batch)
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                [period_table.periods, period_table.changes][batch_no % 2],
                "_commit",
                lambda _: 1 / 0,
            )
            period_table.apply(batch_df, batch_no)
        period_table.apply(batch_df, batch_no)
    expected_df = state_intervals(table(spark, "monitor_alerts", alerts)).where(
        "state != 'idle'"
    )
    assert rows_of(period_table.read(), *expected_df.columns) == rows_of(expected_df)


def test_year_old_alert_reads_and_rewrites_only_nearby_partitions(
    spark, tmp_path, monkeypatch
):
    alerts = [
        make_alert_row(n, ago(days=2 * n), ["start", "stop"][n % 2])
        for n in range(1, 200)
    ]
    new_alerts = [
        make_alert_row(500, ago(days=363), "stop"),
        make_alert_row(501, ago(hours=1), "start"),
    ]
    period_table = IncrementalPeriodTable(spark, str(tmp_path))
    read_partitions = set()
    original_load = KeyedTable._load
    period_table.apply(table(spark, "monitor_alerts", alerts), 0)
    initial_partitions = set(tmp_path.glob("periods/*/week=*"))

    def spy(self, folders):
        read_partitions.update(folders)
        return original_load(self, folders)

    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "COMPACT_AFTER", 1)
        patch.setattr(KeyedTable, "_load", spy)
        period_table.apply(table(spark, "monitor_alerts", new_alerts), 1)

    rewritten = {
        path.name
        for path in set(tmp_path.glob("periods/*/week=*")) - initial_partitions
    }
    assert (
        len(initial_partitions) > 50
        and len(read_partitions) <= 6
        and len(rewritten) <= 3
    )
    expected_df = state_intervals(
        table(spark, "monitor_alerts", alerts + new_alerts)
    ).where("state != 'idle'")
    assert rows_of(period_table.read(), *expected_df.columns) == rows_of(expected_df)


def test_late_arriving_poll_does_not_overwrite_newer_register_values(spark, tmp_path):
    register = MonitorRegister(spark, str(tmp_path))
    newer_poll = [make_status_row("A", named=False, record_id=1)]
    older_poll = [
        make_status_row(name, poll=ago(hours=1), record_id=9) for name in "AB"
    ]
    for batch in (newer_poll, older_poll, older_poll):
        register.apply(table(spark, "monitor_status", batch))
    assert rows_of(register.read(), "monitor_id", "name", "first_seen", "listed") == [
        ("A", None, ago(hours=1), True),
        ("B", "B", ago(hours=1), False),
    ]


def test_spans_are_remerged_only_near_new_rows_or_week_boundaries(
    spark, tmp_path, monkeypatch
):
    input_counts = []
    original_merge_spans = incremental.merge_spans

    def spy(spans_df, *args, **kwargs):
        input_counts.append(spans_df.count())
        return original_merge_spans(spans_df, *args, **kwargs)

    monkeypatch.setattr(incremental, "merge_spans", spy)
    span_table = IncrementalSpanTable(spark, str(tmp_path), 10, ("n",))
    isolated_times = range(1000, 11_000, 100)
    for batch_no, times in enumerate(
        [[*isolated_times, WEEK - 30, WEEK - 10], [WEEK - 20, WEEK]]
    ):
        events_df = create_local_df(spark, zip(times), "micros bigint").selectExpr(
            "'a' AS provider",
            "'m' AS monitor_id",
            "timestamp_micros(micros) AS ts",
            "1 AS n",
        )
        span_table.apply(events_df, batch_no)
    expected = [*((time, time, 1) for time in isolated_times), (WEEK - 30, WEEK, 4)]
    assert rows_of(span_table.read(), "start", "stop", "n") == expected
    assert input_counts == [102, 4, 2]


def test_on_time_alerts_across_many_weeks_need_one_search_per_monitor(
    spark, tmp_path, monkeypatch
):
    search_counts = []
    original_search = incremental._until_settled

    def spy(updates_df, periods):
        search_counts.append(updates_df.count())
        return original_search(updates_df, periods)

    monkeypatch.setattr(incremental, "_until_settled", spy)
    alerts = [
        make_alert_row(n, ago(weeks=20 - n), ["start", "stop"][n % 2])
        for n in range(20)
    ]
    period_table = IncrementalPeriodTable(spark, str(tmp_path))
    for batch_no, batch in enumerate([alerts[:9], alerts[9:]]):
        period_table.apply(table(spark, "monitor_alerts", batch), batch_no)
    assert rows_of(period_table.read(), "seq", "duration_min") == [
        (n, 10_080) for n in range(0, 20, 2)
    ]
    assert search_counts == [1, 1]
