"""Report tests on small, hand-checkable datasets. Span times are offsets from the Unix epoch."""

from __future__ import annotations

from datetime import date

from tailwater.functions.times import DAY, EPOCH, HOUR, MINUTE, from_micros
from tailwater.operators import audit, neighbours, reports, status
from tailwater.queries.inputs import AS_OF
from tailwater.sources.tables import create_local_df
from tests.building import (
    POSITION_SCHEMA,
    ago,
    make_alert_row,
    assert_rows,
    make_status_row,
    spans,
    table,
)


def test_annual_summary_splits_hours_by_year_and_counts_periods_in_start_year(spark):
    timeline = spans(
        spark,
        ("A", -3 * HOUR, -HOUR, "offline"),
        ("A", -HOUR, 2 * HOUR),
        ("A", 2 * HOUR, 8 * HOUR, "idle"),
        ("B", -HOUR, 0),
    )
    assert_rows(
        reports.annual_summary(timeline).drop("provider"),
        ("A", 1969, 1, 3, 1, 2, 1 / 3),
        ("A", 1970, 0, 8, 2, 0, 1),
        ("B", 1969, 1, 1, 1, 0, 1),
    )


def test_daily_hours_treats_stop_as_exclusive_and_includes_empty_days(spark):
    discharges = spans(spark, ("A", 20 * HOUR, 22 * HOUR), ("B", 22 * HOUR, 25 * HOUR))
    assert_rows(
        reports.compute_daily_hours(discharges, from_micros(8 * DAY)).drop("provider"),
        (date(1970, 1, 1), 4, 2, 4, 1, from_micros(20 * HOUR)),
        (date(1970, 1, 2), 1, 1, 5, 1, from_micros(DAY)),
        *((date(1970, 1, day), 0, 0, 5, 0, None) for day in range(3, 8)),
        (date(1970, 1, 8), 0, 0, 1, 0, None),
    )


def test_discharge_cube_includes_band_lower_bounds_and_interpolates_median(spark):
    durations = [("A", 0), ("A", 15 * MINUTE), ("B", 45 * MINUTE), ("B", 12 * HOUR)]
    cube = reports.discharge_cube(
        spans(spark, *((name, 0, stop) for name, stop in durations))
    )
    assert_rows(
        cube.where("provider = 'all' AND utc_month = '1970-01'").drop(
            "provider", "utc_month"
        ),
        *(("all", 4, 2, 13, 30), ("long", 1, 1, 12, 720)),
        *(("medium", 2, 2, 1, 30), ("short", 1, 1, 0, 0)),
    )


def test_ranking_breaks_ties_by_name_and_keeps_previous_rank_outside_top_n(spark):
    discharges = spans(spark, ("b", -HOUR, HOUR), ("B", -HOUR, HOUR), ("b", DAY, DAY))
    assert_rows(
        reports.rank_top_dischargers(discharges, top=1).drop("provider"),
        (date(1969, 12, 1), 1, "B", 2, 0.5, None),
        (date(1970, 1, 1), 1, "b", 0, None, 2),
    )


def test_warning_period_continues_across_gap_of_exactly_two_days(spark):
    after_gap = 97 * HOUR + 1
    discharges = spans(
        spark, ("A", 0, HOUR), ("A", 49 * HOUR, 49 * HOUR), ("A", after_gap, after_gap)
    )
    assert_rows(
        reports.compute_warning_periods(discharges, from_micros(5 * DAY)).drop(
            "provider", "monitor_id"
        ),
        (EPOCH, from_micros(49 * HOUR), from_micros(97 * HOUR), 2, 1),
        (from_micros(after_gap), from_micros(after_gap), from_micros(5 * DAY), 1, 0),
    )


def test_outage_is_suspect_while_any_neighbour_discharges(spark):
    periods = spans(
        spark,
        *(("A", 0, 10 * HOUR, "offline"), ("A", 11 * HOUR, 12 * HOUR, "offline")),
        *(("B", -HOUR, 2 * HOUR), ("B", 9 * HOUR, 11 * HOUR), ("C", HOUR, 3 * HOUR)),
        ("far", 0, DAY),
    )
    rows = [
        ("a", name, x, 9)
        for name, x in {"A": 1, "B": 251, "C": 2, "far": 251.01}.items()
    ]
    positions = create_local_df(spark, rows, POSITION_SCHEMA)
    assert_rows(
        neighbours.find_suspect_outages(periods, positions),
        ("a", "A", 0, EPOCH, 10, 2, 4),
    )


def test_audit_counts_each_data_quality_issue(spark):
    alert_rows = [
        make_alert_row(1, ago(hours=9), "stop"),
        *[make_alert_row(2, ago(hours=8), " START ")] * 2,
        (3, "a", "m", ago(hours=5), "offline_stop", ago(hours=4)),
        (4, "a", "m", ago(hours=7), "start", ago(hours=3)),
        (5, "a", "m", ago(hours=1), "offline_start", ago(hours=2)),
        make_alert_row(6, AS_OF, "restart"),
    ]
    assert_rows(
        audit.audit_alerts(table(spark, "monitor_alerts", alert_rows)),
        ("a", 7, *[1] * 6, 2),
    )


def test_reconcile_status_uses_alerts_at_or_before_poll_time(spark):
    states = {3: "?", 2: "discharging", 1: "idle", 0: " Idle"}
    polls = [
        make_status_row("m", state=state, poll=ago(hours=hours))
        for hours, state in states.items()
    ]
    alert_rows = [
        make_alert_row(2, ago(hours=2), "start"),
        make_alert_row(1, ago(hours=2), "stop"),
    ]
    reconciled = audit.reconcile_status(
        table(spark, "monitor_status", polls),
        table(spark, "monitor_alerts", alert_rows),
    )
    assert_rows(
        reconciled.drop("provider", "monitor_id"),
        ("discharging", "discharging", 1, ago(hours=2), ago(hours=2)),
        ("idle", "discharging", 2, ago(hours=1), AS_OF),
        ("unknown", "none", 1, ago(hours=3), ago(hours=3)),
    )


def test_derive_alerts_skips_unknown_states_and_applies_corrections(spark):
    states = {4: "discharging", 3: "?", 2: "offline", 1: "discharging", 0: "idle"}
    polls = [
        make_status_row("m", state=state, poll=ago(hours=hours))
        for hours, state in states.items()
    ]
    polls.append(make_status_row("m", state="idle", poll=ago(hours=1), record_id=1))
    assert_rows(
        status.derive_alerts(table(spark, "monitor_status", polls)).drop(
            "provider", "monitor_id"
        ),
        (ago(hours=4), None, "start"),
        (ago(hours=2), ago(hours=4), "offline_start"),
        (ago(hours=1), ago(hours=2), "offline_stop"),
    )


def test_reverting_attributes_creates_new_version(spark):
    polls = [
        make_status_row("m", poll=ago(hours=hours), named=hours == 1)
        for hours in (9, 2, 1, 0)
    ]
    versions = status.build_attribute_history(table(spark, "monitor_status", polls))
    assert_rows(
        versions.select("version_no", "name", "valid_from", "valid_to", "n_snapshots"),
        (1, None, ago(hours=9), ago(hours=1), 2),
        (2, "m", ago(hours=1), AS_OF, 1),
        (3, None, AS_OF, None, 1),
    )
