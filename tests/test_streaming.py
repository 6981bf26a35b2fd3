from __future__ import annotations

import gzip
import json
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tailwater.queries.inputs import AS_OF
from tailwater.sources.tables import create_local_df
from tailwater.streaming import alerts, status
from tailwater.streaming.base import StreamJob, replay
from tests.building import (
    NORTH,
    POSITION_SCHEMA,
    WEST,
    ago,
    make_alert_row,
    make_status_row,
    rows_of,
    table,
    make_valley_rasters,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one batch per job input and processes all available data."""
    batch_ids = count()

    def write_inputs_and_run(job: StreamJob, *batches: list[tuple]):
        for name, rows in zip(job.inputs, batches):
            table(spark, name, rows).coalesce(1).write.parquet(
                f"{tmp_path}/in/{name}/{next(batch_ids)}"
            )
        query = job.follow(f"{tmp_path}/in")
        query.awaitTermination()
        return query

    return write_inputs_and_run


@pytest.mark.parametrize(
    "writes_first", [False, True], ids=["before writing", "after writing"]
)
def test_failed_batch_is_applied_exactly_once(spark, tmp_path, deliver, writes_first):
    class FailingJob(alerts.ChatterBurstsJob):
        def write_batch(self, batch_df, batch_id):
            if writes_first:
                super().write_batch(batch_df, batch_id)
            raise OSError("the job died")

    alert_rows = [
        make_alert_row(i, ago(minutes=10 * i), ["start", "stop"][i % 2])
        for i in range(13)
    ]
    job_dir = f"{tmp_path}/job"
    middle_alert = alert_rows.pop(6)
    deliver(job := alerts.ChatterBurstsJob(spark, job_dir), alert_rows)
    assert job.read().isEmpty()
    with pytest.raises(StreamingQueryException):
        deliver(FailingJob(spark, job_dir), [middle_alert, alert_rows[0]])
    deliver(job := alerts.ChatterBurstsJob(spark, job_dir))
    assert rows_of(job.read()) == [("a", "m", ago(hours=2), AS_OF, 13, 7)]


def test_late_alert_does_not_overwrite_newer_monitor_state(spark, tmp_path, deliver):
    job = alerts.MonitorStateJob(spark, f"{tmp_path}/job")
    deliver(job, [make_alert_row(1, ago(hours=1), "start")])
    deliver(job, [make_alert_row(2, ago(days=90), "stop")])
    monitor_states = rows_of(job.read(), "state", "last_seq", "last_stop_ts")
    assert monitor_states == [("discharging", 1, ago(days=90))]


def test_late_poll_splits_feed_gap(spark, tmp_path, deliver):
    job = status.FeedGapsJob(spark, f"{tmp_path}/job")
    deliver(
        job,
        [
            make_status_row("A", poll=ago(hours=2)),
            make_status_row("A"),
            make_status_row("B", poll=ago(hours=1)),
        ],
    )
    assert rows_of(job.read(), "monitor_id", "gap_min") == [("A", 120), ("B", 60)]
    deliver(job, [make_status_row("A", poll=ago(minutes=40))])
    assert rows_of(job.read(), "gap_min", "back_at") == [
        (60, None),
        (80, ago(minutes=40)),
    ]


@pytest.mark.parametrize(
    "kind",
    [alerts.AlertCountsJob, alerts.RecentDischargersJob, alerts.StartConfirmationJob],
)
def test_watermark_bounds_state_and_preserves_results(spark, tmp_path, deliver, kind):
    alert_rows = [
        make_alert_row(days, ago(days=days), "start") for days in range(0, 300, 3)
    ]
    polls = [make_status_row("m", poll=ts) for _, _, _, ts, *_ in alert_rows]
    job = kind(spark, f"{tmp_path}/job", lateness="7 days")
    query = deliver(job, alert_rows, polls)
    assert (
        0 < sum(state.numRowsTotal for state in query.lastProgress.stateOperators) < 15
    )
    assert job.read().count() == len(alert_rows) * (
        8 if kind is alerts.RecentDischargersJob else 1
    )


def test_impact_uses_latest_snapshot_despite_partial_and_late_polls(
    spark, tmp_path, deliver
):
    network = make_valley_rasters(spark).whole().materialized()
    job = status.ImpactRefreshJob(
        spark, f"{tmp_path}/job", network, "ab", site=str(tmp_path)
    )

    def get_sources_at_outlet() -> list[tuple]:
        outlet = job.read().where("node_id = 10 AND scenario = 'excl_48hrs'")
        return rows_of(outlet, "provider", "labels")

    deliver(
        job,
        [
            make_status_row("A"),
            make_status_row("B", 2),
            make_status_row("X", provider="b"),
        ],
    )
    assert get_sources_at_outlet() == [("a", ["A", "B"]), ("b", ["X"])]
    full_refresh_at = job.publication.completed_at()
    assert full_refresh_at is not None

    late_poll = make_status_row("Y", provider="b", poll=ago(hours=1), record_id=7)
    deliver(
        job,
        [
            make_status_row("C", 9),
            make_status_row("A", 0, "idle", record_id=5),
            late_poll,
        ],
    )
    assert get_sources_at_outlet() == [("a", ["B", "C"]), ("b", ["X"])]
    assert {
        entry.run_id for entry in job.publication.visible() if entry.provider == "b"
    } == {"batch-0"}

    deliver(job, [make_status_row("B", 2, "idle", poll=ago(minutes=-15))])
    assert get_sources_at_outlet() == [("b", ["X"])]
    assert job.publication.completed_at() == full_refresh_at
    site_dir = tmp_path / "downstream_impact"
    assert (site_dir / "a" / "a_timestamp.txt").read_text() == "2024-01-31T00:15:00"
    for provider, n_points in (("a", 0), ("b", 4)):
        geojson_path = site_dir / provider / f"{provider}_info_now_excl_48hrs.geojson"
        assert len(json.loads(geojson_path.read_bytes())["features"]) == n_points


def test_confirmation_joins_late_data_on_either_side_without_state(
    spark, tmp_path, deliver
):
    job = alerts.StartConfirmationJob(spark, f"{tmp_path}/job")
    deliver(
        job,
        [make_alert_row(1, ago(days=365), "start")],
        [make_status_row("m", poll=ago(days=300))],
    )
    too_early = make_alert_row(3, ago(days=300, minutes=30, microseconds=1), "start")
    starts = [make_alert_row(2, ago(days=300, minutes=30), "start"), too_early]
    query = deliver(
        job, starts, [make_status_row("m", poll=ago(days=365)), make_status_row("m")]
    )
    assert rows_of(job.read(), "seq", "delay_min") == [(1, 0), (2, 30)]
    assert not query.lastProgress.stateOperators


def test_site_warnings_extend_exactly_two_kilometres_downstream(
    spark, tmp_path, deliver
):
    outfalls = create_local_df(
        spark, [("a", "m", WEST + 1500, NORTH - 500)], POSITION_SCHEMA
    )
    site_rows = [(1, row, "a", WEST + 1500, NORTH - 1000 * row) for row in (2, 3)]
    schema = (
        "collection_id bigint, feature_idx int, provider string, x double, y double"
    )
    sites = create_local_df(spark, site_rows, schema)
    job = alerts.SiteWarningsJob(
        spark, f"{tmp_path}/job", outfalls, sites, make_valley_rasters(spark)
    )
    deliver(job, [make_alert_row(1, AS_OF, "start"), make_alert_row(2, AS_OF, "stop")])
    deliver(
        job,
        [make_alert_row(1, AS_OF, "start"), make_alert_row(3, ago(days=9), "start")],
    )
    assert rows_of(job.read()) == [(1, 2, 2, 1, ago(days=9), AS_OF)]


def test_late_feed_line_updates_poll_counts(spark, tmp_path, deliver):
    job = status.FeedIngestJob(
        spark, f"{tmp_path}/job", table(spark, "providers", [("a", "csv")])
    )
    # Synthetic feed lines; the second is intentionally truncated.
    deliver(job, [(1, "a", AS_OF, "m,,,,,SPILL,"), (2, "a", AS_OF, "n,,")])
    deliver(job, [(3, "a", AS_OF, "m,,,,,DRY,")])
    assert rows_of(job.read()) == [("a", AS_OF, 3, 1, 1, 0, 1, 0)]


def test_single_feed_file_is_parsed_and_written_in_parallel(spark, tmp_path, deliver):
    partition_sizes = []

    class InstrumentedJob(status.FeedIngestJob):
        def write_batch(self, batch_df, batch_id):
            partition_sizes.extend(
                rows_of(batch_df.groupBy(F.spark_partition_id()).count(), "count")
            )
            super().write_batch(batch_df, batch_id)

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job = InstrumentedJob(
        session, f"{tmp_path}/job", table(session, "providers", [("a", "csv")])
    )
    # Synthetic feed lines.
    deliver(job, [(i, "a", AS_OF, f"m{i},,,,,SPILL,") for i in range(400)])
    assert rows_of(job.read()) == [("a", AS_OF, 400, 0, 0, 400, 0, 0)]
    assert (
        max(partition_sizes) < (200,) and len(job.store.status.read().inputFiles()) > 1
    )


def test_streaming_impact_output_keeps_all_labels_and_is_compressed(
    spark, tmp_path, deliver
):
    job = status.ImpactRefreshJob(
        spark, f"{tmp_path}/job", make_valley_rasters(spark).whole().materialized()
    )
    names = [f"Outfall number {i:03}" for i in range(300)]
    deliver(job, [make_status_row(name) for name in names])
    assert rows_of(job.read(), "labels") == [(names,)] * 8
    compressed = [
        path.read_bytes() for path in tmp_path.rglob("product=points_*/*/part-*")
    ]
    assert 4 * sum(map(len, compressed)) < sum(
        len(gzip.decompress(data)) for data in compressed
    )


def test_replay_writes_input_batches_without_partition_by(spark, tmp_path, monkeypatch):
    partition_columns = set()
    original_partition_by = DataFrameWriter.partitionBy

    def spy(writer, *columns):
        partition_columns.update(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy)
    alert_rows = [
        make_alert_row(i, ago(hours=9 - i), ["start", "stop"][i % 2]) for i in range(9)
    ]
    monitor_states = replay(
        alerts.MonitorStateJob(spark, str(tmp_path)),
        table(spark, "monitor_alerts", alert_rows),
    )
    assert rows_of(monitor_states, "state", "last_seq") == [("discharging", 8)]
    for batch_id in range(3):
        batch_df = spark.read.parquet(f"{tmp_path}/inbox/monitor_alerts/{batch_id}")
        assert rows_of(batch_df) == alert_rows[3 * batch_id : 3 * batch_id + 3]
    assert partition_columns == {"week"}


def test_confirmation_writes_single_week_partition_in_parallel(
    spark, tmp_path, deliver
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job = alerts.StartConfirmationJob(session, f"{tmp_path}/job")
    names = [*map(str, range(100))]
    starts = [
        make_alert_row(seq, ago(minutes=5), "start", name)
        for seq, name in enumerate(names)
    ]
    deliver(job, starts, [make_status_row(name) for name in names])
    assert rows_of(job.read(), "seq", "delay_min") == [(seq, 5) for seq in range(100)]
    for stored_df in (job.events.read(), job.confirmed.read()):
        (max_file_rows,) = max(
            rows_of(stored_df.groupBy(F.input_file_name()).count(), "count")
        )
        assert max_file_rows < stored_df.count() / 2
