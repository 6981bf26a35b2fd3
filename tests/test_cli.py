from __future__ import annotations

import json

import pytest

from tailwater import cli
from tailwater.queries.streams_sql import STREAM_MONITOR_STATE
from tailwater.sources.tables import read_table
from tailwater.streaming.alerts import MonitorStateJob
from tests.building import read_all_files
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark, small_tables, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main([*map(str, args), "--tables", small_tables])


def test_refresh_provider_publishes_from_stored_network(run, tmp_path):
    network_dir = tmp_path / "network"
    documents_dir = tmp_path / "documents"
    assert run("build-network", "--output", network_dir) == 0
    options = (
        "--run-time",
        "2024-01-31T00:00",
        "--network",
        network_dir,
        "--documents",
        documents_dir,
    )
    assert (
        run(
            "refresh-provider", "--provider", "avenmere", "--output", tmp_path, *options
        )
        == 0
    )
    for product in ("now", "info_now", "discharges_to_date"):
        assert (
            tmp_path / product / "avenmere_timestamp.txt"
        ).read_text() == "2024-01-31T00:00:00"
    assert {
        path.name
        for path in documents_dir.glob("*json")
        if json.loads(path.read_bytes())
    } == {
        "avenmere_now_incl_48hrs.geojson",
        "avenmere_info_now_incl_48hrs.geojson",
        "avenmere_up_to_now.json",
        "avenmere_up_to_now_offline.json",
    }
    assert (
        documents_dir / "avenmere_timestamp.txt"
    ).read_text() == "2024-01-31T00:00:00"

    files_before = read_all_files(tmp_path)
    assert (
        run(
            "refresh-provider", "--provider", "avenmere", "--output", tmp_path, *options
        )
        == 0
    )
    assert read_all_files(tmp_path) == files_before


def test_refresh_returns_incomplete_when_provider_is_missing(run, tmp_path):
    assert (
        run("refresh", "--output", tmp_path, "--run-time", "2020-01-01")
        == cli.INCOMPLETE
    )
    assert not (tmp_path / "global_timestamp.txt").exists()


def test_stream_rejects_unsupported_lateness_option(run, tmp_path):
    with pytest.raises(SystemExit):
        run(
            "stream",
            "impact",
            "--inbox",
            tmp_path,
            "--output",
            tmp_path,
            "--lateness",
            "1 day",
        )


def test_stream_processes_input_in_multiple_micro_batches(
    spark, small_tables, run, tmp_path
):
    alerts_df = read_table(spark, small_tables, "monitor_alerts")
    alerts_df.repartition(2).write.parquet(f"{tmp_path}/inbox/monitor_alerts")
    path_options = ("--inbox", tmp_path / "inbox", "--output", tmp_path / "job")
    assert run("stream", "monitor-state", *path_options, "--max-files", 1) == 0
    job = MonitorStateJob(spark, f"{tmp_path}/job")
    assert job.board.has_batch(1)
    assert_matches_sql(job.read(), STREAM_MONITOR_STATE, small_tables)


def test_lists_queries_and_runs_as_of_timestamp(spark, run, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "recent_discharges: The monitors" in capsys.readouterr().out
    run(
        "query",
        "latest_snapshot",
        "--as-of",
        "2024-01-30 06:00",
        "--save",
        tmp_path / "result",
    )
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert saved_df.selectExpr(
        "max(snapshot_ts) <= TIMESTAMP '2024-01-30 06:00:00Z'"
    ).first()[0]
