"""Tests for reads concurrent with a writer and crash recovery at each commit step."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from tailwater.queries.inputs import AS_OF
from tailwater.sinks.keyed_table import KeyedTable
from tailwater.sinks.publication import Publication, Upload
from tailwater.sources.tables import create_local_df
from tailwater.storage import CommitLog, Folder
from tests.building import ago, rows_of


def read_during_write(write, read) -> list:
    with ThreadPoolExecutor(1) as pool:
        write_future, results = pool.submit(write), []
        while not write_future.done():
            results.append(read())
        write_future.result()
    return results


def make_upload(version: int) -> Upload:
    return Upload(
        str(version), "a", "numbers", ago(seconds=-version), AS_OF, version, "runs"
    )


def test_concurrent_reader_always_sees_committed_result(spark, tmp_path):
    writer, reader = (Publication(spark, str(tmp_path)) for _ in range(2))
    writer.release([make_upload(0)])
    results = read_during_write(
        lambda: [writer.release([make_upload(version)]) for version in range(1, 201)],
        lambda: (reader.visible()[0].n_rows, reader.updated_at("a")),
    )
    assert results == sorted(results) and len(set(results)) > 20
    assert {len(timestamp) for _, timestamp in results} == {19}


@pytest.mark.parametrize("step", ["write_text", "make", "move"])
@pytest.mark.parametrize("is_done", [False, True], ids=["before", "after"])
def test_crash_at_any_commit_step_causes_no_data_loss(
    spark, tmp_path, monkeypatch, step, is_done
):
    table = KeyedTable(spark, str(tmp_path), "n int", [])
    original_method = getattr(Folder, step)

    def crash(*args):
        if is_done:
            original_method(*args)
        raise OSError("the job died")

    table.append(create_local_df(spark, [(0,)], "n int"), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, step, crash)
        table.append(create_local_df(spark, [(1,)], "n int"), 1)
    assert rows_of(table.read()) in ([(0,)], [(0,), (1,)])
    table.append(create_local_df(spark, [(1,)], "n int"), 1)
    assert rows_of(table.read()) == [(0,), (1,)]


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    log = CommitLog(Folder(spark, str(tmp_path)))
    log.append("first", after=0)
    with pytest.raises(FileExistsError):
        log.append("second", after=0)
    assert log.latest() == (1, "first")
