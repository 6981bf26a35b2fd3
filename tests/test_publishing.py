from __future__ import annotations

import json
from pathlib import Path

import pandas as pd
import pytest

from tailwater.functions.times import format_iso_seconds, utc
from tailwater.operators.audit import audit_freshness
from tailwater.plans.refresh import ImpactMap, RunReport
from tailwater.queries.inputs import AS_OF
from tailwater.queries.publishing import (
    export_history_columns,
    export_legacy_multiline,
    export_point_collections,
)
from tailwater.sinks.publication import Publication, Run
from tailwater.sources.tables import create_local_df
from tailwater.storage import Folder
from tests.building import (
    ago,
    read_all_files,
    make_status_row,
    rows_of,
    table,
    make_valley_rasters,
)

SPECIAL_CHARS_NAME = "b/c: 100% 'd'"


def read_exported_features(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in folder.glob("part-*")
        for line in part.read_text().splitlines()
    ]


@pytest.fixture(scope="module")
def network(spark):
    return make_valley_rasters(spark).whole().materialized()


def stage(publication: Publication, hours_ago: int, **values: list[int]):
    """Stage a run with one integer per row, renaming provider 'b' to SPECIAL_CHARS_NAME."""
    values = {
        SPECIAL_CHARS_NAME if name == "b" else name: numbers
        for name, numbers in values.items()
    }
    rows = [
        (name, "numbers", number)
        for name, numbers in values.items()
        for number in numbers
    ]
    df = create_local_df(
        publication.spark, rows, "provider string, product string, n int"
    )
    run = Run.at(ago(hours=hours_ago))
    return publication.stage(df, run, ["numbers"], dict.fromkeys(values, run.run_ts))


def read_published_rows(publication: Publication) -> list[tuple]:
    return rows_of(publication.read(["numbers"], "n int"), "provider", "n")


def test_read_returns_latest_released_run_per_provider(spark, tmp_path):
    publication = Publication(spark, str(tmp_path))
    assert read_published_rows(publication) == []
    publication.release(stage(publication, 4, a=[1], b=[2]))
    assert read_published_rows(publication) == [("a", 1), (SPECIAL_CHARS_NAME, 2)]

    publication.release(stage(publication, 3, a=[3], b=[]))
    assert read_published_rows(publication) == [("a", 3)]

    publication.release(stage(publication, 2, a=[4]))
    stage(publication, 1, a=[5], b=[6])
    publication.release(stage(publication, 2, a=[4]))
    publication.release(stage(publication, 9, a=[7]))
    assert read_published_rows(publication) == [("a", 4)]
    assert publication.updated_at("a") == format_iso_seconds(ago(hours=2))

    providers_df = table(
        spark, "providers", [("a", "flat"), (SPECIAL_CHARS_NAME, "flat")]
    )
    freshness_df = audit_freshness(
        publication.manifest(), providers_df, AS_OF, ["numbers"]
    )
    assert rows_of(freshness_df, "provider", "age_min", "n_rows") == [
        ("*", 180, None),
        ("a", 120, 1),
        (SPECIAL_CHARS_NAME, 180, 0),
    ]


def test_restart_writes_timestamp_missing_after_failed_release(
    spark, tmp_path, monkeypatch
):
    publication = Publication(spark, str(tmp_path))
    original_write_text = Folder.write_text

    def fail_on_timestamps(folder, name, text):
        if name.endswith("timestamp.txt"):
            raise OSError("the store is unreachable")
        original_write_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", fail_on_timestamps)
        publication.release(stage(publication, 1, a=[1]))
    publication.release([])
    assert publication.updated_at("a") == format_iso_seconds(ago(hours=1))


def test_refresh_publishes_geojson_and_is_idempotent(spark, network, tmp_path):
    status_rows = [
        make_status_row("A", 9),
        make_status_row("B", 0, "idle", provider="b", poll=ago(minutes=5)),
    ]
    status_df = table(spark, "monitor_status", status_rows)
    run = Run.at(AS_OF)
    impact_map = ImpactMap(Publication(spark, str(tmp_path / "map")))

    assert impact_map.refresh(status_df, network, run, "abc") == RunReport(
        ["a", "b"], [], ["c"]
    )
    assert impact_map.publication.completed_at() is None
    assert (tmp_path / "map" / "b_timestamp.txt").read_text() == "2024-01-30T23:55:00"
    paths = {
        (u.provider, u.product): tmp_path / "map" / u.path
        for u in impact_map.publication.visible()
    }
    assert all(path.is_dir() for path in paths.values()) and len(paths) == 8
    assert read_exported_features(paths["b", "points_incl_48hrs"]) == []
    (line,) = read_exported_features(paths["a", "reaches_excl_48hrs"])
    assert (line["type"], line["geometry"]["type"]) == ("Feature", "LineString")
    assert line["geometry"]["coordinates"][0] == pytest.approx([-0.55, 51.66], abs=0.01)

    files_before = read_all_files(tmp_path)
    assert impact_map.refresh(status_df, network, run, "abc") == RunReport(
        [], ["a", "b"], ["c"]
    )
    assert read_all_files(tmp_path) == files_before
    impact_map.refresh(status_df, network, run, "ab")
    impact_map.publication.mark_complete(Run.at(ago(hours=1)))
    assert impact_map.publication.completed_at() == "2024-01-31T00:00:00"

    impact_map.export_documents(str(tmp_path / "site"), ["a", "b"])
    exports = {
        path.name: json.loads(path.read_text()) for path in tmp_path.glob("site/[!.]*")
    }
    assert len(exports) == 8 and {doc["type"] for doc in exports.values()} == {
        "FeatureCollection"
    }
    for provider, lines in (("a", [line["geometry"]["coordinates"]]), ("b", [])):
        (feature,) = exports[f"{provider}_now_excl_48hrs.geojson"]["features"]
        assert feature["geometry"] == {"type": "MultiLineString", "coordinates": lines}
    points = exports["a_info_now_incl_48hrs.geojson"]["features"]
    assert [point["properties"]["labels"] for point in points] == [["A"]] * 5
    assert exports["b_info_now_incl_48hrs.geojson"]["features"] == []


def test_exports_are_valid_json_with_multiple_partitions(spark, small_tables, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df, points_df, periods_df = (
        export(session, small_tables, output=str(tmp_path))
        for export in (
            export_legacy_multiline,
            export_point_collections,
            export_history_columns,
        )
    )
    exports = {path.name: json.loads(path.read_bytes()) for path in tmp_path.iterdir()}
    for name, n_lines in rows_of(lines_df, "file_name", "n_lines"):
        assert (
            len(exports.pop(name)["features"][0]["geometry"]["coordinates"]) == n_lines
        )
    for name, n_points in rows_of(points_df, "file_name", "n_points"):
        assert len(exports.pop(name)["features"]) == n_points
    assert (
        sum(len(columns["Duration"]) for columns in exports.values())
        == periods_df.count()
    )
