"""Tests for physical plan properties that determine whether jobs scale to large tables."""

from __future__ import annotations

import json
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tailwater.functions.projection import with_lon_lat
from tailwater.operators import impact, periods, reports, status
from tailwater.operators.geometry import reproject_features
from tailwater.operators.placement import with_grid_cell
from tailwater.queries.inputs import AS_OF, Inputs
from tailwater.session import (
    BROADCAST_BYTES,
    CHECKPOINT_DIR,
    HOT_KEY_ROWS,
    materialize,
    materialize_and_check_size,
    new_workspace_path,
    get_checkpoint_dir,
)
from tailwater.sources import tables
from tailwater.sources.geojson import read_features
from tailwater.sources.status_feeds import parse_lines
from tests.building import make_status_row, rows_of, table, make_valley_rasters


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def inputs(spark, small_tables) -> Inputs:
    return Inputs(spark, small_tables)


def steps(plan_text: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


def test_latest_snapshot_filter_is_pushed_down_to_scan(inputs, plan):
    plan_text = plan(inputs.recent_sources())
    assert re.search(r"PushedFilters: .*In\(snapshot_ts", plan_text)
    assert "landed_ts" not in plan_text and "Partial" in plan_text


def test_state_periods_and_warning_periods_share_one_shuffle(inputs, plan):
    plan_text = plan(periods.state_periods(inputs.alerts(), AS_OF))
    assert (steps(plan_text, "Exchange"), steps(plan_text, "Sort")) == (1, 1)
    assert "LessThanOrEqual(ts" in plan_text and "received_ts" not in plan_text
    assert (
        steps(
            plan(reports.compute_warning_periods(inputs.spans("discharging"), AS_OF)),
            "Exchange",
        )
        == 1
    )


def test_hot_key_handling_adds_no_alert_scan_to_final_plan(
    inputs, plan, tune, tmp_path
):
    tune(HOT_KEY_ROWS, 100)
    skewed_df = inputs.alerts().withColumns(
        {"provider": F.lit("a"), "monitor_id": F.lit("m")}
    )
    skewed_df.write.parquet(f"{tmp_path}/monitor_alerts.parquet")
    plan_text = plan(Inputs(inputs.spark, str(tmp_path)).periods("discharging"))
    assert "_slice" in plan_text and steps(plan_text, "Scan parquet") == 1


def test_provider_joins_do_not_shuffle_with_auto_broadcast_disabled(inputs, plan):
    session = inputs.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(session, inputs.tables)
    parsed_df = parse_lines(inputs.table("status_lines"), inputs.table("providers"))
    for df in (parsed_df, with_grid_cell(inputs.status(), inputs.table("grid_meta"))):
        assert steps(plan(df), "Exchange") == 0


def test_table_is_broadcastable_only_within_size_threshold(spark, tune):
    tune(BROADCAST_BYTES, 100_000)
    for width, is_broadcastable in ((10, True), (2000, False)):
        df = spark.range(100).selectExpr(f"repeat(string(id), {width}) AS text")
        assert materialize_and_check_size(df)[1] == is_broadcastable


def test_raises_when_provider_limit_is_exceeded(inputs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PROVIDERS", 3)
    with pytest.raises(ValueError, match="more than 3 providers"):
        inputs.table("grid_meta")


def test_parsing_and_reprojection_add_no_shuffle_and_parse_once(inputs, plan):
    parsed_df = parse_lines(inputs.table("status_lines"), inputs.table("providers"))
    valid_df = parsed_df.where("reason IS NULL")
    assert plan(valid_df).count("from_csv") == 1
    features_df = materialize(inputs.features())
    for df in (
        valid_df,
        reproject_features(features_df),
        with_lon_lat(inputs.status()),
    ):
        plan_text = plan(df)
        assert steps(plan_text, "Exchange") == 0 and "Python" not in plan_text


def test_large_document_is_split_across_partitions(spark):
    document = json.dumps({"features": [{"geometry": None}] * 20_000})
    features_df = read_features(table(spark, "geo_collections", [(1, "a", document)]))
    partition_sizes = rows_of(
        features_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(size for (size,) in partition_sizes) == 20_000 and max(
        partition_sizes
    ) <= (10_000,)


def test_workspace_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR) in new_workspace_path(spark, "job")


def test_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_label_arrays_are_not_shuffled_when_network_is_too_large_to_broadcast(
    spark, plan
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES.key, "0")
    status_df = table(
        session,
        "monitor_status",
        [make_status_row("B"), make_status_row("A", 7), make_status_row("C", 2)],
    )
    points_df = impact.downstream_info(
        *make_valley_rasters(session).trace(status.get_current_discharges(status_df))
    )
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .*", plan(points_df), re.MULTILINE
    )
    assert exchanges and not re.search("labels#|sources#|buf#", "".join(exchanges))
    assert rows_of(points_df.where("node_id IN (4, 7)"), "n_upstream", "labels") == [
        (2, ["B", "C"]),
        (3, ["A", "B", "C"]),
    ]
