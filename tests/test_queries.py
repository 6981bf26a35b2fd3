"""Compare every exact query with its reference implementation in DuckDB SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tailwater.queries import (
    history_sql,
    impact_sql,
    ingest_sql,
    monitors_sql,
    network_sql,
    publishing_sql,
    streams_sql,
)
from tailwater.queries.catalogue import catalogue
from tailwater.session import BLOCK_BITS, BROADCAST_BYTES, HOT_KEY_ROWS, TILE_BITS
from tests.comparing import assert_matches_sql

QUERIES = catalogue()
SQL_MODULES = (
    history_sql,
    impact_sql,
    ingest_sql,
    monitors_sql,
    network_sql,
    publishing_sql,
    streams_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_tables) -> dict[str, Future]:
    """Run the selected queries concurrently with small tiles and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(TILE_BITS.key, "3")
    session.conf.set(HOT_KEY_ROWS.key, "200")

    def run_query(name: str):
        return QUERIES[name](session, awkward_tables).toArrow()

    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_on_edge_case_tables(awkward_results, awkward_tables, name):
    result = awkward_results[name].result()
    assert result.num_rows
    assert_matches_sql(result, STATEMENTS[name], awkward_tables)


@pytest.mark.parametrize(
    "name",
    [
        "refresh_all_providers",
        "downstream_info",
        "publish_discharge_history",
        "ingest_status_feeds",
        "ingest_alert_pages",
        "reproject_feature_collections",
    ],
)
def test_query_on_stored_tables_without_broadcasting_lookups(
    spark, tune, small_tables, name
):
    tune(BROADCAST_BYTES, 0)
    assert_matches_sql(
        QUERIES[name](spark, small_tables), STATEMENTS[name], small_tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "downstream_info",
        "refresh_legacy_provider",
        "product_freshness",
        "discharge_cube",
    ],
)
def test_query_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_tables), STATEMENTS[name], empty_tables
    )


def test_tracing_query_across_many_blocks(spark, tune, small_tables):
    tune(TILE_BITS, 2)
    tune(BLOCK_BITS, 3)
    name = "downstream_info"
    assert_matches_sql(
        QUERIES[name](spark, small_tables), STATEMENTS[name], small_tables
    )


def test_queries_with_stored_network_do_not_require_rasters(
    spark, small_tables, tmp_path
):
    network_path = str(tmp_path / "network")
    QUERIES["build_network"](spark, small_tables, network_path)
    for name in ("providers", "grid_meta", "monitor_status"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_tables}/{name}.parquet")
    for name in ("refresh_all_providers", "trace_downstream"):
        result_df = QUERIES[name](spark, str(tmp_path), network=network_path)
        assert_matches_sql(result_df, STATEMENTS[name], small_tables)


def test_all_sql_expressible_queries_have_reference_sql():
    assert set(QUERIES) - set(STATEMENTS) == {
        "approx_discharging_monitors",
        "approx_duration_quantiles",
        "approx_noisiest_monitors",
        "cluster_monitor_behaviour",
        "convert_layer_files",
        "estimate_unseen_discharge",
        "predict_discharge_duration",
        "predict_next_day_discharge",
        "score_faulty_monitors",
        "simplify_reaches",
    }
