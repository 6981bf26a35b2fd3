"""Compare sketch estimates with exact results from DuckDB."""

from __future__ import annotations

import math

import pytest

from tailwater.operators import sketches
from tailwater.queries import history
from tailwater.queries.inputs_sql import (
    ALL_ALERTS,
    PERIODS,
    micros_to_date,
    build_query,
)
from tests.building import rows_of
from tests.comparing import run_sql


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def get_exact_results(sql: str, tables: str) -> dict[tuple, object]:
    """Run the query in DuckDB and return its last column, keyed by the other columns."""
    rows = (tuple(row.values()) for row in run_sql(sql, tables).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    durations_sql = f"""SELECT provider, date_trunc('month', {micros_to_date("t0")})::DATE,
        list_sort(list((t1 - t0) / 6e7)) FROM discharges GROUP BY ALL"""
    durations = get_exact_results(build_query(PERIODS, durations_sql), tables)
    estimates = rows_of(history.approx_duration_quantiles(spark, tables))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(v) for key, v in durations.items()
    }
    for provider, month, n, *quantiles in estimates:
        exact = durations[provider, month]
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n) + 1, n)
            assert exact[low - 1] <= estimate <= exact[high - 1]


def test_distinct_monitor_counts_are_within_five_percent(spark, tables):
    counts_sql = build_query(
        ALL_ALERTS,
        f"""starts AS (
            SELECT DISTINCT unnest([provider, 'all']) AS whose, (provider, monitor_id) AS monitor,
                   {micros_to_date("epoch_us(ts)")} AS day FROM alerts WHERE kind = 'start')""",
        """SELECT whose, d.day,
               [count(DISTINCT monitor) FILTER (s.day = d.day), count(DISTINCT monitor)]
        FROM (SELECT DISTINCT whose, day FROM starts) d JOIN starts s USING (whose)
        WHERE s.day BETWEEN d.day - 29 AND d.day GROUP BY whose, d.day""",
    )
    estimates = rows_of(history.approx_discharging_monitors(spark, tables))
    assert {row[:2]: list(row[2:]) for row in estimates} == {
        key: pytest.approx(exact, rel=0.05, abs=2)
        for key, exact in get_exact_results(counts_sql, tables).items()
    }


def test_noisiest_monitors_include_all_heavy_hitters_and_no_infrequent_monitors(
    spark, tables
):
    counts_sql = f"""SELECT provider, date_trunc('month', {micros_to_date("epoch_us(ts)")})::DATE,
        histogram(monitor_id) FROM monitor_alerts
        WHERE monitor_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
    estimates = {
        row[:3]: row[3:]
        for row in rows_of(history.approx_noisiest_monitors(spark, tables))
    }
    for key, monitor_counts in get_exact_results(counts_sql, tables).items():
        n_total = sum(n for _, n in monitor_counts)
        for monitor_id, n in monitor_counts:
            if (*key, monitor_id) in estimates:
                assert n >= 0.04 * n_total
                assert estimates[*key, monitor_id] == (
                    pytest.approx(n, abs=n_total / 100),
                    n_total,
                )
            else:
                assert n < 0.05 * n_total


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    alerts = spark.range(200_000, numPartitions=4).selectExpr(
        "'a' AS provider",
        "IF(id % 20 = 0, 'flood', string(id)) AS monitor_id",
        "now() AS ts",
    )
    assert rows_of(
        sketches.find_frequent_monitors(alerts), "monitor_id", "n_estimated"
    ) == [("flood", pytest.approx(10_000, abs=1000))]
