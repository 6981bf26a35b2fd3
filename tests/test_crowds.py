"""Data skew tests: a long river or dense grid cell must be split across tasks with the same results."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tailwater.functions.times import HOUR
from tailwater.operators import impact, neighbours
from tailwater.operators.sequences import slice_spans
from tailwater.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tailwater.sources.tables import create_local_df
from tests.building import NORTH, POSITION_SCHEMA, WEST, rasters, rows_of, spans

N_TASKS = 8


@pytest.fixture
def cluster(spark):
    """Return a session with partition coalescing and auto-broadcast disabled to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(N_TASKS))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_task_loads(df, load_expr: str) -> list[int]:
    loads_df = df.groupBy(F.spark_partition_id()).agg(
        F.expr(f"sum({load_expr}) AS load")
    )
    return [load for (load,) in rows_of(loads_df, "load")]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 26])
def test_long_river_labels_are_balanced_across_partitions(cluster, broadcast_bytes):
    cluster.conf.set(BROADCAST_BYTES.key, str(broadcast_bytes))
    river = rasters(cluster, {(0, c): 1 for c in range(4000)}, n_cols=4000, cell_m=10)
    sources_df = cluster.range(2000).selectExpr(
        "'a' AS provider",
        "string(id) AS label",
        f"{WEST} + id * 20D AS x",
        f"{NORTH}D AS y",
    )
    points_df = impact.downstream_info(*river.trace(sources_df))
    task_loads = get_task_loads(points_df, "size(labels)")
    assert (
        sum(task_loads) == 2000 * 2001
        and max(task_loads) < 2 * sum(task_loads) / N_TASKS
    )
    assert rows_of(points_df.where("node_id = 99"), "labels") == [
        (sorted(map(str, range(50))),)
    ]


@pytest.mark.parametrize("n_spans", [20_000, 200_000])
def test_slice_size_is_bounded_regardless_of_table_size(spark, tune, n_spans):
    tune(HOT_KEY_ROWS, 1000)
    uniform_df = spark.range(n_spans).selectExpr(
        "id % 10 AS key", "id AS start", "id + 15 AS stop"
    )
    sizes_df = slice_spans(uniform_df, ["key"]).groupBy("key", "slice").count()
    assert sizes_df.where("count >= 3000").isEmpty()


def test_dense_grid_cell_is_balanced_across_partitions(cluster, monkeypatch):
    monkeypatch.setattr(neighbours, "TEAM_SIZE", 6)
    random = Random(1)
    starts = {f"m{n:02}": random.randrange(HOUR) for n in range(90)}
    discharges_df = spans(
        cluster, *((name, start, start + 2 * HOUR) for name, start in starts.items())
    )
    position_rows = [("a", name, 10 + random.random(), 10) for name in [*starts, "off"]]
    positions_df = create_local_df(cluster, position_rows, POSITION_SCHEMA)

    monitors_df = neighbours._assign_slot_sizes(discharges_df, positions_df)
    task_loads = get_task_loads(
        neighbours._join_overlapping_spans(
            discharges_df, discharges_df, monitors_df, 250
        ),
        "1",
    )
    assert (
        sum(task_loads) == 90 * 89 and max(task_loads) < 2 * sum(task_loads) / N_TASKS
    )

    concurrent_df = neighbours.find_concurrent_discharges(discharges_df, positions_df)
    assert rows_of(
        concurrent_df, "monitor_a", "monitor_b", f"round(both_hours * {HOUR})"
    ) == [
        (a, b, 2 * HOUR - abs(starts[a] - starts[b]))
        for a, b in combinations(starts, 2)
    ]
    with_outage_df = discharges_df.union(
        spans(cluster, ("off", 0, 9 * HOUR, "offline"))
    )
    suspect_df = neighbours.find_suspect_outages(with_outage_df, positions_df)
    assert rows_of(suspect_df, "n_neighbours", f"round(suspect_hours * {HOUR})") == [
        (90, max(starts.values()) + 2 * HOUR - min(starts.values()))
    ]
