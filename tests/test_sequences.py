from __future__ import annotations

from itertools import groupby
from random import Random

import pytest

from tailwater.operators.sequences import (
    Sequences,
    lead,
    forward_fill,
    preceding_max,
    lag,
    running_sum,
    slice_spans,
    preceding_sum,
)
from tailwater.operators.spans import merge_spans, with_incremental_coverage
from tailwater.session import HOT_KEY_ROWS
from tailwater.sources.tables import create_local_df
from tests.building import rows_of

SCHEMA = "key string, t int, seq int, value int"
SPANS_SCHEMA = "key string, start bigint, stop bigint"


@pytest.fixture(autouse=True)
def small_threshold(tune):
    tune(HOT_KEY_ROWS, 40)


def generate_skewed_rows(distinct_times: int) -> list[tuple]:
    """Generate rows for two hot keys and several small ones. One "hot" run spans many slices."""
    rng = Random(distinct_times)
    keys = ["hot"] * 400 + ["warm"] * 300 + list("abcde") * 9 + ["lone"]
    sort_keys = sorted(
        (key, rng.randrange(distinct_times), seq) for seq, key in enumerate(keys)
    )
    return [
        (*sort_key, 7 if 150 < i < 300 else rng.randrange(3))
        for i, sort_key in enumerate(sort_keys)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


@pytest.mark.parametrize(
    "distinct_times", [10**9, 1], ids=["spread out", "all at one time"]
)
def test_scans_continue_across_slices(spark, distinct_times):
    rows = generate_skewed_rows(distinct_times)
    sequences = Sequences.of(
        create_local_df(spark, rows, SCHEMA), ["key"], ["t", "seq"]
    )
    slice_sizes = rows_of(
        sequences.sliced.groupBy("key", "_slice").count(), "key", "count"
    )
    assert {key for key, _ in slice_sizes} == {"hot", "warm"}
    assert max(size for _, size in slice_sizes) < 100

    scanned = sequences.scan(
        before=lag("value"),
        after=lead("value"),
        total=running_sum("value"),
        total_before=preceding_sum("value"),
        highest=preceding_max("value"),
        last_two=forward_fill("IF(value = 2, seq, NULL)"),
    )
    expected = []
    for group in group_by_key(rows):
        values = [row[3] for row in group]
        for i, row in enumerate(group):
            matching_seqs = [None] + [
                seq for *_, seq, value in group[: i + 1] if value == 2
            ]
            lag_and_lead = ([None, *values][i], [*values, None][i + 1])
            max_before = max(values[:i], default=None)
            totals = (sum(values[: i + 1]), sum(values[:i]) if i else None)
            expected.append(
                (*row, *lag_and_lead, *totals, max_before, matching_seqs[-1])
            )
    assert rows_of(scanned.rows()) == expected


@pytest.mark.parametrize("copies", [0, 300], ids=["distinct", "flooded with copies"])
def test_runs_are_merged_across_slices(spark, copies):
    rows = generate_skewed_rows(10**9)
    input_rows = rows + rows[::11] + [rows[200]] * copies
    sequences = Sequences.of(
        create_local_df(spark, input_rows, SCHEMA), ["key"], ["t", "seq"]
    )
    assert (
        sequences.sliced.groupBy("key", "_slice").count().where("count > 100").isEmpty()
    )

    expected = []
    for group in group_by_key(rows):
        runs = [list(run) for _, run in groupby(group, lambda row: row[3])]
        next_seqs = [run[0][2] for run in runs[1:]] + [None]
        expected += [(*run[0], len(run), seq) for run, seq in zip(runs, next_seqs)]
    assert (
        rows_of(sequences.without_copies().runs("value", carried="seq").rows())
        == expected
    )


def test_unskewed_keys_are_not_sliced(spark):
    rows = [(f"key {i % 20}", i, i, 0) for i in range(2000)]
    assert (
        Sequences.of(create_local_df(spark, rows, SCHEMA), ["key"], ["t"]).sliced
        is None
    )


def generate_random_spans() -> list[tuple]:
    rng = Random(3)
    starts = [(key, rng.randrange(6000)) for key in ["hot"] * 300 + ["cold"] * 20]
    return [
        (key, start, start + rng.choice([1, 1, 3, 10, 150])) for key, start in starts
    ]


def explode_spans(spans: list[tuple]) -> list[tuple]:
    return sorted((key, t) for key, start, stop in spans for t in range(start, stop))


def test_slice_spans_preserves_coverage_with_disjoint_slices(spark):
    sliced = rows_of(
        slice_spans(
            create_local_df(spark, generate_random_spans(), SPANS_SCHEMA), ["key"]
        )
    )
    assert explode_spans([span[:3] for span in sliced]) == explode_spans(
        generate_random_spans()
    )
    assignments = {
        (key, t, slice_id)
        for key, start, stop, slice_id in sliced
        for t in range(start, stop)
    }
    assert len(assignments) == len(set(explode_spans(generate_random_spans())))
    assert len({slice_id for *_, slice_id in sliced}) > 10


def test_incremental_coverage_does_not_double_count_overlaps(spark):
    coverage = with_incremental_coverage(
        create_local_df(spark, generate_random_spans(), SPANS_SCHEMA), ["key"]
    )
    assert rows_of(coverage, "sum(new_time)") == [
        (len(set(explode_spans(generate_random_spans()))),)
    ]


def test_merge_spans_max_gap_is_inclusive(spark):
    spans = [
        ("k", -25, -20),
        ("k", -10, 100),
        ("k", 20, 30),
        ("k", 110, 110),
        ("k", 121, 130),
    ]
    merged = merge_spans(
        create_local_df(spark, spans, SPANS_SCHEMA), ["key"], 10, n="1"
    )
    assert rows_of(merged) == [("k", -25, 110, 4), ("k", 121, 130, 1)]
