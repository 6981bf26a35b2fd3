"""Operators for merging time spans, given as ``start`` and ``stop`` in microseconds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tailwater.functions.columns import floor_to, aliased_exprs
from tailwater.operators.sequences import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    Sequences,
    preceding_max,
    window_clause,
)


def merge_spans(
    spans: DataFrame, keys: list[str], max_gap: int, **sums: str
) -> DataFrame:
    """Merge each key's spans that are at most ``max_gap`` apart, summing each of ``sums``.

    Spans that start in the same time slot of length ``max_gap`` always merge, so they are
    pre-aggregated map-side. Each window partition then holds at most one row per slot, regardless
    of how many rows the key has.
    """
    slots = spans.groupBy(*keys, *aliased_exprs(slot=floor_to("start", max_gap))).agg(
        *aliased_exprs(start="min(start)", stop="max(stop)"),
        *aliased_exprs(**{name: f"sum({expr})" for name, expr in sums.items()}),
    )
    gap = f"start - max(stop) {window_clause(keys, ['slot'], PRECEDING_FRAME)}"
    return (
        slots.selectExpr("*", f"{gap} > {max_gap} AS after_gap")
        .selectExpr(
            "*",
            f"count_if(after_gap) {window_clause(keys, ['slot'], CUMULATIVE_FRAME)} AS span_no",
        )
        .groupBy(*keys, "span_no")
        .agg(
            *aliased_exprs(start="min(start)", stop="max(stop)"),
            *aliased_exprs(**{name: f"sum({name})" for name in sums}),
        )
        .drop("span_no")
    )


def premerge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Pre-aggregate non-empty spans map-side into fewer spans with the same coverage.

    Spans that start in the same slot and are at least one slot long always overlap.
    """
    slot_bits = "length(bin(stop - start)) - 1"
    grouped = spans.groupBy(
        *keys, *aliased_exprs(bits=slot_bits, slot=f"start >> ({slot_bits})")
    )
    return grouped.agg(*aliased_exprs(start="min(start)", stop="max(stop)")).drop(
        "bits", "slot"
    )


def with_incremental_coverage(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``new_time``, which sums to each key's covered time without double-counting overlaps."""
    return (
        Sequences.of(spans, keys, ["start", "stop"])
        .scan(_covered_to=preceding_max("stop"))
        .derive(new_time="greatest(stop - greatest(start, _covered_to), 0)")
        .rows()
    )
