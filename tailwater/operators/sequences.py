"""Ordered per-key scans that stay parallel under data skew.

A window sends all rows of a key to one task, and a single flapping monitor can log a third of all
alerts. ``Sequences`` detects these hot keys by sampling and range-partitions their rows into
slices at sampled split points. Each slice is scanned independently, then adjusted using small
summaries of the key's other slices. All other keys use a regular window. Sampling only affects
how the work is partitioned: results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.session import (
    HOT_KEY_ROWS,
    materialize,
    materialize_and_count,
    materialize_lookup,
    get_parallelism,
)

# Limits the size of the split point and slice summary tables, which are broadcast.
MAX_SPLIT_POINTS = 65535
# Expected number of sampled rows for a key with ``HOT_KEY_ROWS`` rows.
SAMPLES_PER_HOT_KEY = 100
SLICES_PER_HOT_KEY = 4
SAMPLE_SEED = 1

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Scan:
    """A window function and the expressions needed to combine its results across slices."""

    value: str
    function: str
    frame: str
    summary: str
    combine: str = "coalesce({own}, {carried})"

    def within(self, keys: list[str], order_by: list[str]) -> str:
        """Return the window expression over the rows of a single key or slice."""
        return f"{self.function.format(self.value)} {window_clause(keys, order_by, self.frame)}"

    def across(self, keys: list[str], summary_col: str) -> str:
        """Return the window expression over the summaries of a key's other slices."""
        frame = PRECEDING_FRAME if self.frame else ""
        return f"{self.function.format(summary_col)} {window_clause(keys, ['_slice'], frame)}"


def lag(value: str) -> Scan:
    """Build a scan for the previous row's ``value``. Nullable values must be wrapped in a struct."""
    return Scan(value, "lag({})", "", "max_by({}, _place)")


def lead(value: str) -> Scan:
    """Build a scan for the next row's ``value``. Nullable values must be wrapped in a struct."""
    return Scan(value, "lead({})", "", "min_by({}, _place)")


def forward_fill(value: str) -> Scan:
    """Build a scan for the last non-null ``value`` up to and including the current row."""
    return Scan(
        value,
        "last({}, true)",
        CUMULATIVE_FRAME,
        "max_by({0}, IF({0} IS NULL, NULL, _place))",
    )


def running_sum(value: str) -> Scan:
    """Build a scan that sums a non-null ``value`` up to and including the current row."""
    return Scan(
        value, "sum({})", CUMULATIVE_FRAME, "sum({})", "{own} + coalesce({carried}, 0)"
    )


def preceding_sum(value: str) -> Scan:
    """Build a scan that sums a non-null ``value`` over preceding rows; null for the first row."""
    combine = "coalesce({own} + {carried}, {own}, {carried})"
    return Scan(value, "sum({})", PRECEDING_FRAME, "sum({})", combine)


def preceding_max(value: str) -> Scan:
    """Build a scan for the maximum ``value`` over preceding rows."""
    return Scan(
        value, "max({})", PRECEDING_FRAME, "max({})", "greatest({own}, {carried})"
    )


def window_clause(keys: list[str], order_by: list[str], frame: str = "") -> str:
    """Build a SQL window clause. Use it for keys whose partitions are known to be bounded."""
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} {frame})"
    )


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Chained transformations share one shuffle and one sort."""

    keys: list[str]
    order: list[str]
    plain: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order_by: list[str]) -> Sequences:
        """Build sequences from ``df``, whose key and sort columns must not be null.

        Exact duplicates cannot be split across slices, so heavily duplicated hot-key rows are
        deduplicated. ``df`` is read up to three times: materialize it first if it is expensive.
        """
        hot_keys = HotKeys.find(df.select(*keys, *order_by), keys)
        if hot_keys is None:
            return cls(keys, order_by, df, None)
        hot_rows = hot_keys.rows_of(df)
        sort_key = order_by[0]
        if hot_keys.has_ties(sort_key):
            sort_key = f"struct({', '.join(order_by)})"
            if hot_keys.has_ties(*order_by):
                hot_rows = materialize(hot_rows.distinct())
        sliced = _add_bucket_index(
            hot_keys.with_cuts(hot_rows, sort_key), hot_keys.n_cuts, sort_key, "_slice"
        )
        return cls(
            keys, order_by, hot_keys.other_rows(df), materialize(sliced.drop("_cuts"))
        )

    def scan(self, **scans: Scan) -> Sequences:
        """Add one column per scan, named after its keyword argument."""
        scanned = self._each(
            lambda df, keys: df.selectExpr(
                "*",
                *(
                    f"{scan.within(keys, self.order)} AS {name}"
                    for name, scan in scans.items()
                ),
            )
        )
        if self.sliced is None:
            return scanned
        combined_cols = {
            name: F.expr(scan.combine.format(own=name, carried=f"_carried_{name}"))
            for name, scan in scans.items()
        }
        sliced = scanned.sliced.join(
            self._carries(scans), [*self.keys, "_slice"], "left"
        )
        return replace(
            scanned,
            sliced=sliced.withColumns(combined_cols).select(*scanned.sliced.columns),
        )

    def where(self, condition: str) -> Sequences:
        return self._each(lambda df, _: df.where(condition))

    def derive(self, **expressions: str) -> Sequences:
        return self._each(lambda df, _: df.select("*", *aliased_exprs(**expressions)))

    def without_copies(self) -> Sequences:
        """Deduplicate each key's rows on the sort columns. Duplicates always share a slice."""

        def deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
            is_duplicate = " AND ".join(
                f"{c} <=> lag({c}) {window_clause(keys, self.order)}"
                for c in self.order
            )
            return (
                df.selectExpr("*", f"{is_duplicate} AS _copy")
                .where("NOT _copy")
                .drop("_copy")
            )

        return self._each(deduplicate)

    def runs(self, value: str, carried: str) -> Sequences:
        """Collapse each run of consecutive rows with the same non-null ``value`` to its first row.

        Adds ``run_length`` and ``next_run``, the non-null ``carried`` of the next run's first row.
        """

        def collapse_runs(df: DataFrame, keys: list[str]) -> DataFrame:
            window = window_clause(keys, self.order)
            n_remaining = f"count(*) {window_clause(keys, self.order, UNBOUNDED_FRAME)} - row_number() {window} + 1"
            return (
                df.selectExpr(
                    "*", f"lag({value}) {window} AS _before", f"{n_remaining} AS _left"
                )
                .where(f"NOT _before <=> {value}")
                .selectExpr(
                    "*",
                    f"_left - lead(_left, 1, 0) {window} AS run_length",
                    f"lead({carried}) {window} AS next_run",
                )
            )

        collapsed = self._each(collapse_runs)
        if collapsed.sliced is None:
            return collapsed
        at_boundary = "(_before IS NULL OR next_run IS NULL)"
        merged = self._join_runs(collapsed.sliced.where(at_boundary), value, carried)
        return replace(
            collapsed,
            sliced=collapsed.sliced.where(f"NOT {at_boundary}").unionByName(merged),
        )

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, dropping underscore-prefixed internal columns."""
        columns = [name for name in self.plain.columns if not name.startswith("_")]
        plain = self.plain.selectExpr(*columns)
        return (
            plain
            if self.sliced is None
            else plain.union(self.sliced.selectExpr(*columns))
        )

    def _each(
        self, transform: Callable[[DataFrame, list[str]], DataFrame]
    ) -> Sequences:
        """Apply ``transform`` to the plain and sliced rows, passing the partition keys of each."""
        sliced = (
            None
            if self.sliced is None
            else transform(self.sliced, [*self.keys, "_slice"])
        )
        return replace(self, plain=transform(self.plain, self.keys), sliced=sliced)

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the value each scan carries into each slice from the key's other slices."""
        slice_keys = [*self.keys, "_slice"]
        summaries = (
            self.sliced.selectExpr("*", f"struct({', '.join(self.order)}) AS _place")
            .groupBy(*slice_keys)
            .agg(
                *aliased_exprs(
                    **{
                        name: scan.summary.format(scan.value)
                        for name, scan in scans.items()
                    }
                )
            )
        )
        carry_exprs = (
            f"{scan.across(self.keys, name)} AS _carried_{name}"
            for name, scan in scans.items()
        )
        return F.broadcast(materialize(summaries.selectExpr(*slice_keys, *carry_exprs)))

    def _join_runs(
        self, boundary_runs: DataFrame, value: str, carried: str
    ) -> DataFrame:
        """Merge runs that were split across slice boundaries."""
        window = window_clause(self.keys, self.order)
        run_window = window_clause([*self.keys, "_run"], self.order, UNBOUNDED_FRAME)
        return (
            boundary_runs.selectExpr(
                "*",
                f"_before IS NOT NULL OR NOT lag({value}) {window} <=> {value} AS _opens",
                f"coalesce(next_run, lead({carried}) {window}) AS _onward",
            )
            .selectExpr(
                "*",
                f"count_if(_opens) {window_clause(self.keys, self.order, CUMULATIVE_FRAME)} AS _run",
            )
            .selectExpr(
                "* EXCEPT (run_length, next_run)",
                f"sum(run_length) {run_window} AS run_length",
                f"last(_onward) {run_window} AS next_run",
            )
            .where("_opens")
            .select(*boundary_runs.columns)
        )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with more rows than the per-task average, and their split points."""

    keys: list[str]
    listing: DataFrame
    cuts: DataFrame
    n_cuts: int

    @classmethod
    def find(cls, df: DataFrame, keys: list[str]) -> HotKeys | None:
        min_rows = HOT_KEY_ROWS.get(df.sparkSession)
        min_samples = min(min_rows, SAMPLES_PER_HOT_KEY)
        sample, n_sampled = materialize_and_count(
            df.sample(min_samples / min_rows, SAMPLE_SEED)
        )
        if n_sampled <= min_samples:
            return None
        # This threshold yields fewer hot keys than tasks, so they are safe to broadcast.
        threshold = max(min_samples, n_sampled / get_parallelism(df.sparkSession))
        counts, n_hot_keys = materialize_and_count(
            sample.groupBy(*keys).count().where(f"count > {threshold}")
        )
        if not n_hot_keys:
            return None
        hot_keys = F.broadcast(counts.drop("count"))
        fraction = min(
            SLICES_PER_HOT_KEY / min_samples, MAX_SPLIT_POINTS / 2 / n_sampled, 1.0
        )
        split_points = (
            sample.join(hot_keys, keys, "left_semi")
            .sample(fraction, SAMPLE_SEED)
            .limit(MAX_SPLIT_POINTS)
        )
        return cls(keys, hot_keys, *materialize_and_count(split_points))

    def rows_of(self, df: DataFrame) -> DataFrame:
        return df.join(self.listing, self.keys, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        return df.join(self.listing, self.keys, "left_anti")

    def has_ties(self, *columns: str) -> bool:
        """Return whether two split points of a key tie on ``columns``, indicating many tied rows."""
        return (
            not self.cuts.groupBy(*self.keys, *columns)
            .count()
            .where("count > 1")
            .isEmpty()
        )

    def with_cuts(self, df: DataFrame, sort_key: str) -> DataFrame:
        """Add ``_cuts``, the sorted ``sort_key`` values at which the row's key is split."""
        split_points = self.cuts.groupBy(*self.keys).agg(
            *aliased_exprs(_cuts=f"sort_array(collect_set({sort_key}))")
        )
        return df.join(F.broadcast(materialize(split_points)), self.keys, "left")


def _add_bucket_index(
    df: DataFrame, max_splits: int, sort_key: str, index_col: str, up_to: str = "<="
) -> DataFrame:
    """Add the number of ``_cuts`` up to ``sort_key``, using a binary search in generated code."""
    df = df.withColumn(index_col, F.expr("0"))
    for bit in reversed(range(max_splits.bit_length())):
        is_past_split = f"get(_cuts, {index_col} | {(1 << bit) - 1}) {up_to} {sort_key}"
        df = df.withColumn(
            index_col,
            F.expr(f"IF({is_past_split}, {index_col} | {1 << bit}, {index_col})"),
        )
    return df


def slice_by_size(
    df: DataFrame, keys: list[str], order_by: list[str], size: str, target_size: int
) -> tuple[DataFrame, int]:
    """Split each key into slices of about ``target_size``; return the rows and split point count.

    Adds a ``slice`` index, which is null for keys that were not split. The probability of a split
    after a row is proportional to its ``size``, and a row with a null sort column stays with the
    next row. ``df`` is read twice.
    """
    is_split_point = F.pmod(F.xxhash64(*keys, *order_by), target_size) < F.expr(size)
    boundaries = (
        df.dropna(subset=order_by).where(is_split_point).select(*keys, *order_by)
    )
    boundaries, n_splits = materialize_and_count(boundaries)
    if not n_splits:
        return df.selectExpr("*", "int(NULL) AS slice"), 0
    sort_key = f"struct({', '.join(order_by)})"
    split_points = boundaries.groupBy(*keys).agg(
        *aliased_exprs(_cuts=f"sort_array(collect_set({sort_key}))")
    )
    joined = df.join(materialize_lookup(split_points), keys, "left")
    sliced = _add_bucket_index(joined, n_splits, sort_key, "_slice", up_to="<")
    return (
        sliced.selectExpr(*df.columns, "IF(_cuts IS NULL, NULL, _slice) AS slice"),
        n_splits,
    )


def slice_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Add a per-key time ``slice`` index, splitting [start, stop) spans at slice boundaries.

    A fixed fraction of each key's start times become split points. Slices therefore hold roughly
    equal numbers of spans, well below ``HOT_KEY_ROWS``, regardless of key or table size.
    """
    rows_per_slice = max(HOT_KEY_ROWS.get(spans.sparkSession) // SLICES_PER_HOT_KEY, 1)
    split_points = materialize_lookup(
        spans.where(F.pmod(F.xxhash64(*spans.columns), rows_per_slice) == 0)
        .groupBy(*keys)
        .agg(*aliased_exprs(_cuts="sort_array(collect_set(start))"))
    )
    (max_splits,) = split_points.selectExpr("coalesce(max(size(_cuts)), 0)").first()
    indexed = _add_bucket_index(
        spans.join(split_points, keys, "left"), max_splits, "start", "_first"
    )
    return (
        _add_bucket_index(indexed, max_splits, "stop - 1", "_last")
        .selectExpr("*", "explode(sequence(_first, _last)) AS slice")
        .withColumns(
            {
                "start": F.expr("greatest(start, get(_cuts, slice - 1))"),
                "stop": F.expr("least(stop, get(_cuts, slice))"),
            }
        )
        .select(*spans.columns, "slice")
    )
