"""Reports on discharge history. Inputs are spans as returned by ``periods.to_spans``.

Per-monitor durations are summed as integer microseconds. Sums across monitors use doubles, since
they could overflow a 64-bit integer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    overlapping_slots,
    to_micros,
    utc_day,
    utc_month,
)
from tailwater.operators.sequences import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    Sequences,
    window_clause,
    running_sum,
)
from tailwater.operators.spans import merge_spans
from tailwater.schemas import LOOK_BACK_HOURS, MONITOR_KEY
from tailwater.session import materialize, materialize_lookup

# Duration bands: 'short' is below the first threshold, and 'long' is at or above the second.
SHORT_UNDER, LONG_FROM = 15 * MINUTE, 12 * HOUR
# Duration of the first block in a spill sequence. Each subsequent block lasts one day.
FIRST_BLOCK = 12 * HOUR

CUBE_DIMENSIONS = ["provider", "utc_month", "band"]
BINS_PER_DOUBLING = 16


def annual_summary(timeline: DataFrame) -> DataFrame:
    """Compute annual statistics for each monitor from the spans of all three states."""
    years_expr = f"explode(sequence(year({utc_day('start')}), year({utc_day('stop')})))"
    year_start = f"unix_date(make_date({{}}, 1, 1)) * {DAY}"
    time_in_year = f"""least(stop, {year_start.format("utc_year + 1")})
        - greatest(start, {year_start.format("utc_year")})"""
    offline_time = "sum(IF(state = 'offline', in_year, 0))"
    return (
        timeline.selectExpr("*", f"{years_expr} AS utc_year")
        .selectExpr(
            "*",
            f"{time_in_year} AS in_year",
            f"utc_year = year({utc_day('start')}) AS begins",
        )
        .groupBy(*MONITOR_KEY, "utc_year")
        .agg(
            *aliased_exprs(
                n_discharges="count_if(state = 'discharging' AND begins)",
                observed_hours=f"sum(in_year) / {HOUR}",
                discharge_hours=f"sum(IF(state = 'discharging', in_year, 0)) / {HOUR}",
                offline_hours=f"{offline_time} / {HOUR}",
                working_share=f"try_divide(sum(in_year) - {offline_time}, sum(in_year))",
            )
        )
        .where("observed_hours > 0")
    )


def split_at_midnight(spans: DataFrame) -> DataFrame:
    """Split spans into one row per UTC ``day``. A zero-length span is kept on its start day."""
    days_expr = overlapping_slots("start", "greatest(stop, start + 1)", DAY)
    return spans.selectExpr("*", f"explode({days_expr}) AS day").withColumns(
        {
            "start": F.expr("greatest(start, day)"),
            "stop": F.expr(f"least(stop, day + {DAY})"),
        }
    )


def compute_daily_hours(discharges: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each provider's daily discharge hours and peak concurrency since its first discharge."""
    keys = ["provider", "day"]
    daily_spans = materialize(
        split_at_midnight(discharges.select(*MONITOR_KEY, "start", "stop"))
    )
    totals = (
        daily_spans.groupBy(*keys, "monitor_id")
        .agg(*aliased_exprs(time="sum(stop - start)"))
        .groupBy(*keys)
        .agg(*aliased_exprs(time="sum(double(time))", n_monitors="count_if(time > 0)"))
    )
    calendar = (
        daily_spans.groupBy("provider")
        .agg(*aliased_exprs(first="min(day)"))
        .where(f"first < {to_micros(as_of)}")
        .selectExpr(
            "provider",
            f"explode({overlapping_slots('first', str(to_micros(as_of)), DAY)}) AS day",
        )
    )
    window_7d = window_clause(
        ["provider"], ["day"], "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW"
    )
    daily_stats = calendar.join(totals, keys, "left").join(
        _compute_daily_peaks(daily_spans), keys, "left"
    )
    return daily_stats.selectExpr(
        "provider",
        f"{utc_day('day')} AS utc_day",
        f"coalesce(time, 0) / {HOUR} AS discharge_hours",
        "coalesce(n_monitors, 0) AS n_monitors",
        f"coalesce(sum(time) {window_7d}, 0) / {HOUR} AS hours_7d",
        "coalesce(-peak.minus_running, 0) AS peak_concurrent",
        "timestamp_micros(peak.instant) AS peak_ts",
    )


def _compute_daily_peaks(daily_spans: DataFrame) -> DataFrame:
    keys = ["provider", "day"]
    deltas = materialize(
        daily_spans.where("stop > start")
        .selectExpr(*keys, "stack(2, start, 1, stop, -1) AS (instant, change)")
        .groupBy(*keys, "instant")
        .agg(*aliased_exprs(change="sum(change)"))
    )
    concurrency = (
        Sequences.of(deltas, keys, ["instant"])
        .scan(running=running_sum("change"))
        .rows()
    )
    return concurrency.groupBy(*keys).agg(
        *aliased_exprs(peak="min(struct(-running AS minus_running, instant))")
    )


def discharge_cube(discharges: DataFrame) -> DataFrame:
    """Aggregate discharges by provider, month and duration band, labelling subtotals 'all'."""
    facts = materialize(
        discharges.selectExpr(
            *MONITOR_KEY,
            f"left(string({utc_month('start')}), 7) AS utc_month",
            f"""CASE WHEN stop - start < {SHORT_UNDER} THEN 'short'
                WHEN stop - start < {LONG_FROM} THEN 'medium' ELSE 'long' END AS band""",
            "stop - start AS length",
        )
    )
    per_monitor = facts.groupBy(
        *CUBE_DIMENSIONS, *aliased_exprs(owner="provider"), "monitor_id"
    ).agg(*aliased_exprs(n="count(*)", length="sum(length)"))
    totals = (
        per_monitor.cube(*CUBE_DIMENSIONS)
        .agg(
            *aliased_exprs(
                n_discharges="sum(n)",
                n_monitors="count(DISTINCT owner, monitor_id)",
                discharge_hours=f"sum(double(length)) / {HOUR}",
            )
        )
        .fillna("all", CUBE_DIMENSIONS)
    )
    return totals.join(_compute_cube_medians(facts), CUBE_DIMENSIONS)


def _compute_cube_medians(facts: DataFrame) -> DataFrame:
    """Compute exact medians without collecting a group's durations in a single task.

    A logarithmic histogram locates the bins containing the median. Only those bins are sorted.
    """
    bin_keys = [*CUBE_DIMENSIONS, "bin"]
    binned = facts.selectExpr(
        *CUBE_DIMENSIONS,
        "length",
        f"int(log2(length + 1) * {BINS_PER_DOUBLING}) AS bin",
    )
    histogram = _with_subtotals(binned.groupBy(*bin_keys).count()).groupBy(*bin_keys)
    contains_median = "through >= (size + 1) div 2 AND through - n <= size div 2"
    median_bins = materialize_lookup(
        histogram.agg(*aliased_exprs(n="sum(count)"))
        .selectExpr(
            "*",
            f"sum(n) {window_clause(CUBE_DIMENSIONS, ['bin'], CUMULATIVE_FRAME)} AS through",
            f"sum(n) {window_clause(CUBE_DIMENSIONS, ['bin'], UNBOUNDED_FRAME)} AS size",
        )
        .where(contains_median)
        .selectExpr(*bin_keys, "size", "through - n AS before")
    )
    duration_counts = materialize(
        _with_subtotals(binned)
        .join(median_bins, bin_keys)
        .groupBy(*bin_keys, "size", "before", "length")
        .agg(*aliased_exprs(n="count(*)"))
    )
    return (
        Sequences.of(duration_counts, bin_keys, ["length"])
        .scan(in_bin=running_sum("n"))
        .derive(through="before + in_bin")
        .where(contains_median)
        .rows()
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*aliased_exprs(median_min=f"(min(length) + max(length)) / 2 / {MINUTE}"))
    )


def _with_subtotals(df: DataFrame) -> DataFrame:
    for dimension in CUBE_DIMENSIONS:
        df = df.withColumn(dimension, F.expr(f"explode(array({dimension}, 'all'))"))
    return df


def rank_top_dischargers(discharges: DataFrame, top: int = 10) -> DataFrame:
    """Rank each provider's top monitors by monthly discharge time, with their prior-month rank.

    To avoid ranking a whole month, the prior rank is computed as one plus the number of monitors
    with more discharge time, breaking ties by ``monitor_id``.
    """
    month_keys = ["provider", "month_start"]
    totals = materialize(
        discharges.groupBy(
            *MONITOR_KEY, *aliased_exprs(month_start=utc_month("start"))
        ).agg(*aliased_exprs(time="sum(stop - start)"))
    )
    previous_totals = totals.selectExpr(
        *MONITOR_KEY, "add_months(month_start, 1) AS month_start", "time AS time_before"
    )
    top_monitors = materialize_lookup(
        totals.selectExpr(
            "*",
            f"row_number() {window_clause(month_keys, ['time DESC', 'monitor_id'])} AS place",
        )
        .where(f"place <= {top}")
        .join(previous_totals, [*month_keys, "monitor_id"], "left")
    )
    peer_totals = previous_totals.selectExpr(
        *month_keys, "monitor_id AS rival", "time_before AS rival_time"
    )
    previous_ranks = (
        peer_totals.join(top_monitors, month_keys)
        .where(
            "rival_time > time_before OR rival_time = time_before AND rival <= monitor_id"
        )
        .groupBy(*month_keys, "place")
        .agg(*aliased_exprs(previous_rank="int(count(*))"))
    )
    provider_totals = totals.groupBy(*month_keys).agg(
        *aliased_exprs(month_time="sum(double(time))")
    )
    ranked = top_monitors.join(provider_totals, month_keys).join(
        previous_ranks, [*month_keys, "place"], "left"
    )
    return ranked.selectExpr(
        *month_keys,
        "place AS monitor_rank",
        "monitor_id",
        f"time / {HOUR} AS discharge_hours",
        "try_divide(time, month_time) AS time_share",
        "previous_rank",
    )


def compute_warning_periods(
    discharges: DataFrame, as_of: datetime, hours: int = LOOK_BACK_HOURS
) -> DataFrame:
    """Return the continuous periods in which a map with this look-back showed each monitor."""
    periods = merge_spans(
        discharges, MONITOR_KEY, hours * HOUR, n_discharges="1", time="stop - start"
    )
    return periods.selectExpr(
        *MONITOR_KEY,
        "timestamp_micros(start) AS start_ts",
        "timestamp_micros(stop) AS last_stop_ts",
        f"timestamp_micros(least(stop + {hours * HOUR}, {to_micros(as_of)})) AS shown_until",
        "n_discharges",
        f"time / {HOUR} AS discharge_hours",
    )


def count_spill_blocks(discharges: DataFrame) -> DataFrame:
    """Count spills per monitor and year using the 12/24-hour block rule.

    A gap shorter than a day cannot contain an empty block, so discharges that close are merged
    first. This leaves at most one span per monitor per day. Whether a longer gap ends a sequence
    depends on when the sequence started, so the merged spans are then folded in time order.
    """
    merged_spans = merge_spans(discharges.where("stop > start"), MONITOR_KEY, DAY - 1)
    # Zero-based index of the block containing a timestamp, relative to the sequence start.
    block_index = f"(({{instant}}) - {{start}} + {DAY - FIRST_BLOCK}) div {DAY}"
    last_block = block_index.format(instant="found[0].stop - 1", start="found[0].start")
    next_block = block_index.format(instant="wet.start", start="found[0].start")
    sequences_expr = f"""aggregate(
        sort_array(collect_list(struct(start, stop))),
        CAST(array() AS array<struct<start: bigint, stop: bigint>>),
        (found, wet) -> IF(
            size(found) > 0 AND {next_block} <= {last_block} + 1,
            array_prepend(slice(found, 2, size(found)),
                          named_struct('start', found[0].start, 'stop', wet.stop)),
            array_prepend(found, wet)))"""
    blocks_expr = f"explode(sequence(0L, {block_index.format(instant='stop - 1', start='start')}))"
    block_start = f"(start + greatest(block * {DAY} - {DAY - FIRST_BLOCK}, 0))"
    return (
        merged_spans.groupBy(*MONITOR_KEY)
        .agg(*aliased_exprs(sequences=sequences_expr))
        .selectExpr(*MONITOR_KEY, "inline(sequences)")
        .selectExpr("*", f"{blocks_expr} AS block")
        .groupBy(*MONITOR_KEY, *aliased_exprs(utc_year=f"year({utc_day(block_start)})"))
        .agg(*aliased_exprs(n_spills="count(*)", n_sequences="count_if(block = 0)"))
    )
