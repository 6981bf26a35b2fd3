"""Approximate summaries of the alert log. Each is a mergeable sketch of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.times import MINUTE, utc_day, utc_month
from tailwater.operators.periods import filter_usable_alerts
from tailwater.operators.sequences import window_clause

# The relative rank error of a quantile is at most 1 / accuracy.
PERCENTILE_ACCURACY = 2000
# 2**14 registers give distinct counts a standard error of 0.8 percent.
HLL_BITS = 14
# Tracking this many monitors limits any overcount to 0.35 percent of the group's rows.
MAX_TRACKED_MONITORS = 768


def estimate_duration_quantiles(discharges: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 discharge duration per provider and month."""
    quantiles_expr = (
        f"percentile_approx(stop - start, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    monthly_stats = discharges.groupBy(
        "provider", *aliased_exprs(month_start=utc_month("start"))
    ).agg(*aliased_exprs(n_discharges="count(*)", lengths=quantiles_expr))
    return monthly_stats.selectExpr(
        "* EXCEPT (lengths)",
        *(
            f"lengths[{i}] / {MINUTE} AS p{percentile}_min"
            for i, percentile in enumerate((50, 90, 99))
        ),
    )


def build_daily_monitor_sketches(alerts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the monitors that started discharging, per provider and day."""
    return (
        filter_usable_alerts(alerts)
        .where("kind = 'start'")
        .groupBy("provider", *aliased_exprs(utc_day=utc_day("unix_micros(ts)")))
        .agg(
            *aliased_exprs(
                sketch=f"hll_sketch_agg(xxhash64(provider, monitor_id), {HLL_BITS})"
            )
        )
    )


def estimate_rolling_distinct_monitors(
    sketches: DataFrame, days: int = 30
) -> DataFrame:
    """Estimate daily and rolling distinct monitors from sketches, per provider and for 'all'."""
    all_providers = sketches.groupBy(*aliased_exprs(provider="'all'"), "utc_day").agg(
        *aliased_exprs(sketch="hll_union_agg(sketch)")
    )
    rolling_window = window_clause(
        ["provider"], ["unix_date(utc_day)"], f"RANGE {days - 1} PRECEDING"
    )
    return sketches.unionByName(all_providers).selectExpr(
        "provider",
        "utc_day",
        "hll_sketch_estimate(sketch) AS monitors_1d",
        f"hll_sketch_estimate(hll_union_agg(sketch) {rolling_window}) AS monitors_{days}d",
    )


def find_frequent_monitors(alerts: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Find monitors estimated to produce at least ``min_share`` of their provider's monthly rows."""
    top_k = int(1 / min_share) * 2
    monthly_stats = (
        alerts.where("monitor_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("provider", *aliased_exprs(month_start=utc_month("unix_micros(ts)")))
        .agg(
            *aliased_exprs(
                n_total="count(*)",
                heavy=f"approx_top_k(monitor_id, {top_k}, {MAX_TRACKED_MONITORS})",
            )
        )
    )
    return monthly_stats.selectExpr(
        "provider",
        "month_start",
        "inline(heavy) AS (monitor_id, n_estimated)",
        "n_total",
    ).where(f"n_estimated >= {min_share} * n_total")
