"""Historical queries over the start/stop alert log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailwater.operators import audit, exposure, neighbours, periods, reports, sketches
from tailwater.plans.incremental import PERIOD, IncrementalPeriodTable, split_by_arrival
from tailwater.queries.inputs import AS_OF, Inputs
from tailwater.schemas import STATES
from tailwater.session import new_workspace_path
from tailwater.sinks.keyed_table import KeyedTable

DISCHARGE_SPLITS = ("2024-01-01 00:00", "2024-01-29 00:00", "2024-01-30 18:00")


def state_periods(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build each monitor's contiguous timeline of discharging, offline and idle periods."""
    return periods.state_periods(Inputs(spark, tables).alerts(), as_of)


def audit_alert_log(spark: SparkSession, tables: str) -> DataFrame:
    """Report data quality metrics for each provider's alert log."""
    return audit.audit_alerts(Inputs(spark, tables).alerts())


def upsert_discharge_history(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    splits: Sequence[str] = DISCHARGE_SPLITS,
    output: str | None = None,
) -> DataFrame:
    """Load the discharge table in batches by arrival time, and return each batch's changes."""
    table = IncrementalPeriodTable(
        spark, output or new_workspace_path(spark, "discharges"), ("discharging",)
    )
    alerts = periods.filter_usable_alerts(Inputs(spark, tables).alerts(), as_of)
    batches = list(enumerate(split_by_arrival(alerts, "received_ts", splits), start=1))
    for batch_no, batch in [*batches, batches[-1]]:
        table.apply(batch, batch_no)
    return table.changes.read().selectExpr(
        "int(batch_no) AS batch_no", *PERIOD, "change_kind", "start_ts", "stop_ts"
    )


def monitor_annual_summary(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize discharges, discharge hours, outages and uptime per monitor and year."""
    return reports.annual_summary(Inputs(spark, tables, as_of).spans(*STATES))


def daily_discharge_hours(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute daily and rolling 7-day discharge hours per provider, with peak concurrency."""
    return reports.compute_daily_hours(
        Inputs(spark, tables, as_of).spans("discharging"), as_of
    )


def discharge_cube(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate discharges by provider, month and duration, with all subtotals, for dashboards."""
    return reports.discharge_cube(Inputs(spark, tables, as_of).spans("discharging"))


def top_dischargers(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the top ten outfalls by discharge duration per provider and month."""
    return reports.rank_top_dischargers(
        Inputs(spark, tables, as_of).spans("discharging")
    )


def warning_spells(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the continuous periods in which the 48-hour map would have shown each monitor."""
    return reports.compute_warning_periods(
        Inputs(spark, tables, as_of).spans("discharging"), as_of
    )


def spill_block_counts(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count spills by the 12/24-hour rule, which makes flapping and stable monitors comparable."""
    return reports.count_spill_blocks(Inputs(spark, tables, as_of).spans("discharging"))


def daily_impact_from_history(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Compute the extent of river downstream of a discharge for each past day."""
    inputs = Inputs(spark, tables, as_of, network)
    placed_monitors, _ = inputs.on_rivers(inputs.positions())
    return exposure.daily_impact(inputs.spans("discharging"), placed_monitors)


def upstream_discharge_hours(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Sum the discharge hours upstream of each river cell to measure its long-term load."""
    inputs = Inputs(spark, tables, as_of, network)
    return exposure.upstream_hours(
        inputs.spans("discharging"), *inputs.on_rivers(inputs.positions())
    )


def river_exposure_hours(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Compute each cell's total and longest continuous exposure to any upstream discharge."""
    inputs = Inputs(spark, tables, as_of, network)
    return exposure.exposure_hours(
        inputs.spans("discharging"), *inputs.on_rivers(inputs.positions())
    )


def isolated_discharges(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    network: str | None = None,
) -> DataFrame:
    """Find likely dry-weather spills: discharges that started in an otherwise inactive basin."""
    inputs = Inputs(spark, tables, as_of, network)
    placed_monitors, _ = inputs.on_rivers(inputs.positions())
    return exposure.isolated_discharges(inputs.spans(*STATES), placed_monitors)


def outages_during_nearby_discharge(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find outages that may mask a discharge because they overlap discharges at nearby outfalls."""
    inputs = Inputs(spark, tables, as_of)
    return neighbours.find_suspect_outages(
        inputs.spans("discharging", "offline"), inputs.positions()
    )


def co_discharging_neighbours(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure neighbours' discharge overlap, a sign of a shared sewer or a duplicate monitor."""
    inputs = Inputs(spark, tables, as_of)
    return neighbours.find_concurrent_discharges(
        inputs.spans("discharging"), inputs.positions()
    )


def approx_duration_quantiles(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate discharge duration quantiles per provider and month using a quantile sketch."""
    return sketches.estimate_duration_quantiles(
        Inputs(spark, tables, as_of).spans("discharging")
    )


def approx_discharging_monitors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and rolling 30-day distinct discharging outfalls from stored HLL sketches."""
    sketch_table = KeyedTable(
        spark,
        output or new_workspace_path(spark, "daily-sketches"),
        "provider string, utc_day date, sketch binary",
        ["provider", "utc_day"],
    )
    daily_sketches = sketches.build_daily_monitor_sketches(
        Inputs(spark, tables).alerts()
    )
    sketch_table.merge(daily_sketches, sketch="hll_union_agg(sketch)")
    return sketches.estimate_rolling_distinct_monitors(sketch_table.read())


def approx_noisiest_monitors(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy-hitter monitors by alert count per provider and month, in bounded memory."""
    return sketches.find_frequent_monitors(Inputs(spark, tables).alerts())
