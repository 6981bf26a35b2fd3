"""Propagate historical discharges downstream through the river network.

``discharges`` contains spans, as returned by ``periods.to_spans``. ``placements`` contains one row
per monitor, as returned by ``RiverNetwork.place``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailwater.functions.columns import floor_to, aliased_exprs
from tailwater.functions.times import DAY, HOUR, MINUTE, overlapping_slots, utc_day
from tailwater.operators.impact import impacted_extent
from tailwater.operators.network.river import (
    RiverNetwork,
    explode_legs,
    aggregate_stretches,
    total,
)
from tailwater.operators.sequences import window_clause, slice_spans
from tailwater.schemas import MONITOR_KEY, NODE_KEY, STEM_KEY
from tailwater.session import materialize, materialize_lookup

SPELL_METRICS = [
    *("top", "bottom", "n_spells", "exposed", "longest"),
    *("first_start", "first_stop", "last_start", "last_stop"),
]


def daily_impact(discharges: DataFrame, placements: DataFrame) -> DataFrame:
    """Compute the extent of river downstream of a discharge, per provider and day."""
    monitor_days = (
        discharges.where("stop > start")
        .selectExpr(
            *MONITOR_KEY, f"explode({overlapping_slots('start', 'stop', DAY)}) AS day"
        )
        .distinct()
    )
    return impacted_extent(
        monitor_days.join(materialize_lookup(placements), MONITOR_KEY), ["day"]
    ).selectExpr(
        "provider",
        f"{utc_day('day')} AS utc_day",
        "n_placed AS n_monitors",
        "n_cells",
        "length_m / 1000 AS length_km",
        "max_upstream",
    )


def upstream_hours(
    discharges: DataFrame, placements: DataFrame, network: RiverNetwork
) -> DataFrame:
    """Sum discharge hours upstream of each cell, in total and per square kilometre of catchment."""
    monitor_totals = discharges.groupBy(*MONITOR_KEY).agg(
        *aliased_exprs(n="count(*)", time="sum(stop - start)")
    )
    stretch_totals = aggregate_stretches(
        explode_legs(monitor_totals.join(placements, MONITOR_KEY)),
        n_monitors=total("1"),
        n_discharges=total("n"),
        time=total("double(time)"),
    )
    return network.cells(stretch_totals).selectExpr(
        *NODE_KEY,
        "n_monitors",
        "n_discharges",
        f"time / {HOUR} AS discharge_hours",
        f"time / {HOUR} * 1e6 / upstream_m2 AS hours_per_km2",
    )


def exposure_hours(
    discharges: DataFrame, placements: DataFrame, network: RiverNetwork
) -> DataFrame:
    """Compute the number, total duration and maximum duration of exposure spells per cell.

    A spell is a continuous period with at least one upstream outfall discharging. Each discharge
    is replicated once per downstream stem rather than per cell. A task traverses a stem downstream,
    merging spans at their entry points. Stems are partitioned into time slices of bounded size, and
    spells that cross slice boundaries are merged afterwards.
    """
    spans = materialize(
        discharges.where("stop > start").select(*MONITOR_KEY, "start", "stop")
    )
    stem_spans = explode_legs(
        spans.join(materialize_lookup(placements), MONITOR_KEY)
    ).select(*STEM_KEY, "top", "bottom", "start", "stop")
    schema = "provider string, stem long, " + ", ".join(
        f"{name} long" for name in SPELL_METRICS
    )
    slice_metrics = (
        slice_spans(stem_spans, STEM_KEY)
        .groupBy(*STEM_KEY, "slice")
        .applyInArrow(_compute_spell_metrics, schema)
    )

    cell_window = window_clause(NODE_KEY, ["first_start"])
    spell_start = f"lag(IF(continues AND n_spells = 1, NULL, last_start)) IGNORE NULLS {cell_window}"
    return (
        network.cells(slice_metrics)
        .selectExpr("*", f"first_start <=> lag(last_stop) {cell_window} AS continues")
        .selectExpr("*", f"IF(continues, first_stop - {spell_start}, 0) AS joined")
        .groupBy(*NODE_KEY)
        .agg(
            *aliased_exprs(
                n_spells="sum(n_spells - int(continues))",
                exposed_hours=f"sum(exposed) / {HOUR}",
                longest_hours=f"max(greatest(longest, joined)) / {HOUR}",
            )
        )
    )


def _compute_spell_metrics(spans: pa.Table) -> pa.Table:
    """Compute ``SPELL_METRICS`` for each stretch of one stem within one time slice."""
    downstream_order = np.argsort(-spans["top"].to_numpy())
    top, start, stop = (
        spans[name].to_numpy()[downstream_order] for name in ("top", "start", "stop")
    )
    bounds = [0, *(np.flatnonzero(np.diff(top)) + 1), len(top)]
    bottom = np.append(top + 1, spans["bottom"][0].as_py())
    starts = stops = np.empty(0, np.int64)
    metrics = []
    for low, high in zip(bounds, bounds[1:]):
        # Sort starts and stops independently. A spell ends where a stop precedes the next start.
        starts = np.sort(np.append(starts, start[low:high]), kind="stable")
        stops = np.sort(np.append(stops, stop[low:high]), kind="stable")
        is_gap = starts[1:] > stops[:-1]
        starts = starts[np.append(True, is_gap)]
        stops = stops[np.append(is_gap, True)]
        durations = stops - starts
        metrics.append(
            (top[low], bottom[high], len(durations), durations.sum(), durations.max())
            + (starts[0], stops[0], starts[-1], stops[-1])
        )
    key_arrays = {name: pa.repeat(spans[name][0], len(metrics)) for name in STEM_KEY}
    return pa.table(
        key_arrays | dict(zip(SPELL_METRICS, np.array(metrics, np.int64).T))
    )


def isolated_discharges(
    timeline: DataFrame,
    placements: DataFrame,
    min_monitors: int = 5,
    min_minutes: int = 30,
) -> DataFrame:
    """Find discharges starting more than a day from any other monitor's start in the same basin.

    ``timeline`` contains the spans of all states. Starts are aggregated to the first and last per
    monitor and day. A monitor is a candidate only if no other in its basin has a start that day.
    Candidates are compared with the adjacent days, which avoids a self-join on discharges.
    """
    basin_key = ["provider", "outlet_id"]
    basin_day_key = ["provider", "outlet_id", "day"]
    basins = materialize_lookup(placements.select(*MONITOR_KEY, "outlet_id"))
    spans = materialize(timeline.join(basins, MONITOR_KEY)).select(
        "*", *aliased_exprs(day=floor_to("start", DAY))
    )
    eligible_basins = (
        spans.groupBy(*basin_key)
        .agg(*aliased_exprs(n_monitors="count(DISTINCT monitor_id)"))
        .where(f"n_monitors >= {min_monitors}")
    )
    discharges = spans.where("state = 'discharging'")
    daily_starts = discharges.groupBy(*basin_day_key, "monitor_id").agg(
        *aliased_exprs(first="min(start)", last="max(start)")
    )
    single_monitor_days = (
        daily_starts.groupBy(*basin_day_key)
        .agg(*aliased_exprs(monitor_id="min(monitor_id)", n_starting="count(*)"))
        .where("n_starting = 1")
    )
    adjacent_day_starts = daily_starts.selectExpr(
        *basin_key,
        "monitor_id AS other",
        f"stack(2, day + {DAY}, last, day - {DAY}, first) AS (day, other_start)",
    )
    nearest_other_starts = (
        single_monitor_days.join(adjacent_day_starts, basin_day_key, "left")
        .groupBy(*basin_day_key, "monitor_id")
        .agg(
            *aliased_exprs(
                before="max(other_start) FILTER (WHERE other != monitor_id AND other_start < day)",
                after="min(other_start) FILTER (WHERE other != monitor_id AND other_start > day)",
            )
        )
        .join(eligible_basins, basin_key)
    )
    return (
        discharges.where(f"stop - start >= {min_minutes * MINUTE}")
        .join(nearest_other_starts, [*basin_day_key, "monitor_id"])
        .where(
            f"coalesce(start - before > {DAY}, true) AND coalesce(after - start > {DAY}, true)"
        )
        .selectExpr(
            *MONITOR_KEY,
            "seq",
            "timestamp_micros(start) AS start_ts",
            f"(stop - start) / {MINUTE} AS duration_min",
            "outlet_id",
            "n_monitors",
        )
    )
