"""Concurrent activity at neighbouring monitors.

Neighbours are distinct monitors of the same provider within ``max_m`` of each other. Periods are
spans, as returned by ``periods.to_spans``, and ``positions`` has one row per monitor.

No table of all neighbour pairs is built. Spans are equi-joined on grid square and time slot. To
limit skew, monitors in dense squares are salted into buckets (the ``team`` column), so each join
key covers the spans of only two buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tailwater.functions import plane
from tailwater.functions.columns import aliased_exprs
from tailwater.functions.times import HOUR
from tailwater.operators.spans import premerge_spans, with_incremental_coverage
from tailwater.schemas import MONITOR_KEY
from tailwater.session import materialize, materialize_lookup

NEIGHBOUR_M = 250
# A time slot is 2**bits microseconds long. The widest is nearly five hours.
WIDEST_SLOT_BITS = 34
SLOT_BITS_STEP = 4
TEAM_SIZE = 128
SQUARE = ["provider", "square_x", "square_y"]
# Identifies one salt bucket of monitors in the same grid square with similar event rates.
GROUP = [*SQUARE, "group_bits", "team"]
# Join key between a group and one salt bucket of the monitors that probe it.
MEETING = [*GROUP, "slot_bits", "visitor_team"]


def find_concurrent_discharges(
    discharges: DataFrame, positions: DataFrame, max_m: float = NEIGHBOUR_M
) -> DataFrame:
    """Return the overlap duration and share for each neighbour pair with concurrent discharges."""
    spans = materialize(
        discharges.where("stop > start").select(*MONITOR_KEY, "start", "stop")
    )
    monitors = _assign_slot_sizes(spans, positions)
    pairs = (
        _join_overlapping_spans(spans, spans, monitors, max_m, one_way=True)
        .groupBy(*MONITOR_KEY, "neighbour_id", "distance_m")
        .agg(*aliased_exprs(shared_time="sum(stop - start)"))
    )
    neighbour_totals = monitors.selectExpr(
        "provider", "monitor_id AS neighbour_id", "time AS other_time"
    )
    return (
        pairs.join(monitors, MONITOR_KEY)
        .join(neighbour_totals, ["provider", "neighbour_id"])
        .selectExpr(
            "provider",
            "least(monitor_id, neighbour_id) AS monitor_a",
            "greatest(monitor_id, neighbour_id) AS monitor_b",
            "distance_m",
            f"shared_time / {HOUR} AS both_hours",
            "shared_time / (time + other_time - shared_time) AS overlap_share",
        )
    )


def find_suspect_outages(
    periods: DataFrame, positions: DataFrame, max_m: float = NEIGHBOUR_M
) -> DataFrame:
    """Return the outages that overlap a neighbour's discharge, with the overlap duration."""
    spans = materialize(periods.where("stop > start"))
    outages = spans.where("state = 'offline'").selectExpr(
        "* EXCEPT (state)", "start AS outage_start", "stop - start AS outage_time"
    )
    discharges = spans.where("state = 'discharging'")
    overlaps = _join_overlapping_spans(
        outages, discharges, _assign_slot_sizes(spans, positions), max_m
    )
    outage_key = [*MONITOR_KEY, "seq"]
    neighbour_counts = overlaps.groupBy(*outage_key, "outage_start", "outage_time").agg(
        *aliased_exprs(n_neighbours="count(DISTINCT neighbour_id)")
    )
    coverage = with_incremental_coverage(
        materialize(premerge_spans(overlaps, outage_key)), outage_key
    ).groupBy(*outage_key)
    return neighbour_counts.join(
        coverage.agg(*aliased_exprs(time="sum(new_time)")), outage_key
    ).selectExpr(
        *outage_key,
        "timestamp_micros(outage_start) AS start_ts",
        f"outage_time / {HOUR} AS outage_hours",
        "n_neighbours",
        f"time / {HOUR} AS suspect_hours",
    )


def _assign_slot_sizes(spans: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each located monitor's total ``time`` and a slot size (``bits``) for its event rate."""
    spacing_expr = "(max(stop) - min(start)) / count(*)"
    bits_expr = f"ceil(log2({spacing_expr}) / {SLOT_BITS_STEP}) * {SLOT_BITS_STEP}"
    monitor_stats = spans.groupBy(*MONITOR_KEY).agg(
        *aliased_exprs(
            time="sum(stop - start)",
            bits=f"int(least({bits_expr}, {WIDEST_SLOT_BITS}))",
        )
    )
    return materialize_lookup(
        monitor_stats.join(positions.where(plane.has_position()), MONITOR_KEY)
    )


def _assign_groups(monitors: DataFrame, max_m: float) -> DataFrame:
    """Add the ``GROUP`` columns, salting to limit each group to about ``TEAM_SIZE`` monitors."""
    unsalted_key = GROUP[:-1]
    gridded = monitors.selectExpr(
        "*", *plane.grid_square_columns("x", "y", max_m), "bits AS group_bits"
    )
    skewed_keys = gridded.groupBy(*unsalted_key).count().where(f"count > {TEAM_SIZE}")
    salt_expr = (
        f"coalesce(pmod(xxhash64(monitor_id), ceil(count / {TEAM_SIZE})), 0) AS team"
    )
    return gridded.join(
        materialize_lookup(skewed_keys), unsalted_key, "left"
    ).selectExpr("*", salt_expr)


def _join_overlapping_spans(
    own: DataFrame,
    other: DataFrame,
    monitors: DataFrame,
    max_m: float,
    one_way: bool = False,
) -> DataFrame:
    """Join ``own`` spans to overlapping neighbour spans in ``other``, clipped to the overlap.

    A monitor is joined to a group using the wider of their slot sizes. High-frequency monitors are
    therefore joined to each other in short slots, which keeps the work linear in their span count.
    With ``one_way``, each pair is matched only once, with the lower-frequency monitor on the probe
    side, because that side is replicated.
    """
    square_exprs = f"{plane.grid_index('x', max_m)}, {plane.grid_index('y', max_m)}"
    probe_sort_key = f"array(-bits, {square_exprs}, visitor_team)"
    target_sort_key = "array(-group_bits, square_x, square_y, team)"
    group_members = _assign_groups(monitors, max_m)
    probes = materialize_lookup(
        group_members.selectExpr(
            *monitors.columns, "team AS visitor_team", plane.around("x", "y", max_m)
        )
        .join(
            group_members.groupBy(*GROUP).agg(*aliased_exprs(box=plane.BBOX_AGG)),
            SQUARE,
        )
        .where(f"{plane.bbox_distance(plane.point_bbox('x', 'y'), 'box')} <= {max_m}")
        .where(f"{probe_sort_key} <= {target_sort_key}" if one_way else "true")
        .selectExpr(
            *GROUP,
            *("monitor_id", "x", "y", "visitor_team"),
            "greatest(bits, group_bits) AS slot_bits",
            f"{one_way} AND {probe_sort_key} = {target_sort_key} AS is_mutual",
        )
    )
    targets = materialize_lookup(
        group_members.join(probes.select(*MEETING).distinct(), GROUP)
    )

    slots_expr = (
        "explode(sequence(start >> slot_bits, (stop - 1) >> slot_bits)) AS slot"
    )
    target_spans = other.join(targets, MONITOR_KEY).selectExpr(
        *MEETING,
        slots_expr,
        "monitor_id AS neighbour_id",
        *(f"{name} AS other_{name}" for name in ("x", "y", "start", "stop")),
    )
    overlaps = (
        own.join(probes, MONITOR_KEY)
        .selectExpr("*", slots_expr)
        .join(target_spans, [*MEETING, "slot"])
        .selectExpr(
            "* EXCEPT (start, stop)",
            "greatest(start, other_start) AS start",
            "least(stop, other_stop) AS stop",
            f"{plane.distance('x', 'y', 'other_x', 'other_y')} AS distance_m",
        )
        .where(f"start < stop AND monitor_id != neighbour_id AND distance_m <= {max_m}")
        .where("NOT is_mutual OR monitor_id < neighbour_id")
    )
    # Two spans can match in several slots. Deduplicate by keeping the slot where the overlap starts.
    return overlaps.where("slot = start >> slot_bits").select(
        *own.columns, "neighbour_id", "distance_m"
    )
