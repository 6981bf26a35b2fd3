"""Estimate unrecorded discharge during monitor outages.

The fraction of a time slot that an outfall spends discharging is modelled as *propensity* times
*wetness*. Propensity is the outfall's baseline discharge fraction over all of its online time.
Wetness is the ratio of its online peers' observed discharge in that slot to the discharge expected
from their propensities alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.times import DAY, HOUR, overlapping_slots
from tailwater.models.peers import PEER_GROUP_KEY, explode_peer_groups, with_peer_groups
from tailwater.schemas import MONITOR_KEY
from tailwater.session import materialize, materialize_lookup
from tailwater.sources.tables import join_provider

SLOT = 3 * HOUR
# Prior weight, in online time, for smoothing a monitor's propensity towards its provider's.
PRIOR_ONLINE = 7 * DAY
# Prior weight, in expected discharge time, for smoothing a slot's wetness towards 1.
PRIOR_EXPECTED = HOUR // 4


def estimate_unobserved_discharge(
    timeline: DataFrame, positions: DataFrame
) -> DataFrame:
    """Estimate discharge hours for each outage of positive duration.

    ``timeline`` must contain the spans of all three states. ``usual_hours`` is the outfall's
    baseline for that duration, and ``unseen_hours`` is the estimate adjusted for peer activity
    during the outage.
    """
    timeline = materialize(timeline.where("stop > start"))
    monitors = materialize_lookup(
        with_peer_groups(_discharge_time_fractions(timeline), positions)
    )
    slot_spans = (
        timeline.where("state != 'idle'")
        .join(monitors, MONITOR_KEY)
        .selectExpr("*", f"explode({overlapping_slots('start', 'stop', SLOT)}) AS slot")
        .selectExpr(
            "*", f"double(least(stop, slot + {SLOT}) - greatest(start, slot)) AS time"
        )
    )
    group_baselines = (
        explode_peer_groups(monitors)
        .groupBy(*PEER_GROUP_KEY)
        .agg(*aliased_exprs(expected=f"sum(propensity) * {SLOT}"))
    )
    wetness = (
        explode_peer_groups(slot_spans)
        .groupBy(*PEER_GROUP_KEY, "slot")
        .agg(
            *aliased_exprs(
                seen="sum(IF(state = 'discharging', time, 0))",
                hidden="sum(IF(state = 'offline', time * propensity, 0))",
                has_outage="max(state = 'offline')",
            )
        )
        .where("has_outage")
        .join(materialize_lookup(group_baselines), PEER_GROUP_KEY)
        .selectExpr(
            *PEER_GROUP_KEY,
            "slot",
            f"(seen + {PRIOR_EXPECTED}) / (expected - hidden + {PRIOR_EXPECTED}) AS wetness",
        )
    )
    return (
        explode_peer_groups(slot_spans.where("state = 'offline'"))
        .join(wetness, [*PEER_GROUP_KEY, "slot"])
        .groupBy(*MONITOR_KEY, "seq", "start", "slot", "time", "propensity")
        .agg(*aliased_exprs(wetness="sum(weight * wetness)"))
        .groupBy(*MONITOR_KEY, "seq")
        .agg(
            *aliased_exprs(
                start_ts="timestamp_micros(min(start))",
                outage_hours=f"sum(time) / {HOUR}",
                usual_hours=f"sum(time * propensity) / {HOUR}",
                unseen_hours=f"sum(time * least(propensity * wetness, 1)) / {HOUR}",
            )
        )
    )


def _discharge_time_fractions(timeline: DataFrame) -> DataFrame:
    """Compute the smoothed fraction of online time that each monitor spent discharging."""
    monitor_totals = timeline.groupBy(*MONITOR_KEY).agg(
        *aliased_exprs(
            discharging="double(sum(IF(state = 'discharging', stop - start, 0)))",
            online="double(sum(IF(state = 'offline', 0, stop - start)))",
        )
    )
    provider_priors = monitor_totals.groupBy("provider").agg(
        *aliased_exprs(usual="coalesce(try_divide(sum(discharging), sum(online)), 0)")
    )
    fraction = f"(discharging + usual * {PRIOR_ONLINE}) / (online + {PRIOR_ONLINE})"
    return join_provider(monitor_totals, provider_priors).selectExpr(
        *MONITOR_KEY, f"{fraction} AS propensity"
    )
