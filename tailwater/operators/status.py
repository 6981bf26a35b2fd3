"""Operators on live feed polls: snapshot selection, discharge detection and change tracking.

A snapshot is all rows for one provider and ``snapshot_ts``. If it contains duplicates of a
monitor, the row with the highest ``record_id`` is a correction and takes precedence.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tailwater.functions.columns import (
    normalize_text,
    aliased_exprs,
    sql_string_list,
    text_literal,
)
from tailwater.functions.projection import MAX_X, MAX_Y, with_lon_lat
from tailwater.functions.times import HOUR, from_micros, instant, add_micros
from tailwater.operators.sequences import (
    Sequences,
    lead,
    window_clause,
    lag,
    running_sum,
)
from tailwater.schemas import (
    LOOK_BACK_HOURS,
    MONITOR_KEY,
    RECENT_SCENARIO,
    SCENARIOS,
    STATES,
)
from tailwater.sources.tables import collect_provider_rows

LABEL = "coalesce(name, permit, monitor_id)"
NORMALIZED_STATE = normalize_text("state", STATES)
STATE = f"IF({NORMALIZED_STATE} IN {STATES}, {NORMALIZED_STATE}, 'unknown')"
IS_DISCHARGING = f"{NORMALIZED_STATE} <=> 'discharging'"
ATTRIBUTE_COLUMNS = ["name", "permit", "x", "y"]


def get_latest_poll_times(
    status: DataFrame, as_of: datetime | None = None
) -> dict[str, datetime]:
    """Return each provider's latest snapshot time, at or before ``as_of`` if given."""
    if as_of is not None:
        status = status.where(f"snapshot_ts <= {instant(as_of)}")
    latest_polls = status.groupBy("provider").agg(
        *aliased_exprs(micros="unix_micros(max(snapshot_ts))")
    )
    return {
        row.provider: from_micros(row.micros)
        for row in collect_provider_rows(latest_polls)
    }


def get_snapshot_revisions(
    status: DataFrame, poll_times: Mapping[str, datetime]
) -> dict[str, int]:
    """Return each snapshot's maximum ``record_id``, which increases with any late-arriving row."""
    snapshots = status.where(build_poll_filter(poll_times)).groupBy("provider")
    return dict(
        collect_provider_rows(snapshots.agg(*aliased_exprs(revision="max(record_id)")))
    )


def build_poll_filter(poll_times: Mapping[str, datetime]) -> str:
    """Build a SQL predicate that matches the given snapshots and allows scan pruning."""
    if not poll_times:
        return "false"
    timestamps = ", ".join(map(instant, poll_times.values()))
    pairs = ", ".join(
        f"({text_literal(provider)}, {instant(ts)})"
        for provider, ts in poll_times.items()
    )
    return f"(snapshot_ts IN ({timestamps}) AND (provider, snapshot_ts) IN ({pairs}))"


def deduplicate_status(status: DataFrame) -> DataFrame:
    """Keep the row with the highest ``record_id`` for each monitor in each snapshot."""
    return _get_latest_per_key(
        status, [*MONITOR_KEY, "snapshot_ts"], ["record_id DESC"]
    )


def get_snapshots_at(
    status: DataFrame, poll_times: Mapping[str, datetime]
) -> DataFrame:
    return deduplicate_status(status.where(build_poll_filter(poll_times)))


def latest_snapshot(status: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each provider's latest snapshot, without filling missing monitors from older ones."""
    return get_snapshots_at(status, get_latest_poll_times(status, as_of))


def get_latest_positions(status: DataFrame) -> DataFrame:
    """Return each monitor's last reported coordinates."""
    return _get_latest_per_key(
        status, MONITOR_KEY, ["snapshot_ts DESC", "record_id DESC"]
    ).select(*MONITOR_KEY, "x", "y")


def get_current_discharges(status: DataFrame) -> DataFrame:
    """Return the currently discharging monitors as discharge sources."""
    return _as_sources(status.where(IS_DISCHARGING))


def get_recent_discharges(status: DataFrame, hours: int = LOOK_BACK_HOURS) -> DataFrame:
    """Return monitors that are discharging or stopped at most ``hours`` before the poll."""
    return _as_sources(status.where(is_recent(hours)))


def is_recent(hours: int = LOOK_BACK_HOURS) -> str:
    stopped_recently = (
        f"last_discharge_stop >= {add_micros('snapshot_ts', -hours * HOUR)}"
    )
    return f"({IS_DISCHARGING} OR coalesce({stopped_recently}, false))"


def with_scenarios(
    sources: DataFrame, scenarios: Iterable[str] = SCENARIOS
) -> DataFrame:
    """Explode each source into one row per applicable ``scenario``."""
    exploded = sources.selectExpr(
        "*", f"explode(array({sql_string_list(scenarios)})) AS scenario"
    )
    return exploded.where(f"is_current OR scenario = '{RECENT_SCENARIO}'")


def build_map_layer(snapshot: DataFrame) -> DataFrame:
    """Return each monitor's label and state, with longitude and latitude if within grid bounds."""
    in_bounds = f"x > 0 AND x <= {MAX_X} AND y > 0 AND y <= {MAX_Y}"
    points = snapshot.select(
        *MONITOR_KEY,
        "snapshot_ts",
        *aliased_exprs(
            label=LABEL,
            state=STATE,
            x=f"IF({in_bounds}, x, NULL)",
            y=f"IF({in_bounds}, y, NULL)",
        ),
    )
    return with_lon_lat(points).drop("x", "y")


def derive_alerts(status: DataFrame) -> DataFrame:
    """Derive start/stop alerts from state changes between polls. The initial state is idle."""
    return (
        _build_status_sequences(status, f"{STATE} AS state")
        .where("state != 'unknown'")
        .scan(was=lag("state"), previous_ts=lag("snapshot_ts"))
        .where("state != coalesce(was, 'idle')")
        .derive(kind="""CASE WHEN state = 'discharging' THEN 'start'
                WHEN state = 'offline' THEN 'offline_start'
                WHEN was = 'discharging' THEN 'stop' ELSE 'offline_stop' END""")
        .rows()
        .selectExpr(*MONITOR_KEY, "snapshot_ts AS ts", "previous_ts", "kind")
    )


def build_attribute_history(status: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each monitor's name, permit and position."""
    return (
        _build_status_sequences(status, *ATTRIBUTE_COLUMNS)
        .runs(f"struct({', '.join(ATTRIBUTE_COLUMNS)})", carried="snapshot_ts")
        .scan(version_no=running_sum("1"))
        .rows()
        .selectExpr(
            *MONITOR_KEY,
            "int(version_no) AS version_no",
            *ATTRIBUTE_COLUMNS,
            "snapshot_ts AS valid_from",
            "next_run AS valid_to",
            "run_length AS n_snapshots",
        )
    )


def _build_status_sequences(status: DataFrame, *columns: str) -> Sequences:
    """Order each monitor's rows by poll time, keeping the latest record per poll."""
    records = status.where("monitor_id IS NOT NULL").selectExpr(
        *MONITOR_KEY, "snapshot_ts", "record_id", *columns
    )
    sequences = Sequences.of(records, MONITOR_KEY, ["snapshot_ts", "record_id"])
    return sequences.scan(_next_poll=lead("snapshot_ts")).where(
        "NOT _next_poll <=> snapshot_ts"
    )


def _get_latest_per_key(
    status: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    # Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per task.
    ranked = status.where("monitor_id IS NOT NULL").selectExpr(
        "*", f"row_number() {window_clause(keys, order_by)} AS newness"
    )
    return ranked.where("newness = 1").drop("newness")


def _as_sources(status: DataFrame) -> DataFrame:
    return status.selectExpr(
        *MONITOR_KEY,
        f"{LABEL} AS label",
        "snapshot_ts",
        f"{IS_DISCHARGING} AS is_current",
        "last_discharge_stop",
        "x",
        "y",
    )
