"""Data quality checks for the feeds, the alert log and previous runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs, sql_string_list
from tailwater.functions.times import HOUR, MINUTE, elapsed_micros, instant
from tailwater.operators.periods import IS_USABLE, STATE_AFTER, filter_usable_alerts
from tailwater.operators.sequences import Sequences, lead, forward_fill, preceding_max
from tailwater.operators.status import STATE
from tailwater.schemas import MONITOR_KEY, SCENARIOS
from tailwater.sources.tables import join_provider

IMPACT_PRODUCTS = [
    f"{kind}_{scenario}" for kind in ("reaches", "points") for scenario in SCENARIOS
]
LATE_AFTER = HOUR


def audit_alerts(alerts: DataFrame) -> DataFrame:
    """Count replayed, unusable, late and future-dated alerts and sequence errors per provider."""
    checks = {
        "n_late": f"delay > {LATE_AFTER}",
        "n_ahead": "delay < 0",
        "n_out_of_order": "first_arrival_after > minus_seq",
        "n_restated": "kind = kind_before",
        "n_orphan_stops": """kind IN ('stop', 'offline_stop')
            AND NOT startswith(kind, 'offline') <=> startswith(kind_before, 'offline')""",
    }
    # One descending event-time sort finds both the previous alert and out-of-order arrivals.
    usable_alerts = filter_usable_alerts(alerts).selectExpr(
        *MONITOR_KEY,
        "kind",
        "-unix_micros(ts) AS minus_ts",
        "~seq AS minus_seq",
        f"{elapsed_micros('ts', 'received_ts')} AS delay",
    )
    issue_counts = (
        Sequences.of(usable_alerts, MONITOR_KEY, ["minus_ts", "minus_seq"])
        .scan(
            minus_seq_before=lead("minus_seq"),
            kind_before=lead("kind"),
            first_arrival_after=preceding_max("minus_seq"),
        )
        .where("NOT minus_seq_before <=> minus_seq")
        .rows()
        .groupBy("provider")
        .agg(
            *aliased_exprs(
                n_usable="count(*)",
                **{
                    name: f"count_if({condition})" for name, condition in checks.items()
                },
            )
        )
    )
    row_counts = alerts.groupBy("provider").agg(
        *aliased_exprs(
            n_rows="count(*)", n_unusable=f"count(DISTINCT IF({IS_USABLE}, NULL, seq))"
        )
    )
    return (
        row_counts.join(issue_counts, "provider", "left")
        .fillna(0)
        .selectExpr(
            "provider",
            "n_rows",
            "n_rows - n_usable - n_unusable AS n_replayed",
            "n_unusable",
            *checks,
        )
    )


def reconcile_status(status: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count each monitor's polls by reported state and the state implied by its alert log.

    The as-of join unions both tables and sorts them per monitor, with alerts first on ties.
    """
    reports = status.where("monitor_id IS NOT NULL").selectExpr(
        *MONITOR_KEY,
        "snapshot_ts AS ts",
        "true AS is_report",
        "record_id AS seq",
        f"{STATE} AS state",
    )
    alert_states = filter_usable_alerts(alerts).selectExpr(
        *MONITOR_KEY, "ts", "false", "seq", STATE_AFTER
    )
    return (
        Sequences.of(
            reports.union(alert_states), MONITOR_KEY, ["ts", "is_report", "seq"]
        )
        .scan(logged=forward_fill("IF(is_report, NULL, state)"), next_ts=lead("ts"))
        .where("is_report AND NOT next_ts <=> ts")
        .rows()
        .groupBy(
            *MONITOR_KEY,
            *aliased_exprs(
                reported_state="state", logged_state="coalesce(logged, 'none')"
            ),
        )
        .agg(
            *aliased_exprs(n_reports="count(*)", first_ts="min(ts)", last_ts="max(ts)")
        )
    )


def audit_freshness(
    manifest: DataFrame,
    providers: DataFrame,
    as_of: datetime,
    products: Sequence[str] = tuple(IMPACT_PRODUCTS),
) -> DataFrame:
    """Return the last update per provider and product, plus a '*' row for the last complete run."""
    key_cols = ["provider", "product"]
    products_sql = sql_string_list(products)
    expected = providers.selectExpr(
        "provider", f"explode(array({products_sql})) AS product"
    )
    entries = join_provider(manifest, providers, "left_semi").where(
        f"product IN ({products_sql})"
    )
    latest_entries = entries.groupBy(*key_cols).agg(
        *aliased_exprs(entry="max(struct(snapshot_ts, run_ts, run_id, n_rows))")
    )
    per_product = expected.join(latest_entries, key_cols, "left").selectExpr(
        *key_cols, "entry.run_id", "entry.snapshot_ts AS updated_at", "entry.n_rows"
    )
    latest_complete_run = (
        entries.groupBy("run_id")
        .agg(
            *aliased_exprs(
                run_ts="max(run_ts)", n_entries="count(DISTINCT provider, product)"
            )
        )
        .where(f"n_entries = {expected.count()}")
        .agg(*aliased_exprs(run="max(struct(run_ts, run_id))"))
        .selectExpr("'*'", "'*'", "run.run_id", "run.run_ts", "NULL")
    )
    age = f"{elapsed_micros('updated_at', instant(as_of))} / {MINUTE}"
    return per_product.union(latest_complete_run).selectExpr(
        *key_cols, "run_id", "updated_at", f"{age} AS age_min", "n_rows"
    )
