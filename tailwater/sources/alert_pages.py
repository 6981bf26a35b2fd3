"""Parse paginated responses from a provider's history service into alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tailwater.functions.columns import normalize_text, aliased_exprs
from tailwater.functions.payloads import (
    parse_json_object,
    parse_json_value,
    evaluate_once,
)
from tailwater.schemas import MONITOR_KEY

ALERT_KEY = [*MONITOR_KEY, "ts", "kind"]
ITEM_SCHEMA = "id string, time string, alert string"
# The service's raw values for the four alert kinds, lowercased.
RAW_ALERT_KINDS = ("start", "stop", "offline start", "offline stop")
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse pages into one row per item, with a rejection ``reason`` for invalid items.

    A page that is not a complete JSON object with an items array produces one rejected row, with
    the whole page as ``payload`` and a null ``item_idx``.
    """
    page_expr = parse_json_object("payload", "items array<string>")
    return (
        pages_df.selectExpr("*", evaluate_once(f"{page_expr}.items", "items"))
        .selectExpr(
            "page_id",
            "provider",
            "items IS NOT NULL AS readable",
            "posexplode(coalesce(items, array(payload))) AS (item_idx, payload)",
        )
        .selectExpr(
            "*", evaluate_once(parse_json_value("payload", ITEM_SCHEMA), "item")
        )
        .selectExpr(
            "*",
            f"IF(item.time RLIKE r'{TIMESTAMP_PATTERN}', try_cast(item.time AS timestamp), NULL) AS ts",
        )
        .select(
            *("page_id", "provider", "payload", "ts"),
            *aliased_exprs(
                item_idx="IF(readable, item_idx, NULL)",
                monitor_id="item.id",
                kind=f"replace({normalize_text('item.alert')}, ' ', '_')",
                reason=f"""CASE WHEN NOT readable THEN 'unreadable_page'
                    WHEN item.id IS NULL OR item.id = '' THEN 'no_id'
                    WHEN ts IS NULL THEN 'bad_time'
                    WHEN {normalize_text("item.alert")} IN {RAW_ALERT_KINDS} THEN NULL
                    ELSE 'bad_alert' END""",
            ),
        )
    )


def get_valid_alerts(parsed_df: DataFrame) -> DataFrame:
    """Return valid alerts, deduplicated because pagination and retries redeliver many of them."""
    return (
        parsed_df.where("reason IS NULL")
        .groupBy(*ALERT_KEY)
        .agg(*aliased_exprs(n_copies="count(*)", first_page_id="min(page_id)"))
    )


def get_rejected_items(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason IS NOT NULL").select(
        "page_id", "item_idx", "provider", "reason", "payload"
    )


def read_alerts(pages_df: DataFrame) -> DataFrame:
    """Parse landed pages into validated, deduplicated alerts."""
    return get_valid_alerts(parse_pages(pages_df))
