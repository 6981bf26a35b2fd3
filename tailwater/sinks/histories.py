"""Discharge and offline histories as JSON lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailwater.sinks.publication import Publication

# Maps each state to the product name its history is published under.
HISTORY_PRODUCTS = {"discharging": "up_to_now", "offline": "up_to_now_offline"}
# The column names that the map's front end expects.
PUBLISHED_COLUMN_NAMES = {
    "start_ts": "StartTime",
    "stop_ts": "StopDateTime",
    "duration_min": "Duration",
}
RECORD_SCHEMA = (
    "monitor_id string, seq bigint, StartTime timestamp, StopDateTime timestamp, "
    "Duration double, ongoing boolean, from_pages boolean"
)


def build_history_records(periods_df: DataFrame) -> DataFrame:
    """Convert closed periods to history records for staging. ``Duration`` is in minutes."""
    return periods_df.replace(HISTORY_PRODUCTS, subset="state").withColumnsRenamed(
        {"state": "product", **PUBLISHED_COLUMN_NAMES}
    )


def read_histories(
    publication: Publication, states: Sequence[str] = tuple(HISTORY_PRODUCTS)
) -> DataFrame:
    """Read the currently published periods, with their ``state`` and ``product`` columns."""
    state_by_product = {HISTORY_PRODUCTS[state]: state for state in states}
    return (
        publication.read(list(state_by_product), RECORD_SCHEMA)
        .selectExpr("*", "product AS state")
        .replace(state_by_product, subset="state")
        .withColumnsRenamed(
            {published: name for name, published in PUBLISHED_COLUMN_NAMES.items()}
        )
    )
