"""Helpers for building small test DataFrames and asserting on their rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tailwater.operators.network import Rasters
from tailwater.queries.inputs import AS_OF
from tailwater.schemas import TABLE_SCHEMAS
from tailwater.sources.tables import create_local_df

# Four rows of three 1 km cells, with all eight D8 flow directions and two outlets.
VALLEY_FLOW_DIRECTIONS = [[2, 4, 8], [1, 4, 16], [128, 4, 32], [64, 0, 0]]
WEST, NORTH = 500_000, 200_000
POSITION_SCHEMA = "provider string, monitor_id string, x double, y double"


def ago(**duration: float) -> datetime:
    return AS_OF - timedelta(**duration)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first and with timestamps in UTC."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = zip(
        *(column.to_pylist() for column in selected_df.toArrow().columns), strict=True
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame's sorted rows equal ``expected``, comparing floats approximately."""
    assert list(expected) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows_of(df)
    ]


def spans(spark: SparkSession, *periods: tuple) -> DataFrame:
    """Build a DataFrame from (monitor_id, start, stop[, state]); state defaults to 'discharging'."""
    rows = [
        ("a", seq, *(*period, "discharging")[:4]) for seq, period in enumerate(periods)
    ]
    schema = "provider string, seq long, monitor_id string, start long, stop long, state string"
    return create_local_df(spark, rows, schema)


def read_all_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def rasters(
    spark: SparkSession,
    cells: dict[tuple[int, int], int | None],
    n_cols: int,
    cell_m: int = 1000,
) -> Rasters:
    """Build identical rasters for providers 'a' and 'b'."""
    n_rows = max(r for r, _ in cells) + 1
    return Rasters(
        table(
            spark,
            "flow_cells",
            [(p, *cell, code) for p in "ab" for cell, code in cells.items()],
        ),
        table(
            spark, "grid_meta", [(p, WEST, NORTH, cell_m, n_rows, n_cols) for p in "ab"]
        ),
    )


def make_valley_rasters(spark: SparkSession) -> Rasters:
    cells = {
        (r, c): code
        for r, row in enumerate(VALLEY_FLOW_DIRECTIONS)
        for c, code in enumerate(row)
    }
    return rasters(spark, cells, n_cols=3)


def make_status_row(
    monitor_id: str,
    node_id: int = 0,
    state: str = "discharging",
    *,
    provider: str = "a",
    poll: datetime = AS_OF,
    record_id: int = 0,
    named: bool = True,
    stopped: datetime | None = None,
    east_m: float = 0,
) -> tuple:
    """Build a status row for a monitor ``east_m`` metres east of a valley raster cell's centre."""
    r, c = divmod(node_id, 3)
    details = (monitor_id if named else None, f"permit-{monitor_id}")
    position = (WEST + c * 1000 + 500 + east_m, NORTH - r * 1000 - 500)
    return (
        record_id,
        provider,
        monitor_id,
        poll,
        *details,
        *position,
        state,
        stopped,
        poll,
    )


def make_alert_row(
    seq: int, ts: datetime, alert_type: str, monitor_id: str = "m"
) -> tuple:
    return (seq, "a", monitor_id, ts, alert_type, ts)
