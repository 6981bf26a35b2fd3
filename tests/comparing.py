"""Compare Spark results with DuckDB reference results computed from the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# The SQL reprojects with a different series expansion, which deviates by up to 1 cm at the grid edge.
DEGREE_COLUMNS = ("lon", "lat", "min_lon", "min_lat", "max_lon", "max_lat")
DEGREE_TOLERANCE = 2e-7


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    """Assert that the result has the same schema and rows as the SQL output, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    actual = _normalize_types(actual)
    expected = _normalize_types(run_sql(sql, tables_dir))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            _values_match(name, actual_row[name], expected_row[name])
            for name in actual_row
        ), f"{actual_row} is not {expected_row}"


def _normalize_types(table: pa.Table) -> pa.Table:
    """Cast timestamps and strings to common Arrow types, as the engines export them differently."""
    columns = []
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        elif pa.types.is_large_string(column.type) or pa.types.is_string_view(
            column.type
        ):
            column = column.cast(pa.string())
        columns.append(column)
    return pa.table(columns, table.column_names)


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(column_name: str, actual, expected) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    tolerance = DEGREE_TOLERANCE if column_name in DEGREE_COLUMNS else 1e-9
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=tolerance)
