"""Read stored Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailwater.schemas import MAX_PROVIDERS, TABLE_SCHEMAS
from tailwater.storage import escape_path_name

# Tables with one row per provider. Their row count is validated on read.
PROVIDER_TABLES = ("providers", "grid_meta")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    if name in PROVIDER_TABLES:
        return create_local_df(spark, collect_provider_rows(df), TABLE_SCHEMAS[name])
    return df


def join_provider(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join a lookup table with one row per provider (at most ``MAX_PROVIDERS`` rows).

    It is always broadcast: shuffling on this low-cardinality key would limit each provider to
    one task.
    """
    return rows.join(F.broadcast(facts), "provider", how)


def collect_provider_rows(rows: DataFrame) -> list[Row]:
    """Collect a table with one row per provider, raising if it exceeds ``MAX_PROVIDERS`` rows."""
    collected_rows = rows.coalesce(1).limit(MAX_PROVIDERS + 1).collect()
    if len(collected_rows) > MAX_PROVIDERS:
        raise ValueError(
            f"more than {MAX_PROVIDERS} providers; split them over several runs"
        )
    return collected_rows


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so its plan needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_provider_names(rows: DataFrame) -> list[str]:
    return sorted(
        row.provider
        for row in collect_provider_rows(rows.select("provider").distinct())
    )


def with_provider_folder(rows: DataFrame) -> DataFrame:
    """Add a ``folder`` column with the provider name escaped for use in a path."""
    provider_folders = [
        (provider, escape_path_name(provider))
        for provider in collect_provider_names(rows)
    ]
    folders_df = create_local_df(
        rows.sparkSession, provider_folders, "provider string, folder string"
    )
    return join_provider(rows, folders_df)
