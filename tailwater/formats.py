"""JSON Lines and CSV I/O that round-trips strings, nulls and timestamps losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
FORMAT_OPTIONS = {
    "json": TIMESTAMP_OPTIONS,
    "csv": {
        **TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    *partition_by: str,
    compressed: bool = False,
) -> None:
    """Write ``df`` to a new directory, failing if ``path`` already exists."""
    options = FORMAT_OPTIONS[file_format] | (GZIP_OPTIONS if compressed else {})
    df.write.partitionBy(*partition_by).options(**options).save(path, file_format)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Read a directory written by ``write_files``, failing on malformed records."""
    # Override nullValue so a quoted empty CSV field stays an empty string. Unquoted is still null.
    reader = spark.read.schema(schema).options(mode="FAILFAST", nullValue="\0")
    return reader.options(**FORMAT_OPTIONS[file_format]).load(path, file_format)
