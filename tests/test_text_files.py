from __future__ import annotations

import json
from collections import Counter

import pytest

from tailwater import text_files
from tailwater.session import SLICE_BYTES


def test_large_file_sort_is_distributed_across_partitions(spark, tmp_path, tune):
    tune(SLICE_BYTES, 500)
    fragments = spark.range(2000).selectExpr(
        "'a/all.txt' AS path", "id", "string(id) AS text"
    )
    line_expr = r"concat(text, ' ', spark_partition_id(), '\n')"
    text_files.write_named_files(fragments, str(tmp_path), ["id"], line_expr)

    lines = [
        line.split() for line in (tmp_path / "a" / "all.txt").read_text().splitlines()
    ]
    assert [int(row_id) for row_id, _ in lines] == list(range(2000))
    assert max(Counter(partition_id for _, partition_id in lines).values()) < 1000
    assert [path.name for path in tmp_path.iterdir()] == ["a"]
