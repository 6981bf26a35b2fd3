"""Compare the exact corpus queries with their DuckDB SQL equivalents."""

from __future__ import annotations

import pytest

from tailwater.llm import queries, queries_sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "near_duplicates", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    result_df = getattr(queries, name)(spark, medium_tables)
    assert_matches_sql(result_df, getattr(queries_sql, name.upper()), medium_tables)
