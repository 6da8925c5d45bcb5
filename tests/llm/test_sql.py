"""Test the corpus queries against their DuckDB SQL equivalents."""

import duckdb
import pytest

from rxveil.llm import queries, sql
from tests.support import assert_same_table, get_sample_data_dir

REPORTS_WITH_SQL = [
    "exact_copies",
    "frequent_lines",
    "embedding_clusters",
    "conversation_prefixes",
]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "conversations"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(getattr(sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)
