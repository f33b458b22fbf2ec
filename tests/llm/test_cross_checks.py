"""Cross-check queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from hazeflow.llm import queries, queries_sql
from hazeflow.llm.__main__ import run_query
from hazeflow.llm.corpus import SCHEMAS
from tests.compare import assert_same_rows

CROSS_CHECKS = {
    queries.archived_pages: queries_sql.PAGE_RECORDS_SQL,
    queries.nearest_vectors: queries_sql.TOP_INNER_PRODUCTS_SQL,
}


@pytest.mark.parametrize("query", CROSS_CHECKS)
def test_query_output_matches_sql(spark, sample_dir, tmp_path, query):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    expected = connection.sql(CROSS_CHECKS[query])
    run_query(spark, query.__name__, sample_dir, str(tmp_path / "result"))
    actual = spark.read.parquet(str(tmp_path / "result"))
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
