"""Check queries that have a SQL equivalent against DuckDB."""

import pytest

from primaledger.crosscheck import get_sql_statement
from primaledger.llm import queries
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("query", [queries.exact_neighbours, queries.passage_removals])
def test_query_matches_reference_sql(spark, sample_dir, query):
    columns, expected = run_sql(get_sql_statement(query), sample_dir)
    actual_df = query(spark, str(sample_dir))
    assert actual_df.columns == columns
    assert_same_rows(actual_df, expected)
