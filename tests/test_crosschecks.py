"""Compare each query's output with its reference SQL statement run in DuckDB."""

import pytest

from primaledger import catalog
from primaledger.crosscheck import get_sql_statement
from tests.comparison import assert_same_rows, run_sql

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_sql_statement(query)]
QUERIES_WITH_LARGE_INPUT_PATH = [
    "advisor_monthly_ranking",
    "amount_outliers",
    "client_concentration",
    "count_by_insurer",
    "duplicate_income_ids",
    "linked_client_groups",
    "merge_messages_into_ledger",
    "message_delay_report",
    "refund_audit",
    "stream_advisor_activity",
    "stream_insurer_amounts",
]
EMPTY_INPUT_ROW_COUNTS = {
    "column_quality_profile": 11,
    "compare_cleaning_profiles": 3,
    "describe_columns": 10,
    "export_reports_external_names": 5,
    "publish_and_stream_reports": 1,
    "stream_batch_reports": 1,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    columns, expected = run_sql(get_sql_statement(QUERIES[name]), data_dir)
    result_df = QUERIES[name](spark, str(data_dir))
    assert result_df.columns == columns
    assert expected
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_INPUT_PATH)
def test_large_input_path_matches_reference_sql(
    spark, awkward_dir, nothing_is_small, name
):
    _, expected = run_sql(get_sql_statement(QUERIES[name]), awkward_dir)
    assert_same_rows(QUERIES[name](spark, str(awkward_dir)), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, str(empty_dir)).count() == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
