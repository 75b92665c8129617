"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from primaledger import catalog
from primaledger.plans.jobs.scans import scan_csv_by_header
from primaledger.sources.messages import decode
from primaledger.sources.tables import archived_topic
from tests.comparison import get_query_plan

QUERIES = catalog.queries()
# The JVM does not JIT-compile methods above this size, so they run many times slower.
JIT_LIMIT_BYTES = 8000


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, columns, shuffles",
    [
        ("amount_by_payment", {"amount", "payment_method"}, 1),
        ("amount_by_client", {"amount", "client"}, 1),
        ("top_clients", {"amount", "client"}, 1),
        ("clean_client_names", {"client"}, 1),
        ("approx_amount_quantiles", {"amount", "insurer"}, 1),
        ("insurer_period_rollup", {"amount", "insurer", "registered_on"}, 2),
        ("monthly_growth", {"amount", "insurer", "registered_on"}, 2),
        ("policy_renewal_rates", {"insurer", "policy_no", "issued_on"}, 2),
    ],
)
def test_reports_prune_columns_and_aggregate_before_shuffle(
    spark, sample_dir, name, columns, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, str(sample_dir)))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    operators = extract_operators(plan)
    assert operators.count("Exchange") == shuffles
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_premiums_are_aggregated_by_day_before_exploding_into_months(spark, sample_dir):
    operators = extract_operators(
        get_query_plan(QUERIES["earned_premium_by_month"](spark, str(sample_dir)))
    )
    shuffle_indices = [
        i for i, operator in enumerate(operators) if operator == "Exchange"
    ]
    assert [operators[i - 1] for i in shuffle_indices] == ["HashAggregate"] * 3
    assert "Generate" in operators[shuffle_indices[1] : shuffle_indices[2]]


def test_top_k_queries_limit_rows_before_merging_partitions(spark, sample_dir):
    global_operators, per_group_operators = (
        extract_operators(get_query_plan(QUERIES[name](spark, str(sample_dir))))
        for name in ("top_clients", "top_clients_per_insurer")
    )
    assert "TakeOrderedAndProject" in global_operators
    assert (
        per_group_operators[per_group_operators.index("WindowGroupLimit") + 1]
        == "Exchange"
    )


def test_filters_on_messages_do_not_repeat_json_parsing(spark, sample_dir):
    messages_df = decode(archived_topic(str(sample_dir)).read(spark))
    filtered_df = messages_df.filter((col("amount") > 0) & (col("insurer") != ""))
    assert get_query_plan(filtered_df).count("from_json") == 1


@pytest.mark.parametrize("name", ["top_clients_per_insurer", "approx_distinct_clients"])
def test_filters_on_cleaned_names_do_not_repeat_cleaning(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, str(sample_dir)))
    assert plan.count("regexp_replace(client") == 1


def test_small_exports_are_read_by_header_without_shuffle_or_python(spark, sample_dir):
    plan = get_query_plan(scan_csv_by_header(spark, str(sample_dir)))
    assert set(extract_operators(plan)) <= {"Scan", "Filter", "Project", "Generate"}


@pytest.mark.parametrize(
    "name",
    [
        "scan_csv_by_header",
        "scan_csv_quoted",
        "encode_messages",
        "describe_columns",
        "repairable_cells",
        "refund_audit",
        "policies_due_for_renewal",
        "top_clients_per_insurer",
    ],
)
def test_generated_methods_are_below_jit_size_limit(spark, sample_dir, settings, name):
    # Disable adaptive query execution, which defers code generation until the query runs.
    settings({"spark.sql.adaptive.enabled": "false"})
    generated_code = get_query_plan(QUERIES[name](spark, str(sample_dir)), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT_BYTES
    )
