"""Test that sketch-based reports match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, make_date

from primaledger.plans.reports import estimates
from tests import plain


@pytest.fixture
def records(data_dir) -> list[dict]:
    return [plain.enriched(row) for row in plain.table(data_dir, "policy_income")]


def test_distinct_clients(spark, data_dir, records):
    def get_insurer_and_period(row: dict) -> tuple:
        registered_on = row["registered_on"]
        return row["insurer"], (
            f"{registered_on.year:04}" if registered_on else "undated"
        )

    rows_with_client = [row for row in records if row["client"]]
    groups = plain.group_by(rows_with_client, get_insurer_and_period)
    groups |= plain.group_by(rows_with_client, lambda row: (row["insurer"], "all"))
    actual = estimates.approx_distinct_clients(spark, str(data_dir)).collect()
    assert len(actual) == len(groups)
    for insurer, period, n, estimate in actual:
        rows = groups[insurer, period]
        assert n == len(rows)
        assert estimate == pytest.approx(
            len({row["client"] for row in rows}), rel=0.05, abs=2
        )


def test_distinct_clients_when_cardinality_exceeds_sketch_size(spark):
    records_df = spark.range(900_000).select(
        lit("ANDINA").alias("insurer"),
        concat(lit("CLIENTE "), col("id") % 400_000).alias("client"),
        make_date(col("id") / 300_000 + 2022, lit(1), lit(1)).alias("registered_on"),
    )
    result_df = estimates.estimate_distinct_clients(records_df).select(
        "period", "clients_estimate"
    )
    expected = {"2022": 300_000, "2023": 300_000, "2024": 300_000, "all": 400_000}
    assert dict(result_df.collect()) == pytest.approx(expected, rel=0.05)
    for variant_df in (
        records_df.union(records_df),
        records_df.repartition(5),
        records_df.coalesce(1),
    ):
        rerun_df = estimates.estimate_distinct_clients(variant_df).select(
            result_df.columns
        )
        assert sorted(rerun_df.collect()) == sorted(result_df.collect())


def test_amount_quantiles(spark, data_dir, records):
    rows_with_amount = [
        row for row in records if row["amount"] and math.isfinite(row["amount"])
    ]
    groups = plain.group_by(rows_with_amount, lambda row: row["insurer"])
    actual = estimates.approx_amount_quantiles(spark, str(data_dir)).collect()
    assert Counter(row.pct for row in actual) == dict.fromkeys(
        (25, 50, 75, 90, 99), len(groups)
    )
    for insurer, pct, n, estimate in actual:
        amounts = sorted(row["amount"] for row in groups[insurer])
        ranks = range(
            bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
        )
        assert n == len(amounts)
        assert min(abs(rank - n * pct / 100) for rank in ranks) <= 0.001 * n + 1


def assert_frequent_clients(result_df: DataFrame, counts: Counter) -> None:
    total_count = counts.total()
    rows_by_client = {row.client: row for row in result_df.collect()}
    assert set(rows_by_client) >= {
        client for client, n in counts.items() if n >= 0.001 * total_count
    }
    for client, row in rows_by_client.items():
        assert counts[client] >= 0.0008 * total_count
        assert abs(row.n_estimate - counts[client]) <= 0.0002 * total_count
        assert row.n_all == total_count


def test_frequent_clients(spark, data_dir, records):
    counts = Counter(row["client"] for row in records if row["client"])
    assert_frequent_clients(
        estimates.approx_frequent_clients(spark, str(data_dir)), counts
    )


@pytest.mark.parametrize("frequent_when", ["id < 100000", "id % 10 = 0"])
def test_frequent_clients_when_cardinality_exceeds_sketch_size(spark, frequent_when):
    # Assign 10% of the rows to clients with counts both above and below the frequency threshold.
    frequent_client_sql = "concat('FLOTA ', int(sqrt(pmod(hash(id), 22500))))"
    client = expr(f"if({frequent_when}, {frequent_client_sql}, concat('CLIENTE ', id))")
    records_df = spark.range(0, 1_000_000, 1, 3).select(client.alias("client"))
    counts = Counter(records_df.toArrow()["client"].to_pylist())
    assert_frequent_clients(estimates.estimate_frequent_clients(records_df), counts)
