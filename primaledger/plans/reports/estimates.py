"""Approximate aggregations using mergeable sketches, which shuffle a fixed size per group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    lpad,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from primaledger.functions.dates import calendar_parts
from primaledger.functions.numbers import is_finite
from primaledger.operators.cleaning import clean_enriched, has_client
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.summaries import row_count
from primaledger.sources.tables import read_ledger

# 2**14 hashes give a standard error of 0.8%, so an error of 5% is six standard errors away.
_LOG_SKETCH_SIZE = 14
# Bounds the relative rank error of a quantile at 1/10,000.
_QUANTILE_ACCURACY = 10_000
# Per-task frequency sketches are merged into this many buckets to avoid a single reducer.
_SKETCH_BUCKETS = 64


def estimate_distinct_clients(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct clients per insurer and `period`.

    `period` is a year, "undated" or "all". Theta sketches retain the smallest hashes of the client
    names, so duplicates and row order do not affect the estimate.
    """
    yearly_sketches = (
        filter_without_pushdown(records, has_client())
        .groupBy("insurer", *calendar_parts("registered_on", "year"))
        .agg(row_count(), theta_sketch_agg("client", _LOG_SKETCH_SIZE).alias("clients"))
    )
    year_label = coalesce(lpad(col("year").cast("string"), 4, "0"), lit("undated"))
    merged_sketch = theta_union_agg("clients", _LOG_SKETCH_SIZE)
    return (
        yearly_sketches.withColumn("period", explode(array(year_label, lit("all"))))
        .groupBy("insurer", "period")
        .agg(
            F.sum("n").alias("n"),
            theta_sketch_estimate(merged_sketch).alias("clients_estimate"),
        )
    )


def estimate_amount_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each insurer's `n` finite amounts, one row per insurer and `pct`."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        filter_without_pushdown(records, is_finite(col("amount")))
        .groupBy("insurer")
        .agg(
            row_count(),
            lit(list(percentiles)).alias("pct"),
            percentile_approx("amount", fractions, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select("insurer", "n", inline(arrays_zip("pct", "estimate")))
        .select("insurer", "pct", "n", "estimate")
    )


def estimate_frequent_clients(
    records: DataFrame, min_share: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Find clients that account for at least `min_share` of the `n_all` records with a client.

    There are no false negatives. The count error is at most `tolerance * n_all`, and clients
    whose share is below `min_share - tolerance` are never returned.
    """
    # At this sketch size, any count error or omitted count is under `tolerance / 2` of a bucket's
    # records. Summed across buckets, the error is bounded by `tolerance / 2` of all records.
    max_tracked = math.ceil(16 / tolerance)
    top_k = math.ceil(4 / tolerance)
    bucket_counts = (
        filter_without_pushdown(records, has_client())
        .groupBy((spark_partition_id() % _SKETCH_BUCKETS).alias("lane"))
        .agg(
            row_count(),
            expr(f"approx_top_k(client, {top_k}, {max_tracked})").alias("counts"),
        )
        .withColumn("n_all", F.sum("n").over(Window.partitionBy()))
    )
    return (
        bucket_counts.select("n_all", inline("counts"))
        .groupBy(col("item").alias("client"))
        .agg(F.sum("count").alias("n_estimate"), F.max("n_all").alias("n_all"))
        .filter(col("n_estimate") >= col("n_all") * (min_share - tolerance / 2))
    )


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients for each insurer in the ledger, per year and overall."""
    return estimate_distinct_clients(clean_enriched(read_ledger(spark, data_dir)))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of each insurer's amounts in the ledger."""
    return estimate_amount_quantiles(clean_enriched(read_ledger(spark, data_dir)))


def approx_frequent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which clients account for at least 0.1% of the ledger's records."""
    return estimate_frequent_clients(clean_enriched(read_ledger(spark, data_dir)))
