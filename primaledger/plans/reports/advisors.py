"""Reports on registration volume and lag by advisor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, try_divide, when

from primaledger.functions.dates import calendar_parts, month_index
from primaledger.operators.cleaning import clean_enriched
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.joins import lookup
from primaledger.operators.percentiles import distribution, percentile
from primaledger.operators.summaries import row_count, total_amount
from primaledger.sources.tables import read_ledger
from primaledger.workspace import materialize


def summarise_registration_lags(records: DataFrame) -> DataFrame:
    """Compute the mean, exact median, p90 and max days from issue to registration per advisor."""
    lag = col("value")
    frequency = col("frequency")
    n_measured = F.max("overall_values")
    return (
        distribution(records, "days_to_register", ["advisor"])
        .groupBy("advisor")
        .agg(
            F.sum(frequency).alias("n"),
            n_measured.alias("n_measured"),
            F.sum(when(lag < 0, frequency).otherwise(0)).alias("n_negative"),
            try_divide(F.sum(lag * frequency), n_measured).alias("mean_days"),
            percentile(0.5).alias("median_days"),
            percentile(0.9).alias("p90_days"),
            F.max(lag).alias("max_days"),
        )
    )


def rank_advisors_by_month(records: DataFrame) -> DataFrame:
    """Rank advisors by monthly record count and add the prior month's rank. Ties share a rank."""
    advisor_months = materialize(
        filter_without_pushdown(
            records, isnotnull("registered_on") & isnotnull("advisor")
        )
        .groupBy(*calendar_parts("registered_on", "year", "month"), "advisor")
        .agg(row_count(), total_amount())
    )
    # Rank each month's distinct counts, which fit in one window partition even with many advisors.
    rank_keys = ["year", "month", "n"]
    running_count = F.sum(count("*")).over(
        Window.partitionBy("year", "month").orderBy(desc("n"))
    )
    ranks = advisor_months.groupBy(rank_keys).agg(
        (running_count - count("*") + 1).alias("place")
    )
    previous_month_window = (
        Window.partitionBy("advisor")
        .orderBy(month_index(col("year"), col("month")))
        .rangeBetween(-1, -1)
    )
    return lookup(advisor_months, ranks, rank_keys).withColumn(
        "previous_place", F.max("place").over(previous_month_window)
    )


def registration_lag_by_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each advisor in the ledger takes to register a policy."""
    return summarise_registration_lags(clean_enriched(read_ledger(spark, data_dir)))


def advisor_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly ranking of advisors in the ledger."""
    return rank_advisors_by_month(clean_enriched(read_ledger(spark, data_dir)))
