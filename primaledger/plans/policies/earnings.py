"""Premium accounting: premium is written on the issue date and earned daily over the term."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    trunc,
    when,
)

from primaledger.functions.dates import calendar_parts
from primaledger.functions.money import money_sum
from primaledger.operators.filters import filter_without_pushdown
from primaledger.plans.policies.premiums import TERM_MONTHS, get_premium_records
from primaledger.sources.tables import read_ledger


def compute_earned_premiums(premiums: DataFrame) -> DataFrame:
    """Compute `written`, `earned` and month-end `unearned` net premium per insurer and month.

    Every dated premium, including refunds, is earned pro rata over the term starting on its issue
    date. Premiums are pre-aggregated by day so that only daily totals are exploded into months.
    """
    issued_on = col("issued_on")
    premium = col("premium")
    month_offset = col("months_in")
    term_end = add_months(issued_on, TERM_MONTHS)
    month_start = add_months(trunc(issued_on, "month"), month_offset)

    def unearned_on(day: Column) -> Column:
        days_left = greatest(datediff(term_end, greatest(day, issued_on)), lit(0))
        return premium * days_left / datediff(term_end, issued_on)

    opening = unearned_on(month_start)
    closing = unearned_on(add_months(month_start, 1))
    return (
        filter_without_pushdown(premiums, issued_on.isNotNull())
        .groupBy("insurer", "issued_on")
        .agg(money_sum("net_premium").alias("premium"))
        .withColumn("months_in", explode(sequence(lit(0), lit(TERM_MONTHS))))
        .filter(month_start < term_end)
        .groupBy("insurer", *calendar_parts(month_start, "year", "month"))
        .agg(
            F.sum(when(month_offset == 0, premium).otherwise(0)).alias("written"),
            F.sum(opening - closing).alias("earned"),
            F.sum(closing).alias("unearned"),
        )
    )


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each insurer's monthly written premium, earned premium and unearned reserve."""
    return compute_earned_premiums(get_premium_records(read_ledger(spark, data_dir)))
