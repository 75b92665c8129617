"""Income reports by period. All window functions run on aggregates, never on individual records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, grouping_id, isnotnull

from primaledger.functions.dates import calendar_parts, month_index
from primaledger.functions.money import money_ratio, money_sum
from primaledger.operators.cleaning import clean_basic, clean_enriched
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.summaries import (
    PARTIAL_AGG_COLUMNS,
    merge_amount_aggs,
    amounts_by,
    row_count,
    total_by,
)
from primaledger.sources.tables import read_ledger

MONTH_KEYS = ("year", "month")


def summarise_months(records: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by registration year and month; null dates form one group."""
    return amounts_by(records, calendar_parts("registered_on", *MONTH_KEYS))


def roll_up_periods(records: DataFrame) -> DataFrame:
    """Roll up record counts and amounts by insurer, year, quarter and month.

    `depth` is the number of grouping keys for a row. Subtotals are computed from the monthly
    aggregates, so the records are aggregated once rather than once per level.
    """
    periods = ["year", "quarter", "month"]
    keys = ["insurer", *periods]
    monthly_totals = amounts_by(
        records, ["insurer", *calendar_parts("registered_on", *periods)]
    )
    depth = (len(keys) - bit_count(grouping_id())).alias("depth")
    rolled_up = monthly_totals.rollup(*keys).agg(depth, *merge_amount_aggs())
    return rolled_up.select("depth", *keys, "n", "total", "mean")


def compute_monthly_growth(records: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios and year-to-date totals per insurer."""
    dated = filter_without_pushdown(records, isnotnull("registered_on"))
    monthly_totals = total_by(
        dated, ["insurer", *calendar_parts("registered_on", *MONTH_KEYS)]
    )
    insurer_window = Window.partitionBy("insurer").orderBy(
        month_index(col("year"), col("month"))
    )

    def growth_ratio(lag_months: int) -> Column:
        prior_total = F.max("total").over(
            insurer_window.rangeBetween(-lag_months, -lag_months)
        )
        return money_ratio(col("total"), prior_total)

    ytd_window = Window.partitionBy("insurer", "year").orderBy("month")
    return monthly_totals.withColumns(
        {
            "month_ratio": growth_ratio(1),
            "year_ratio": growth_ratio(12),
            "year_to_date": money_sum("total", over=ytd_window),
        }
    )


def compute_payment_mix(records: DataFrame) -> DataFrame:
    """Compute each payment method's share of the record count and total amount per quarter."""
    keys = [*calendar_parts("registered_on", "year", "quarter"), "payment_method"]
    quarter_window = Window.partitionBy("year", "quarter")
    return (
        amounts_by(records, keys)
        .drop("mean", *PARTIAL_AGG_COLUMNS)
        .withColumns(
            {
                "row_share": col("n") / F.sum("n").over(quarter_window),
                "amount_share": money_ratio(
                    col("total"), money_sum("total", over=quarter_window)
                ),
            }
        )
    )


def build_monthly_statement(records: DataFrame) -> DataFrame:
    """Sum the premium, expenses and gross amount of basic-cleaned records per insurer and month."""
    return (
        records.groupBy("insurer", "year_month")
        .agg(
            row_count(),
            count_if(col("amount").isNull()).alias("n_without_amount"),
            money_sum("net_premium").alias("premium_total"),
            money_sum("expenses").alias("expenses_total"),
            money_sum("amount").alias("amount_total"),
        )
        .withColumn(
            "expense_ratio", money_ratio(col("expenses_total"), col("premium_total"))
        )
    )


def insurer_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the ledger by insurer, year, quarter and month, with subtotals at every level."""
    return roll_up_periods(clean_enriched(read_ledger(spark, data_dir)))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year growth for each insurer in the ledger."""
    return compute_monthly_growth(clean_enriched(read_ledger(spark, data_dir)))


def payment_mix_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's payment method mix by quarter."""
    return compute_payment_mix(clean_enriched(read_ledger(spark, data_dir)))


def premium_expense_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly statement and expense ratio for each insurer in the ledger."""
    return build_monthly_statement(clean_basic(read_ledger(spark, data_dir)))
