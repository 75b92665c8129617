"""Monthly income forecasts per insurer, using a linear trend with monthly seasonality.

Over whole years the least-squares fit has a closed form. Each calendar month's line passes through
its mean total at the mean year, and the shared slope is the regression of the totals on the
centred year. Fitting therefore takes two aggregations, regardless of the number of insurers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    lit,
    sequence,
    when,
)

from primaledger.functions.dates import calendar_parts
from primaledger.functions.numbers import is_finite
from primaledger.operators.cleaning import clean_enriched
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.summaries import total_by
from primaledger.sources.tables import read_ledger

HISTORY_YEARS = range(2019, 2025)
MIN_ACTIVE_MONTHS = 12


def forecast_next_year(records: DataFrame, history: range = HISTORY_YEARS) -> DataFrame:
    """Forecast each insurer's monthly income for the year after `history`, with a monthly `slope`.

    Months without an amount count as 0. Insurers with fewer than twelve active months are excluded.
    """
    if len(history) < 2 or history.step != 1:
        raise ValueError("The history must be two or more consecutive years")
    mean_year = (history[0] + history[-1]) / 2
    sum_of_squares = 12 * sum((year - mean_year) ** 2 for year in history)

    in_history = F.year("registered_on").between(history[0], history[-1])
    monthly_totals = total_by(
        filter_without_pushdown(records, in_history & is_finite(col("amount"))),
        ["insurer", *calendar_parts("registered_on", "year", "month")],
    )
    mean_totals = [
        F.sum(when(col("month") == month, col("total")).otherwise(0)) / len(history)
        for month in range(1, 13)
    ]
    coefficients = monthly_totals.groupBy("insurer").agg(
        count("*").alias("active_months"),
        (F.sum((col("year") - mean_year) * col("total")) / sum_of_squares).alias(
            "yearly_change"
        ),
        array(mean_totals).alias("mean_totals"),
    )

    trend = col("yearly_change") * (history.stop - mean_year)
    return (
        coefficients.filter(col("active_months") >= MIN_ACTIVE_MONTHS)
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .select(
            "insurer",
            lit(history.stop).alias("year"),
            "month",
            (element_at("mean_totals", col("month")) + trend).alias("forecast"),
            (col("yearly_change") / 12).alias("slope"),
        )
    )


def forecast_monthly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each insurer's monthly income for 2025 from the ledger's previous six years."""
    return forecast_next_year(clean_enriched(read_ledger(spark, data_dir)))
