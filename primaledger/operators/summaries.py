"""Grouped counts and monetary aggregates.

Each is a single aggregation with map-side partial aggregation, so a skewed key costs no more than
any other. Summaries of separate batches can be merged with the corresponding `add_` function.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    stddev_samp,
    struct,
)
from pyspark.sql.types import NumericType, StringType

from primaledger.functions.money import (
    money_mean,
    money_subtotals,
    money_sum,
    money_total,
)
from primaledger.functions.numbers import parse_number

Keys = Sequence[Column | str]

# Intermediate aggregation state needed to merge summaries exactly. Not intended for display.
PARTIAL_AGG_COLUMNS = ("n_amounts", "exact_total", "inexact_total")
AMOUNT_COLUMNS_DDL = """
    n bigint, total double, mean double,
    n_amounts bigint, exact_total decimal(38,4), inexact_total double
"""


def row_count() -> Column:
    return F.count("*").alias("n")


def total_amount() -> Column:
    return money_sum("amount").alias("total")


def mean_amount() -> Column:
    return money_mean(money_sum("amount"), F.count("amount")).alias("mean")


def _sum_counts(col_name: str) -> Column:
    return coalesce(F.sum(col_name), lit(0)).alias(col_name)


def count_by(records: DataFrame, keys: Keys) -> DataFrame:
    """Return the row count `n` per group, or for the whole table if `keys` is empty."""
    return records.groupBy(*keys).agg(row_count())


def add_counts(parts: DataFrame, keys: Keys) -> DataFrame:
    return parts.groupBy(*keys).agg(_sum_counts("n"))


def total_by(records: DataFrame, keys: Keys) -> DataFrame:
    """Return the `total` amount per group, or null if all of the group's amounts are null."""
    return records.groupBy(*keys).agg(total_amount())


def partial_amount_aggs() -> list[Column]:
    """Return the aggregate expressions that compute `PARTIAL_AGG_COLUMNS` from records."""
    exact, inexact = money_subtotals("amount")
    return [
        agg.alias(name)
        for agg, name in zip((F.count("amount"), exact, inexact), PARTIAL_AGG_COLUMNS)
    ]


def _merge_partial_aggs() -> list[Column]:
    return [
        _sum_counts("n_amounts"),
        *(F.sum(name).alias(name) for name in PARTIAL_AGG_COLUMNS[1:]),
    ]


def _with_total_and_mean(partial_aggs: Sequence[Column]) -> list[Column]:
    count, exact, inexact = partial_aggs
    total = money_total(exact, inexact)
    return [total.alias("total"), money_mean(total, count).alias("mean"), *partial_aggs]


def amounts_by(records: DataFrame, keys: Keys) -> DataFrame:
    """Return the row count `n`, `total`, `mean` and `PARTIAL_AGG_COLUMNS` per group.

    The total and mean ignore null amounts.
    """
    return records.groupBy(*keys).agg(
        row_count(), *_with_total_and_mean(partial_amount_aggs())
    )


def merge_amount_aggs() -> list[Column]:
    """Return the aggregate expressions that merge rows produced by `amounts_by`."""
    return [_sum_counts("n"), *_with_total_and_mean(_merge_partial_aggs())]


def add_amounts(parts: DataFrame, keys: Keys) -> DataFrame:
    return parts.groupBy(*keys).agg(*merge_amount_aggs())


def amount_stats_by(records: DataFrame, keys: Keys) -> DataFrame:
    """Aggregate like `amounts_by`, adding `minimum` and `maximum`; `n` counts non-null amounts."""
    return records.groupBy(*keys).agg(
        F.count("amount").alias("n"),
        *_with_total_and_mean(partial_amount_aggs()),
        F.min("amount").alias("minimum"),
        F.max("amount").alias("maximum"),
    )


def add_amount_stats(parts: DataFrame, keys: Keys) -> DataFrame:
    return parts.groupBy(*keys).agg(
        _sum_counts("n_amounts").alias("n"),
        *_with_total_and_mean(_merge_partial_aggs()),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    )


def share_by(records: DataFrame, keys: Keys) -> DataFrame:
    """Return each group's row count `n`, `total` amount and percentage of all rows `pct`."""
    total_rows = count_by(records, []).scalar()
    return (
        records.groupBy(*keys)
        .agg(row_count(), total_amount())
        .withColumn("pct", F.round(col("n") * 100 / total_rows, 2))
    )


def describe(records: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min and max of numeric and string columns in one pass.

    For string columns, the mean and stddev cover only the values that parse as numbers.
    """
    fields = [
        f for f in records.schema if isinstance(f.dataType, NumericType | StringType)
    ]
    is_string = {field.name: isinstance(field.dataType, StringType) for field in fields}
    numeric_cols = {
        f"_{name}_number": (
            parse_number(col(name)) if needs_parsing else col(name).cast("double")
        )
        for name, needs_parsing in is_string.items()
    }

    def build_column_stats(name: str) -> Column:
        numeric_col = f"_{name}_number"
        min_max = (F.min(name), F.max(name))
        nulls = (lit(None), lit(None))
        min_number, max_number = nulls if is_string[name] else min_max
        min_text, max_text = min_max if is_string[name] else nulls
        return struct(
            lit(name).alias("column_name"),
            F.count(name).alias("n"),
            avg(numeric_col).alias("mean"),
            stddev_samp(numeric_col).alias("stddev"),
            min_number.cast("double").alias("min_number"),
            max_number.cast("double").alias("max_number"),
            min_text.cast("string").alias("min_text"),
            max_text.cast("string").alias("max_text"),
        )

    column_stats = array([build_column_stats(name) for name in is_string]).alias(
        "columns"
    )
    return records.withColumns(numeric_cols).agg(column_stats).select(inline("columns"))
