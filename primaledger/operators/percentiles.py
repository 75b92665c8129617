"""Exact percentiles for groups of any size.

Spark's built-in `percentile` holds all distinct values of a group in one task's memory. This module
counts the values, ranks them across many tasks, and selects percentiles with a regular aggregation.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    log1p,
    rint,
    signum,
    when,
)

from primaledger.operators.joins import lookup
from primaledger.operators.running import with_running_totals
from primaledger.workspace import materialize

# Each bin is about 0.8% wide, so fewer than 200,000 bins cover the full range of doubles.
_BINS_PER_LOG_UNIT = 128


def distribution(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and `value`, including null, with its `frequency` and rank.

    `running_values` is the group's cumulative non-null count and `overall_values` its total. This
    shuffles every distinct value, so it suits low-cardinality columns such as day counts.
    """
    return _with_cumulative_counts(_frequencies(df, column, group_cols), group_cols)


def percentile(fraction: float) -> Column:
    """Aggregate a `distribution` into the group's linearly interpolated percentile."""

    def value_at(rank: Column) -> Column:
        return F.min(when(col("running_values") > rank, col("value")))

    lower, upper = map(value_at, _interpolation_ranks(fraction))
    return lower + (upper - lower) * ((F.max("overall_values") - 1) * fraction % 1)


def exact_percentiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a column per named fraction, null if the group has no values.

    The first pass builds a histogram with narrow bins. The second ranks individual values only in
    bins that contain a percentile, so the other values, usually nearly all, are never shuffled.
    """
    value = col("value")
    join_keys = [*group_cols, "_band"]
    bin_id = signum(value) * rint(log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned_df = df.select(*group_cols, col(column).alias("value")).withColumn(
        "_band", bin_id
    )
    histogram = _count_bins(binned_df, fractions.values(), group_cols)

    target_bins = histogram.filter("_needed").select(*join_keys, "_needed")
    value_counts = _frequencies(
        lookup(binned_df, target_bins, join_keys).filter("_needed"), "value", group_cols
    )
    # Other bins only contribute to the cumulative counts, so each is represented by its minimum.
    other_bins = histogram.filter(~col("_needed")).select(value_counts.columns)
    agg_exprs = [
        percentile(fraction).alias(name) for name, fraction in fractions.items()
    ]
    return (
        _with_cumulative_counts(value_counts.union(other_bins), group_cols)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def _frequencies(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols, col(column).alias("value")).agg(
        count("*").alias("frequency")
    )


def _non_null_frequency() -> Column:
    return when(col("value").isNotNull(), col("frequency")).otherwise(0)


def _with_cumulative_counts(
    frequencies: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return with_running_totals(
        frequencies, ["value"], {"values": _non_null_frequency()}, group_cols
    )


def _interpolation_ranks(fraction: float) -> tuple[Column, Column]:
    """Return the zero-based ranks of the two values that a percentile is interpolated between."""
    position = (col("overall_values") - 1) * fraction
    return floor(position), ceil(position)


def _count_bins(
    binned_df: DataFrame, fractions: Collection[float], group_cols: Sequence[str]
) -> DataFrame:
    """Return each bin's `frequency` and minimum `value`, flagging percentile bins as `_needed`."""
    group_window = Window.partitionBy(*group_cols)
    bin_count = _non_null_frequency()
    running_count = F.sum(bin_count).over(group_window.orderBy("_band"))
    ranks = array(
        [rank for fraction in fractions for rank in _interpolation_ranks(fraction)]
    )
    end_rank = col("running_values")
    return materialize(
        binned_df.groupBy(*group_cols, "_band")
        .agg(count("*").alias("frequency"), F.min("value").alias("value"))
        .withColumns(
            {
                "running_values": running_count,
                "overall_values": F.sum(bin_count).over(group_window),
            }
        )
        .withColumn(
            "_needed",
            exists(
                ranks, lambda rank: rank.between(end_rank - bin_count, end_rank - 1)
            ),
        )
    )
