"""Helpers for passing input columns through an operator and joining rows to group aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_PASSTHROUGH_PREFIX = "carried:"


def select_with_passthrough(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select `cols` plus all input columns, prefixing the latter to avoid name collisions."""
    passthrough_cols = [
        col(_quote_identifier(name)).alias(_PASSTHROUGH_PREFIX + name)
        for name in df.columns
    ]
    return df.select(*cols, *passthrough_cols)


def restore_with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the passthrough columns and add `results`, replacing columns of the same name."""
    columns = {}
    for name in df.columns:
        if name.startswith(_PASSTHROUGH_PREFIX):
            original_name = name.removeprefix(_PASSTHROUGH_PREFIX)
            columns[original_name.lower()] = col(_quote_identifier(name)).alias(
                original_name
            )
    columns |= {name: result.alias(name) for name, result in results.items()}
    return df.select(*columns.values())


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, join_key: str
) -> DataFrame:
    """Join rows to their group's aggregates on `join_key`, which may be heavily skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    The rebalance hint reshuffles the aggregates so the final aggregation runs before the join stage.
    """
    return df.join(aggregates.hint("rebalance"), join_key)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
