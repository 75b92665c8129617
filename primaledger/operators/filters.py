"""Filter on cleaned columns without evaluating the cleaning expressions twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `df.where(condition)`, for conditions on expensive derived columns.

    Spark pushes a plain filter below the cleaning projection, duplicating every expression it
    references, even though the scan cannot use them to skip data. Exploding a one-element or null
    array selects the same rows but is not pushed down. Column pruning still applies.
    """
    singleton_if_true = when(condition, array(lit(0)))
    return df.withColumn("_kept", explode(singleton_if_true)).drop("_kept")
