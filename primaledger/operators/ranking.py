"""Sort and rank report rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_last, lit

from primaledger.functions.money import round_money
from primaledger.operators.running import Order, with_running_totals

ROWS_PER_TASK = 1_000_000


def order_by_measure_desc(measure: Column | str, *tiebreakers: str) -> Order:
    """Order by `measure` descending, nulls last; break ties in code point order, nulls first."""
    return [desc_nulls_last(measure), *(asc_nulls_first(name) for name in tiebreakers)]


def order_by_total_desc(*tiebreakers: str) -> Order:
    """Order by `total` descending, rounded to cents."""
    return order_by_measure_desc(round_money(col("total")), *tiebreakers)


def with_place(
    rows: DataFrame,
    order: Order,
    within: Sequence[str] = (),
    made_from: DataFrame | None = None,
    *,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, for groups of any size.

    First counts `rows`, or their pre-aggregation source `made_from` if given, which should be cheap
    to count. If the count exceeds `rows_per_task`, rows are numbered in blocks across many tasks.
    """
    if (rows if made_from is None else made_from).count() <= rows_per_task:
        return with_group_row_number(rows, order, within)
    ranked_df = with_running_totals(rows, order, {"rows": lit(1)}, within)
    return ranked_df.select(*rows.columns, col("running_rows").alias("place"))


def with_group_row_number(
    rows: DataFrame, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add `place`, the 1-based row number per group. Use only for small groups, such as months."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("place", row_number.cast("bigint"))


def top_k(
    rows: DataFrame, order: Order, k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or per group, with their rank in `place`.

    In both cases, each task keeps only its local top `k` per group before the shuffle.
    """
    if not within:
        return with_group_row_number(rows.orderBy(*order).limit(k), order)
    return with_group_row_number(rows, order, within).filter(col("place") <= k)
