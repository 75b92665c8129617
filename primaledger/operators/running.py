"""Running totals and maxima over groups that are too large for one task.

A window function sends all rows of a group to a single task. This module splits the ordered rows
into blocks and runs the window within each block. A second window, over one summary row per block,
supplies the aggregate carried over from the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from primaledger.workspace import materialize

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    order: Order,
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<name>` and `overall_<name>` for each of the `measures`, which must be non-null.

    These are the group's cumulative sum, including the current row, and the group total. `order`
    must have no ties within a group.
    """

    def build_aggregates(
        preceding_blocks: WindowSpec, group_window: WindowSpec
    ) -> dict[str, Column]:
        return {
            f"{prefix}_{name}": coalesce(F.sum(F.sum(measure)).over(window), lit(0))
            for name, measure in measures.items()
            for prefix, window in (
                ("running", preceding_blocks),
                ("overall", group_window),
            )
        }

    running_window = _block_window(order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    blocks = _assign_range_blocks(df, [*group_cols, *order])
    return (
        _with_block_aggregates(blocks, group_cols, build_aggregates)
        .withColumns(totals)
        .drop("_block")
    )


def with_preceding_max(
    df: DataFrame,
    column: str,
    order_col: str,
    group_cols: Sequence[str] = (),
    block_size: int | None = None,
) -> DataFrame:
    """Add `earlier_maximum`, the maximum of `column` over the preceding rows in the group.

    `order_col` must be unique within a group. If it is a row counter, such as an offset, pass
    `block_size` to split it into fixed-size blocks without sampling the data.
    """

    def build_aggregates(
        preceding_blocks: WindowSpec, _group_window: WindowSpec
    ) -> dict[str, Column]:
        return {"earlier_maximum": F.max(F.max(column)).over(preceding_blocks)}

    preceding_rows = _block_window([order_col]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if block_size:
        blocks = df.withColumn("_block", floor(col(order_col) / block_size))
    else:
        blocks = _assign_range_blocks(df, [*group_cols, order_col])
    return (
        _with_block_aggregates(blocks, group_cols, build_aggregates)
        .withColumn(
            "earlier_maximum",
            greatest("earlier_maximum", F.max(column).over(preceding_rows)),
        )
        .drop("_block")
    )


def _assign_range_blocks(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition into similar-sized blocks, materialized as resampling would shift bounds."""
    return materialize(
        df.repartitionByRange(*order).withColumn("_block", spark_partition_id())
    )


def _block_window(order: Order) -> WindowSpec:
    return Window.partitionBy("_block").orderBy(*order)


def _with_block_aggregates(
    blocks: DataFrame,
    group_cols: Sequence[str],
    build_aggregates: Callable[[WindowSpec, WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add aggregates over each row's preceding blocks and over all blocks in its group.

    `_block` becomes a struct that includes the group columns, which makes the join null-safe.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_exprs = [
        expr.alias(name)
        for name, expr in build_aggregates(preceding_blocks, group_window).items()
    ]
    join_key = struct(*group_cols, "_block")
    summaries = blocks.groupBy(*group_cols, "_block").agg(*agg_exprs)
    return blocks.withColumn("_block", join_key).join(
        summaries.withColumn("_block", join_key).drop(*group_cols), "_block"
    )
