"""Register DataFrames as SQL views and preview them on the console."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from primaledger.concurrency import run_concurrently

PREVIEW_ROWS = 20


class Preview(NamedTuple):
    """A report to preview, with its title and display options."""

    title: str
    report: DataFrame
    rows: int = PREVIEW_ROWS
    truncate: bool = False


def register_view(df: DataFrame, name: str, *, cache: bool = False) -> DataFrame:
    """Register `df` as the temp view `name`, replacing any existing view and its cache.

    With `cache`, the view is cached eagerly, so the first query is as fast as later ones. The
    cache spills to disk, and Spark recomputes the blocks of a lost executor from the source.
    """
    spark = df.sparkSession
    spark.catalog.dropTempView(name)
    df.createTempView(name)
    if cache:
        spark.catalog.cacheTable(name)
        spark.table(name).count()
    return spark.table(name)


def show_preview(
    title: str, report: DataFrame, num_rows: int = PREVIEW_ROWS, truncate: bool = False
) -> None:
    """Print the first rows of a report under a title."""
    print(title)
    report.show(num_rows, truncate=truncate)


def preview_all(spark: SparkSession, previews: list[Preview]) -> None:
    """Compute previews concurrently and print them in the order given."""

    def collect_head(preview: Preview) -> DataFrame:
        # Fetch one extra row so that show() can indicate when there are more rows.
        head_df = preview.report.limit(preview.rows + 1)
        return spark.createDataFrame(head_df.toArrow(), head_df.schema)

    head_dfs = run_concurrently(
        spark, [partial(collect_head, preview) for preview in previews]
    )
    for preview, head_df in zip(previews, head_dfs):
        show_preview(preview.title, head_df, preview.rows, preview.truncate)
