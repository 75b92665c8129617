"""Live reports aggregated by arrival hour and maintained incrementally in a table.

Each batch's metrics are merged into the stored metrics for the affected days. There is no
watermark, so late messages are never dropped, and the table itself is the only state.
"""

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from primaledger.functions.dates import floor_time
from primaledger.operators.ranking import with_place
from primaledger.operators.summaries import PARTIAL_AGG_COLUMNS
from primaledger.schema import DECODED_SCHEMA
from primaledger.sources.merge_table import MergeTable
from primaledger.sources.messages import decode
from primaledger.sources.parquet import create_empty_df
from primaledger.sources.tables import archived_topic
from primaledger.sources.topics import Topic
from primaledger.streaming.reports import (
    ADVISOR_ACTIVITY,
    AMOUNT_STATS,
    INSURER_AMOUNTS,
    PAYMENT_COUNTS,
    Report,
)
from primaledger.streaming.runner import merge_batch, run_batches, new_stream_folders

_HOUR_KEYS = ["hour_start"]


def report_hourly(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
    *,
    report: Report,
) -> None:
    """Maintain hourly aggregates of `report` at `output_dir`. Read them with `read_hourly`."""
    table = _open_table(spark, output_dir, report)

    def merge_metrics(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        partials_df = existing_df.drop("place").unionByName(changes_df)
        hourly_df = report.add_up(partials_df, _HOUR_KEYS)
        return (
            with_place(hourly_df, report.order(), _HOUR_KEYS, partials_df)
            if report.ranked_by
            else hourly_df
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            table, _aggregate_by_hour(report, batch_df), merge_metrics, batch_id
        )

    messages_df = decode(topic.stream(spark), report.fields)
    run_batches(messages_df, process_batch, output_dir, progress_dir, stop)


def read_hourly(spark: SparkSession, output_dir: str, report: Report) -> DataFrame:
    """Read the report's rows with `hour_start` and, for ranked reports, `place` within the hour."""
    return _open_table(spark, output_dir, report).read().drop(*PARTIAL_AGG_COLUMNS)


def _open_table(spark: SparkSession, output_dir: str, report: Report) -> MergeTable:
    metrics_schema = _aggregate_by_hour(
        report, create_empty_df(spark, DECODED_SCHEMA)
    ).schema
    schema = metrics_schema.add("place", "long") if report.ranked_by else metrics_schema
    return MergeTable(
        spark, output_dir, schema, unix_date(col("hour_start").cast("date"))
    )


def _aggregate_by_hour(report: Report, messages_df: DataFrame) -> DataFrame:
    return report.of(
        messages_df.withColumn("hour_start", floor_time(col("arrived_at"), 60)),
        _HOUR_KEYS,
    )


def _replay(spark: SparkSession, data_dir: str, report: Report) -> DataFrame:
    output_dir, progress_dir = new_stream_folders(spark, f"hourly-{report.name}")
    report_hourly(
        spark, archived_topic(data_dir), output_dir, progress_dir, report=report
    )
    return read_hourly(spark, output_dir, report)


def stream_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of archived messages per payment method, ranked highest first."""
    return _replay(spark, data_dir, PAYMENT_COUNTS)


def stream_insurer_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly message count, total and mean amount per insurer, ranked by highest total."""
    return _replay(spark, data_dir, INSURER_AMOUNTS)


def stream_advisor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of archived messages per advisor, ranked highest first."""
    return _replay(spark, data_dir, ADVISOR_ACTIVITY)


def stream_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly count, total, mean, minimum and maximum of amounts, rounded to the cent."""
    return _replay(spark, data_dir, AMOUNT_STATS)
