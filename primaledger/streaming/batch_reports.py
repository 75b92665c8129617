"""Streaming job that previews and saves reports for every micro-batch of a topic."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import partial, reduce
from threading import Event
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from primaledger.concurrency import run_concurrently
from primaledger.functions.money import money_sum
from primaledger.operators.naming import (
    DEFAULT_HEADER_MAPPINGS,
    DEFAULT_COLUMN_MAPPING,
    HeaderMappings,
    to_external_names,
)
from primaledger.schema import DECODED_SCHEMA
from primaledger.sources.csv import read_report, write_report
from primaledger.sources.messages import decode
from primaledger.sources.parquet import create_empty_df
from primaledger.sources.tables import archived_topic
from primaledger.sources.topics import Topic
from primaledger.sources.views import PREVIEW_ROWS, Preview, preview_all
from primaledger.streaming import batch_log, figures
from primaledger.streaming.reports import LIVE_REPORTS, BatchReport, Report, SqlReport
from primaledger.streaming.runner import is_shutdown, run_batches, new_stream_folders
from primaledger.workspace import persisted

logger = logging.getLogger(__name__)

INSURER_METHODS = SqlReport(
    name="insurer_methods",
    view="batch_messages",
    statement="""
        SELECT insurer, payment_method, count(*) AS n, sum(amount) AS total
        FROM batch_messages
        GROUP BY insurer, payment_method
    """,
    fields=("insurer", "payment_method", "amount"),
)


def report_batches(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
    *,
    reports: Sequence[BatchReport] = LIVE_REPORTS,
    on_error: Literal["stop", "skip"] = "stop",
    show_rows: int = PREVIEW_ROWS,
    headings: HeaderMappings = DEFAULT_HEADER_MAPPINGS,
    after_batch: Callable[[batch_log.BatchLogEntry], None] | None = None,
) -> None:
    """Run `reports` on each non-empty micro-batch, over that batch's decoded messages only.

    Each report is saved as CSV in `<output_dir>/<name>/batch_id=<n>`, and every batch is recorded
    in the batch log. If a report fails, "stop" raises the error and the batch is retried on restart;
    "skip" logs the batch as failed and continues. `after_batch` is a monitoring callback that
    receives each log entry. `headings` maps report names to column renames, which apply to both
    previews and saved output.
    """
    if on_error not in ("stop", "skip"):
        raise ValueError(f'on_error must be "stop" or "skip", not {on_error!r}')

    group_keys = [
        key for report in reports if isinstance(report, Report) for key in report.keys
    ]
    maybe_persist = (
        persisted
        if any(isinstance(report, SqlReport) for report in reports)
        else nullcontext
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with maybe_persist(batch_df):
            metrics_df = figures.write_batch_metrics(
                batch_df, group_keys, output_dir, batch_id
            )
            entry = batch_log.build_entry(
                figures.get_field_metrics(metrics_df), batch_id
            )
            logger.info("Batch %d has %d messages", batch_id, entry.n)
            try:
                if entry.n:
                    results = {
                        r.name: _build_report(r, batch_df, metrics_df, headings)
                        for r in reports
                    }
                    _save_and_preview(spark, results, output_dir, batch_id, show_rows)
                    entry.status = batch_log.REPORTED
            except Exception as error:
                # A batch interrupted by a shutdown must be retried, not marked as failed.
                if on_error == "stop" or is_shutdown(error, stop):
                    raise
                entry.status, entry.error = (
                    batch_log.FAILED,
                    f"{type(error).__name__}: {error}",
                )
                logger.error("Skipping batch %d: %s", batch_id, entry.error)
        batch_log.write(spark, output_dir, entry)
        if after_batch:
            after_batch(entry)

    fields = {"amount"} | {field for report in reports for field in report.fields}
    messages_df = decode(topic.stream(spark), fields).drop("payload")
    run_batches(messages_df, process_batch, output_dir, progress_dir, stop)


def _build_report(
    report: BatchReport,
    messages_df: DataFrame,
    metrics_df: DataFrame,
    headings: HeaderMappings,
) -> DataFrame:
    is_sql = isinstance(report, SqlReport)
    report_df = (
        report(messages_df)
        if is_sql
        else report.shown(figures.get_field_metrics(metrics_df, *report.keys))
    )
    return to_external_names(
        report_df, headings.get(report.name, DEFAULT_COLUMN_MAPPING)
    )


def _save_and_preview(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    output_dir: str,
    batch_id: int,
    show_rows: int,
) -> None:
    write_tasks = [
        partial(write_report, report_df, f"{output_dir}/{name}/batch_id={batch_id}")
        for name, report_df in results.items()
    ]
    previews = [
        Preview(f"Batch {batch_id}: {name}", report_df, show_rows)
        for name, report_df in results.items()
        if show_rows
    ]
    run_concurrently(spark, [*write_tasks, partial(preview_all, spark, previews)])


def read_saved_reports(
    spark: SparkSession, output_dir: str, report: BatchReport
) -> DataFrame:
    """Read a report's saved rows, with their `batch_id`, for all batches logged as reported."""
    empty_df = create_empty_df(spark, DECODED_SCHEMA).drop("payload")
    report_schema = _build_report(
        report, empty_df, figures.read(spark, output_dir), {}
    ).schema
    schema = StructType([*report_schema, StructField("batch_id", LongType())])
    saved_df = read_report(spark, f"{output_dir}/{report.name}", schema)
    return _filter_reported_batches(saved_df, output_dir)


def read_combined_report(
    spark: SparkSession, output_dir: str, report: Report
) -> DataFrame:
    """Aggregate one report across all batches logged as reported."""
    metrics_df = _filter_reported_batches(figures.read(spark, output_dir), output_dir)
    return report.shown(figures.get_field_metrics(metrics_df, *report.keys))


def _filter_reported_batches(df: DataFrame, output_dir: str) -> DataFrame:
    log_df = batch_log.read(df.sparkSession, output_dir)
    return df.join(
        log_df.filter(col("status") == batch_log.REPORTED), "batch_id", "semi"
    )


def combined_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Aggregate the four live reports across batches, with one row per report and group."""
    report_dfs = [
        read_combined_report(spark, output_dir, report)
        .withColumnsRenamed(dict.fromkeys(report.keys, "group_key"))
        .withColumn("report", lit(report.name))
        for report in LIVE_REPORTS
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined_df.select(
        "report", "group_key", "n", "total", "mean", "minimum", "maximum"
    )


def stream_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job on the archived topic and aggregate its reports across batches."""
    output_dir, progress_dir = new_stream_folders(spark, "batch-reports")
    report_batches(spark, archived_topic(data_dir), output_dir, progress_dir)
    return combined_reports(spark, output_dir)


def stream_batch_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and sum amounts by insurer and payment method, using SQL per micro-batch."""
    output_dir, progress_dir = new_stream_folders(spark, "batch-sql")
    topic = archived_topic(data_dir)
    report_batches(
        spark, topic, output_dir, progress_dir, reports=[INSURER_METHODS], show_rows=0
    )
    return (
        read_saved_reports(spark, output_dir, INSURER_METHODS)
        .groupBy("insurer", "payment_method")
        .agg(F.sum("n").alias("n"), money_sum("total").alias("total"))
    )
