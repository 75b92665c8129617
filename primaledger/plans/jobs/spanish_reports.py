"""CSV exports of the payment shares and the four live reports, with Spanish column headers."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from primaledger.concurrency import run_concurrently
from primaledger.operators.cleaning import clean_enriched
from primaledger.operators.naming import to_external_names
from primaledger.operators.summaries import share_by
from primaledger.schema import SPANISH_HEADINGS
from primaledger.sources.csv import read_report, write_report
from primaledger.sources.tables import archived_topic, read_ledger
from primaledger.streaming.batch_reports import read_combined_report, report_batches
from primaledger.streaming.reports import LIVE_REPORTS
from primaledger.streaming.runner import new_stream_folders
from primaledger.workspace import new_working_folder


def export_in_spanish(
    records: DataFrame, stream_dir: str, output_dir: str
) -> Mapping[str, DataFrame]:
    """Overwrite five CSV reports in `output_dir`, read them back and return them keyed by name.

    The reports are the payment shares of the enriched `records` and the live reports, merged
    across all batches that the streaming job has saved in `stream_dir`.
    """
    spark = records.sparkSession
    reports = {"payment_share": share_by(records, ["payment_method"])}
    reports |= {
        report.name: read_combined_report(spark, stream_dir, report)
        for report in LIVE_REPORTS
    }

    def export_report(name: str) -> DataFrame:
        renamed = to_external_names(reports[name], SPANISH_HEADINGS[name])
        write_report(renamed, f"{output_dir}/{name}")
        return read_report(spark, f"{output_dir}/{name}", renamed.schema)

    return dict(
        zip(
            reports,
            run_concurrently(spark, [partial(export_report, name) for name in reports]),
        )
    )


def _unpivot_metrics(name: str, export: DataFrame) -> DataFrame:
    group_cols = [col_name for col_name, dtype in export.dtypes if dtype == "string"]
    metrics = [
        struct(
            lit(col_name).alias("heading"),
            lit(position).alias("position"),
            col(col_name).cast("double").alias("value"),
        )
        for position, col_name in enumerate(export.columns, start=1)
        if col_name not in group_cols
    ]
    group_key = coalesce(*group_cols, lit(None).cast("string")).alias("group_key")
    return export.select(lit(name).alias("report"), group_key, inline(array(*metrics)))


def export_reports_external_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payment shares and live reports in Spanish; return all metrics in long format."""
    stream_dir, progress_dir = new_stream_folders(spark, "spanish-reports")
    topic = archived_topic(data_dir)
    report_batches(spark, topic, stream_dir, progress_dir, headings=SPANISH_HEADINGS)
    records = clean_enriched(read_ledger(spark, data_dir))
    exports = export_in_spanish(
        records, stream_dir, new_working_folder(spark, "spanish-exports")
    )
    return reduce(
        lambda a, b: a.union(b), map(_unpivot_metrics, exports, exports.values())
    )
