"""The basic job: clean the CSV exports leniently, profile the data and save the records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from primaledger.concurrency import run_concurrently
from primaledger.operators.cleaning import clean_basic
from primaledger.operators.naming import (
    DEFAULT_COLUMN_MAPPING,
    ColumnMapping,
    to_external_names,
    to_internal_names,
)
from primaledger.operators.ranking import order_by_measure_desc
from primaledger.operators.summaries import count_by, describe, total_by
from primaledger.plans.jobs.result import JobResult
from primaledger.plans.reports.overview import count_records_by_month
from primaledger.session import SMALL_FILES_CONFIG, defaults
from primaledger.sources.csv import read_by_position, write_report, write_single_file
from primaledger.sources.parquet import replace_table
from primaledger.sources.tables import restore_export_archive
from primaledger.sources.views import Preview, preview_all
from primaledger.workspace import new_working_folder


def run_basic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    single_csv: bool = True,
    names: ColumnMapping = DEFAULT_COLUMN_MAPPING,
) -> JobResult:
    """Overwrite `<output_dir>/records` (Parquet) and `records.csv`, and show four reports.

    The exports are parsed once; the reports and the CSV are built from the Parquet table. If
    `single_csv` is False, the CSV is written as part files under `records_csv`, which suits tables
    too large to open as one file. The `names` column mapping is applied to both outputs.
    """
    cleaned = clean_basic(read_by_position(spark, input_dir, doubled_quotes=False))
    with defaults(spark, SMALL_FILES_CONFIG):
        output_table = replace_table(
            to_external_names(cleaned, names), f"{output_dir}/records"
        )
    records = to_internal_names(output_table, names)
    reports = {
        "columns": describe(records),
        "insurers": count_by(records, ["insurer"]).orderBy(
            *order_by_measure_desc("n", "insurer")
        ),
        "payment_methods": total_by(records, ["payment_method"]),
        "months": count_records_by_month(records),
    }
    previews = [
        Preview("Column statistics", reports["columns"], truncate=True),
        Preview("Insurers with most records", reports["insurers"], 10),
        Preview("Total amount per payment method", reports["payment_methods"]),
        Preview("Records in the first months", reports["months"], 10),
    ]
    if single_csv:
        export_csv = partial(
            write_single_file, output_table, f"{output_dir}/records.csv"
        )
    else:
        export_csv = partial(write_report, output_table, f"{output_dir}/records_csv")
    run_concurrently(spark, [export_csv, partial(preview_all, spark, previews)])
    return JobResult(records, reports)


def basic_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basic job on the archived exports and return its output table."""
    return run_basic(
        spark,
        restore_export_archive(spark, data_dir),
        new_working_folder(spark, "basic"),
    ).records
