"""Exports of the cleaned ledger and its monthly summary for downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primaledger.functions.dates import calendar_parts
from primaledger.operators.cleaning import clean_basic, clean_enriched
from primaledger.operators.naming import (
    DEFAULT_COLUMN_MAPPING,
    ColumnMapping,
    to_external_names,
    to_internal_names,
)
from primaledger.operators.summaries import PARTIAL_AGG_COLUMNS, row_count, total_amount
from primaledger.plans.reports.periods import MONTH_KEYS, summarise_months
from primaledger.sources.csv import (
    read_report,
    read_single_file,
    write_report,
    write_single_file,
)
from primaledger.sources.parquet import replace_table
from primaledger.sources.tables import read_ledger
from primaledger.workspace import new_working_folder


def write_by_quarter(
    records: DataFrame, path: str, names: ColumnMapping = DEFAULT_COLUMN_MAPPING
) -> DataFrame:
    """Overwrite a table of enriched records, partitioned by quarter (null for undated rows)."""
    return replace_table(
        to_external_names(records, names), path, [names.get("quarter", "quarter")]
    )


def export_monthly_summary(
    records: DataFrame, path: str, names: ColumnMapping = DEFAULT_COLUMN_MAPPING
) -> DataFrame:
    """Overwrite the monthly summary CSV in chronological order and return the saved rows."""
    # There is only one row per calendar month, so the summary always fits in one sorted file.
    months = (
        summarise_months(records)
        .drop(*PARTIAL_AGG_COLUMNS)
        .coalesce(1)
        .sortWithinPartitions(*MONTH_KEYS)
    )
    summary = to_external_names(months, names)
    write_report(summary, path)
    saved_summary = read_report(records.sparkSession, path, summary.schema)
    return to_internal_names(saved_summary, names).orderBy(*MONTH_KEYS)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the record count, total and mean amount per registration month and read them back."""
    records = clean_enriched(read_ledger(spark, data_dir))
    return export_monthly_summary(records, new_working_folder(spark, "monthly-summary"))


def export_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the basic-cleaned ledger to one CSV file, and return the records read back from it."""
    records = clean_basic(read_ledger(spark, data_dir))
    path = f"{new_working_folder(spark, 'single-csv')}/records.csv"
    write_single_file(records, path)
    return read_single_file(spark, path, records.schema)


def export_quarter_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched ledger by quarter and return control totals per partition and year."""
    records = clean_enriched(read_ledger(spark, data_dir))
    output_table = write_by_quarter(records, new_working_folder(spark, "quarters"))
    return output_table.groupBy(
        "quarter", *calendar_parts("registered_on", "year")
    ).agg(
        row_count(),
        total_amount(),
        F.min("registered_on").alias("first_day"),
        F.max("registered_on").alias("last_day"),
    )
