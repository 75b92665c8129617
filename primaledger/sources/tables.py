"""The four source tables of income records, stored as Parquet in one data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from primaledger.schema import DELIVERY_SCHEMA, EXPORT_ARCHIVE_SCHEMA, LEDGER_SCHEMA
from primaledger.sources.raw_files import write_files
from primaledger.sources.topics import FolderTopic
from primaledger.workspace import new_working_folder


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger: typed but uncleaned records, with dates stored as strings."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{data_dir}/policy_income.parquet")


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a delivery of additional, untyped records, each with a unique `row_no`."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{data_dir}/income_text.parquet")


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branch offices' archived CSV exports, one row of binary content per file."""
    return spark.read.schema(EXPORT_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/income_files.parquet"
    )


def archived_topic(data_dir: str) -> FolderTopic:
    """Return the archived message topic, which supports batch and streaming reads in place."""
    return FolderTopic(f"{data_dir}/income_messages.parquet")


def restore_exports(archive_df: DataFrame, folder: str) -> None:
    """Restore archived exports to a landing folder as `<file_id>.csv`.

    The original file names are not used because they may be unsafe as paths.
    """
    file_name = concat(col("file_id").cast("string"), lit(".csv"))
    write_files(archive_df.withColumn("name", file_name), folder)


def restore_export_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore the whole export archive to a new working folder, and return that folder."""
    folder = new_working_folder(spark, "exports")
    restore_exports(read_export_archive(spark, data_dir), folder)
    return folder


def restored_file_id(source_file: Column) -> Column:
    """Extract the archive `file_id` from a restored export's file name."""
    return substring_index(source_file, ".", 1).cast("bigint").alias("file_id")
