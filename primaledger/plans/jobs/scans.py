"""Raw scans of the archived exports with each of the three CSV readers, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from primaledger.schema import RECORD_COLUMNS
from primaledger.sources.csv import read_by_header, read_by_position
from primaledger.sources.tables import restore_export_archive, restored_file_id


def scan_csv_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read as the basic job does: apply the schema by position and leave doubled quotes as is."""
    return read_by_position(
        spark, restore_export_archive(spark, data_dir), doubled_quotes=False
    )


def scan_csv_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read as the enriched job does: apply the schema by position and unescape doubled quotes."""
    return read_by_position(spark, restore_export_archive(spark, data_dir))


def scan_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read as the publisher does: map string columns by each file's header and keep line breaks."""
    raw_records = read_by_header(spark, restore_export_archive(spark, data_dir))
    return raw_records.select(restored_file_id(col("source_file")), *RECORD_COLUMNS)
