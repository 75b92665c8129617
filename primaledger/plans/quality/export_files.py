"""Detect CSV exports that would be parsed incorrectly if columns were mapped by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    size,
    when,
)

from primaledger.schema import EXTERNAL_NAMES
from primaledger.sources.csv import EXPORT_ENCODING
from primaledger.sources.csv_records import read_splits, split_cells
from primaledger.sources.raw_files import list_empty_files
from primaledger.sources.tables import restore_export_archive, restored_file_id


def audit_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Validate the header and count irregular records for each `source_file` in a directory."""
    header = col("header")
    record = col("record")
    fields = col("cells")
    expected_header = lit(list(EXTERNAL_NAMES.values()))
    header_status = (
        when(header.isNull(), "empty")
        .when(size(array_except(expected_header, header)) > 0, "missing_columns")
        .when(size(header) > size(expected_header), "extra_columns")
        .when(header != expected_header, "reordered")
        .otherwise("ok")
    )
    file_stats = (
        read_splits(spark, export_dir, EXPORT_ENCODING)
        .withColumn("header_status", header_status)
        .withColumn("record", explode_outer("records"))
        .withColumn("cells", split_cells(record))
        .groupBy("source_file", "header_status")
        .agg(
            count(record).alias("n_records"),
            count_if(array_size(fields) < size(header)).alias("n_short"),
            count_if(array_size(fields) > size(header)).alias("n_long"),
            count_if(record.contains("\n") | record.contains("\r")).alias(
                "n_multiline"
            ),
            count_if(fields == header).alias("n_repeated_headers"),
        )
    )
    empty_files = list_empty_files(spark, export_dir).selectExpr(
        "name AS source_file", "'empty' AS header_status"
    )
    return file_stats.unionByName(empty_files, allowMissingColumns=True).fillna(0)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header status and irregular record counts for every archived export."""
    audit = audit_exports(spark, restore_export_archive(spark, data_dir))
    return audit.select(restored_file_id(col("source_file")), *audit.columns[1:])
