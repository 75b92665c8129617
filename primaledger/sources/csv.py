"""Read branch office CSV exports, and write tables and reports as CSV."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, explode, get, reverse, size, when
from pyspark.sql.types import StructType

from primaledger import filesystem
from primaledger.functions.text import empty_to_null, file_name
from primaledger.operators.cleaning import cast_to_ledger_types
from primaledger.schema import CELLS_SCHEMA, EXTERNAL_NAMES
from primaledger.sources.csv_records import read_splits, split_cells
from primaledger.sources.parquet import create_empty_df
from primaledger.sources.raw_files import concat_part_files

EXPORT_ENCODING = "ISO-8859-1"
_STANDARD_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
# With the default `charToEscapeQuoteEscaping`, the reader drops NULs from cells containing a quote.
_DOUBLED_QUOTE_READ_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# A file stream ignores files much older than the newest one, but a late export must still load.
_MAX_FILE_AGE = "36500d"
# Spark reads a quoted empty cell as null unless a distinct `nullValue` is set. Unicode reserves
# these code points for internal use, so the sentinel does not collide with real data.
_NULL_SENTINEL = "\ufdd0null\ufdd0"


def _export_options(doubled_quotes: bool) -> dict[str, str]:
    quote_options = _DOUBLED_QUOTE_READ_OPTIONS if doubled_quotes else {}
    return {"header": "true", "encoding": EXPORT_ENCODING, **quote_options}


def read_by_position(
    spark: SparkSession, path: str, *, doubled_quotes: bool = True
) -> DataFrame:
    """Read exports as typed records, one per non-blank line after each file's header.

    Columns are mapped by position, ignoring header names. Empty, missing or uncastable cells become
    null and the row is kept. If `doubled_quotes` is False, two quotes inside a quoted cell are not
    treated as an escape, so the cell is read verbatim and ends at the next comma.
    """
    reader = spark.read.schema(CELLS_SCHEMA).options(**_export_options(doubled_quotes))
    return cast_to_ledger_types(reader.csv(path))


def stream_by_position(
    spark: SparkSession, landing_dir: str, max_batch_bytes: int
) -> DataFrame:
    """Stream exports from `landing_dir`, parsed as in `read_by_position`, adding `source_file`."""
    raw_stream = (
        spark.readStream.schema(CELLS_SCHEMA)
        .options(**_export_options(doubled_quotes=True))
        .options(maxBytesPerTrigger=max_batch_bytes, maxFileAge=_MAX_FILE_AGE)
        .csv(landing_dir)
    )
    return cast_to_ledger_types(
        raw_stream.withColumn("source_file", file_name(col("_metadata.file_path")))
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    headings: Mapping[str, str] = EXTERNAL_NAMES,
    encoding: str = EXPORT_ENCODING,
) -> DataFrame:
    """Read untyped records with their `source_file`, mapping columns by each file's own header.

    `headings` maps output string columns to header names. If a header name is duplicated, the last
    occurrence is used. Quoted cells may span lines. Empty and missing cells become null.
    """
    return bind_by_header(read_splits(spark, path, encoding), headings)


def bind_by_header(splits: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Explode `read_splits` output into one row per record, with a column per key of `headings`."""

    def last_index_of(heading: str) -> Column:
        reverse_position = array_position(reverse("header"), heading)
        return when(reverse_position > 0, size("header") - reverse_position).cast("int")

    records = splits.select(
        "source_file",
        "records",
        *(last_index_of(heading).alias(name) for name, heading in headings.items())
    ).select("source_file", *headings, explode("records").alias("record"))
    return records.withColumn("cells", split_cells(col("record"))).select(
        "source_file",
        *(empty_to_null(get("cells", name)).alias(name) for name in headings)
    )


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite `path` with UTF-8 CSV part files with headers that round-trip via `read_report`."""
    writer = report.write.mode("overwrite").options(**_STANDARD_CSV_OPTIONS)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a saved report, preserving whitespace and distinguishing empty strings from nulls."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).options(
        **_STANDARD_CSV_OPTIONS | _DOUBLED_QUOTE_READ_OPTIONS
    )
    return reader.csv(path, multiLine=True, nullValue=_NULL_SENTINEL)


def write_single_file(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with a single UTF-8 CSV file containing one header line and all rows.

    Part files are written in parallel and then concatenated as bytes. Leading and trailing
    whitespace is trimmed, since the file is meant for people and spreadsheets.
    """
    spark = rows.sparkSession
    # Stage next to the target, since concat and rename only work within one file system.
    with filesystem.temporary_folder(
        spark, posixpath.dirname(path), "_parts"
    ) as staging_dir:
        rows.write.options(**_STANDARD_CSV_OPTIONS).csv(staging_dir, header=False)
        concat_part_files(spark, staging_dir, path, head=",".join(rows.columns) + "\n")


def read_single_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_single_file` output and cast it to `schema`; task count scales with file size."""
    raw_records = read_by_header(
        spark, path, {name: name for name in schema.names}, "UTF-8"
    )
    return raw_records.select(
        [col(field.name).cast(field.dataType) for field in schema]
    )
