"""Streaming ingestion from a topic or landing directory into a cleaned, quarter-partitioned table.

Both jobs use Spark's file sink, whose metadata log commits each batch's files exactly once.
"""

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructField, StructType

from primaledger.operators.cleaning import clean_enriched, cast_to_ledger_types
from primaledger.operators.summaries import row_count, total_amount
from primaledger.schema import (
    ENRICHED_SCHEMA,
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    RECORD_COLUMNS,
)
from primaledger.session import SMALL_FILES_CONFIG, defaults
from primaledger.sources.csv import stream_by_position
from primaledger.sources.messages import decode
from primaledger.sources.parquet import read_table
from primaledger.sources.tables import archived_topic
from primaledger.sources.topics import MAX_BATCH_BYTES, Topic
from primaledger.streaming.runner import run, new_stream_folders

_TOPIC_OUTPUT_SCHEMA = StructType(
    [*(ENVELOPE_SCHEMA[name] for name in POSITION_COLUMNS), *ENRICHED_SCHEMA]
)
_EXPORT_OUTPUT_SCHEMA = StructType(
    [StructField("source_file", StringType()), *ENRICHED_SCHEMA]
)


def ingest_messages(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
) -> None:
    """Clean each readable message and append it to the table with its partition and offset."""
    messages = decode(topic.stream(spark)).filter("readable")
    records = cast_to_ledger_types(messages.select(*POSITION_COLUMNS, *RECORD_COLUMNS))
    _append_by_quarter(records, output_dir, progress_dir, stop)


def ingest_exports(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Incrementally load new exports, appending their cleaned records with `source_file`.

    Exports must appear in the landing directory atomically, for example by being moved there.
    """
    records = stream_by_position(spark, landing_dir, max_batch_bytes)
    with defaults(spark, SMALL_FILES_CONFIG):
        _append_by_quarter(records, output_dir, progress_dir, stop)


def _append_by_quarter(
    records: DataFrame, output_dir: str, progress_dir: str, stop: Event | None
) -> None:
    writer = (
        clean_enriched(records).writeStream.format("parquet").partitionBy("quarter")
    )
    run(
        records.sparkSession,
        writer.option("path", output_dir),
        output_dir,
        progress_dir,
        stop,
    )


def read_ingested_messages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records written by `ingest_messages`."""
    return read_table(spark, output_dir, _TOPIC_OUTPUT_SCHEMA)


def totals_by_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return control totals (rows, dated rows, amount) for each file `ingest_exports` loaded."""
    return (
        read_table(spark, output_dir, _EXPORT_OUTPUT_SCHEMA)
        .groupBy("source_file")
        .agg(row_count(), count("registered_on").alias("n_dated"), total_amount())
    )


def stream_enrich_to_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived topic into a cleaned table partitioned by quarter and return it."""
    output_dir, progress_dir = new_stream_folders(spark, "ingested-messages")
    ingest_messages(spark, archived_topic(data_dir), output_dir, progress_dir)
    return read_ingested_messages(spark, output_dir)
