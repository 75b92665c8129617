"""Streaming deduplication of records replayed by publisher restarts and retries."""

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from primaledger.schema import MESSAGE_SCHEMA, RECORD_COLUMNS
from primaledger.sources.messages import decode
from primaledger.sources.parquet import read_table
from primaledger.sources.tables import archived_topic
from primaledger.sources.topics import Topic
from primaledger.streaming.runner import append_batch, run_batches, new_stream_folders

_RECORD_SCHEMA = StructType([MESSAGE_SCHEMA[name] for name in RECORD_COLUMNS])


def drop_replays(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
) -> None:
    """Append each distinct record to the table at `output_dir` in the batch where it first arrives.

    The deduplication key is all eleven fields. Replays can arrive arbitrarily late, so state never
    expires. An aggregation is used because streaming `dropDuplicates` does no partial aggregation
    and would shuffle every copy of a heavily duplicated record to a single task.
    """
    # In a stream this is the batch's start time, which Spark preserves when it retries the batch.
    batch_timestamp = current_timestamp()
    new_records = (
        decode(topic.stream(spark))
        .dropna(how="all", subset=RECORD_COLUMNS)
        .withColumn("batch", batch_timestamp)
        .groupBy(*RECORD_COLUMNS)
        .agg(F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
        .filter(col("first_batch") == col("last_batch"))
        .select(*RECORD_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, output_dir, batch_id)

    run_batches(
        new_records, process_batch, output_dir, progress_dir, stop, output_mode="update"
    )


def read_distinct_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated records written by `drop_replays`."""
    return read_table(spark, output_dir, _RECORD_SCHEMA)


def stream_dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated records of the archived topic."""
    output_dir, progress_dir = new_stream_folders(spark, "distinct-records")
    drop_replays(spark, archived_topic(data_dir), output_dir, progress_dir)
    return read_distinct_records(spark, output_dir)
