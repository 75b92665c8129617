"""Route invalid messages to a dead-letter table for inspection and replay."""

from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import StringType, StructField, StructType

from primaledger.functions.numbers import parse_integer
from primaledger.schema import ENVELOPE_SCHEMA
from primaledger.sources.messages import decode
from primaledger.sources.parquet import read_table
from primaledger.sources.tables import archived_topic
from primaledger.sources.topics import Topic
from primaledger.streaming.runner import append_batch, run_batches, new_stream_folders
from primaledger.workspace import persisted

_DEAD_LETTER_SCHEMA = StructType(
    [*ENVELOPE_SCHEMA, StructField("reason", StringType())]
)


def rejection_reason() -> Column:
    """Return a decoded message's first validation failure, or null if it is valid."""
    return (
        when(col("payload").isNull() | (length("payload") == 0), "empty")
        .when(~col("readable"), "unreadable")
        .when(parse_integer(col("income_id")).isNull(), "bad_id")
        .when(col("amount").isNull(), "bad_amount")
    )


def divert_dead_letters(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
) -> None:
    """Append each message to `accepted` (decoded) or `dead_letters` (raw payload and reason)."""
    is_valid = col("reason").isNull()
    validated_df = (
        decode(topic.stream(spark))
        .withColumn("reason", rejection_reason())
        .withColumn("payload", when(~is_valid, col("payload")))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            accepted_df = batch_df.filter(is_valid).drop(
                "payload", "readable", "reason"
            )
            append_batch(accepted_df, f"{output_dir}/accepted", batch_id)
            rejected_df = batch_df.filter(~is_valid).select(_DEAD_LETTER_SCHEMA.names)
            append_batch(rejected_df, f"{output_dir}/dead_letters", batch_id)

    run_batches(validated_df, process_batch, output_dir, progress_dir, stop)


def read_dead_letters(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the messages rejected by `divert_dead_letters`."""
    rejected_df = read_table(spark, f"{output_dir}/dead_letters", _DEAD_LETTER_SCHEMA)
    return rejected_df.select(
        "topic_partition", "log_offset", "arrived_at", "reason", "payload"
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived messages that are empty, unreadable, or lack a valid id or amount."""
    output_dir, progress_dir = new_stream_folders(spark, "dead-letters")
    divert_dead_letters(spark, archived_topic(data_dir), output_dir, progress_dir)
    return read_dead_letters(spark, output_dir)
