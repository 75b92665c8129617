"""Audit log of micro-batches, stored as one small JSON file per batch."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, when

from primaledger import filesystem
from primaledger.sources.parquet import create_empty_df

REPORTED = "reported"
FAILED = "failed"
EMPTY = "empty"

_SCHEMA = """
    batch_id bigint, n bigint, status string, error string,
    partitions array<struct<
        topic_partition: bigint, n: bigint, first_offset: bigint, last_offset: bigint>>
"""


@dataclass
class BatchLogEntry:
    batch_id: int
    n: int
    partitions: list[dict[str, int]]
    status: str = EMPTY
    error: str | None = None


def build_entry(partition_metrics_df: DataFrame, batch_id: int) -> BatchLogEntry:
    """Build a log entry with the batch's message count and offset range per topic partition."""
    partition_id = col("topic_partition").cast("bigint")
    offset_ranges_df = partition_metrics_df.select(
        partition_id, "n", "first_offset", "last_offset"
    )
    partitions = [row.asDict() for row in offset_ranges_df.collect()]
    return BatchLogEntry(
        batch_id, sum(partition["n"] for partition in partitions), partitions
    )


def write(spark: SparkSession, output_dir: str, entry: BatchLogEntry) -> None:
    """Write a batch's log entry, overwriting any entry from a previous attempt."""
    path = f"{_log_dir(output_dir)}/{entry.batch_id}.json"
    filesystem.write_text(spark, path, json.dumps(asdict(entry)))


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per logged batch, with the fields of `BatchLogEntry`."""
    if not filesystem.exists(spark, _log_dir(output_dir)):
        return create_empty_df(spark, _SCHEMA)
    return spark.read.schema(_SCHEMA).json(_log_dir(output_dir))


def summarise_by_partition(log_df: DataFrame) -> DataFrame:
    """Return each topic partition's offset range and total, reported and skipped message counts."""

    def count_messages(status: str) -> Column:
        return F.sum(when(col("status") == status, col("n")).otherwise(0))

    return (
        log_df.select("status", inline("partitions"))
        .groupBy("topic_partition")
        .agg(
            F.sum("n").alias("n"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            count_messages(REPORTED).alias("n_reported"),
            count_messages(FAILED).alias("n_skipped"),
        )
    )


def _log_dir(output_dir: str) -> str:
    return f"{output_dir}/batch_log"
