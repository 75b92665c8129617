"""Topics of keyless messages, backed by Kafka or a Parquet folder.

Both return message envelopes: `topic_partition`, `log_offset`, `arrived_at` and `payload`.
"""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    localtimestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from primaledger import filesystem
from primaledger.schema import ENVELOPE_SCHEMA
from primaledger.sources.parquet import read_table

# Maximum micro-batch size when processing a backlog of files.
MAX_BATCH_BYTES = 16 * 2**30
# monotonically_increasing_id() stores the row number within a partition in the low 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1
_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    def send(self, messages_df: DataFrame) -> None:
        """Publish the `payload` of every row, with no ordering guarantee."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all envelopes currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream envelopes, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic that stores envelopes in a Parquet folder. Supports one producer at a time.

    Micro-batches are limited by size, or by file count if `files_per_batch` is set.
    """

    path: str
    files_per_batch: int | None = None

    def send(self, messages_df: DataFrame) -> None:
        """Publish the `payload` of every row. Each Spark partition maps to a topic partition."""
        last_offset = (
            self.read(messages_df.sparkSession).agg(F.max("log_offset")).first()[0]
        )
        first_offset = 0 if last_offset is None else last_offset + 1
        row_number = monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
        self.append(
            messages_df.select(
                spark_partition_id().cast("bigint").alias("topic_partition"),
                (row_number + first_offset).alias("log_offset"),
                localtimestamp().alias("arrived_at"),
                col("payload").cast("binary"),
            )
        )

    def append(self, envelopes_df: DataFrame) -> None:
        """Append messages that already have a partition, offset and arrival time."""
        envelopes_df.select(*ENVELOPE_SCHEMA.names).write.mode("append").parquet(
            self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all envelopes currently in the topic."""
        return read_table(spark, self.path, ENVELOPE_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream envelopes, oldest files first."""
        path = self.path
        if filesystem.is_file(spark, path):
            # The file stream source rejects a single file path, but accepts a glob matching it.
            folder, name = posixpath.split(path)
            path = posixpath.join(folder, f"{{{name}}}")
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
                path
            )
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the session's classpath.

    `options` are passed through to the connector, for example `kafka.security.protocol`.
    """

    bootstrap_servers: str
    name: str
    max_batch_messages: int = 500_000_000
    max_task_messages: int = 500_000
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **self.options,
        }

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
            # Split a hot Kafka partition across multiple tasks.
            "maxRecordsPerPartition": str(self.max_task_messages),
            **self.options,
        }

    def send(self, messages_df: DataFrame) -> None:
        """Publish the `payload` of every row. Task retries may produce duplicates."""
        values_df = messages_df.select(col("payload").cast("binary").alias("value"))
        values_df.write.format("kafka").options(**self.write_options).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all envelopes currently in the topic."""
        return to_envelopes(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream envelopes, starting from the earliest offset on the first run."""
        return to_envelopes(
            spark.readStream.format("kafka").options(**self.read_options).load()
        )


def to_envelopes(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source schema to the envelope schema."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        col("value").alias("payload"),
    )


def topic_at(address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, otherwise a `FolderTopic`."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}SERVERS/NAME, not {address!r}")
    return KafkaTopic(servers, name)
