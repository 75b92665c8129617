"""Streaming upserts from the topic into a table holding the latest version of each record."""

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from primaledger.operators.versions import latest_versions, extract_record_versions
from primaledger.schema import ENVELOPE_SCHEMA, LEDGER_SCHEMA, POSITION_COLUMNS
from primaledger.sources.messages import decode
from primaledger.sources.tables import archived_topic
from primaledger.sources.topics import Topic
from primaledger.streaming.change_log import ChangeLog
from primaledger.streaming.runner import run_batches, new_stream_folders

_SCHEMA = StructType(
    [
        *LEDGER_SCHEMA,
        StructField("sent_at", TimestampNTZType()),
        *(ENVELOPE_SCHEMA[name] for name in POSITION_COLUMNS),
    ]
)


def upsert_latest(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
) -> None:
    """Upsert each micro-batch's records by id.

    Versions are ordered by send time, so a late message never overwrites a newer one. Each batch
    writes only its own latest versions, regardless of table size.
    """
    versions = extract_record_versions(decode(topic.stream(spark)))
    run_batches(
        versions,
        _open_change_log(spark, output_dir).append,
        output_dir,
        progress_dir,
        stop,
    )


def read_latest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest record per id, with its source message's send time, partition and offset."""
    return _open_change_log(spark, output_dir).read()


def _open_change_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    return ChangeLog(spark, output_dir, _SCHEMA, latest_versions)


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each record in the archived topic."""
    output_dir, progress_dir = new_stream_folders(spark, "latest-records")
    upsert_latest(spark, archived_topic(data_dir), output_dir, progress_dir)
    return read_latest(spark, output_dir)
