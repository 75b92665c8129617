"""The publisher job: send every record of the CSV exports to a topic as one JSON message."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from primaledger.operators.cleaning import conform_to_message_schema
from primaledger.operators.summaries import row_count
from primaledger.schema import MESSAGE_FIELDS, POSITION_COLUMNS
from primaledger.session import SMALL_FILES_CONFIG, defaults
from primaledger.sources.csv import read_by_header
from primaledger.sources.messages import decode, encode
from primaledger.sources.tables import (
    archived_topic,
    read_delivery,
    restore_export_archive,
)
from primaledger.sources.topics import FolderTopic, Topic
from primaledger.streaming.batch_reports import combined_reports, report_batches
from primaledger.streaming.runner import new_stream_folders
from primaledger.workspace import new_working_folder

logger = logging.getLogger(__name__)

DELIVERY_SENT_AT = datetime(2025, 1, 6, 9, 30, 0, 1)


def publish(
    raw_records: DataFrame, topic: Topic, sent_at: datetime | None = None
) -> int:
    """Publish one message per untyped row, in parallel across tasks, and return the count."""
    observation = Observation()
    topic.send(
        encode(conform_to_message_schema(raw_records), sent_at).observe(
            observation, row_count()
        )
    )
    return observation.get["n"]


def publish_exports(spark: SparkSession, input_dir: str, topic: Topic) -> int:
    """Publish every record of the exports in `input_dir` and return the message count."""
    with defaults(spark, SMALL_FILES_CONFIG):
        message_count = publish(read_by_header(spark, input_dir), topic)
    logger.info("Sent %d messages", message_count)
    return message_count


def _publish_archive(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic(new_working_folder(spark, "topic"))
    publish_exports(spark, restore_export_archive(spark, data_dir), topic)
    return topic


def publish_income_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived exports, then consume and return the decoded messages."""
    return decode(_publish_archive(spark, data_dir).read(spark)).select(*MESSAGE_FIELDS)


def publish_and_stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived exports, run the streaming job on them and merge its batch reports."""
    output_dir, progress_dir = new_stream_folders(spark, "published-reports")
    report_batches(spark, _publish_archive(spark, data_dir), output_dir, progress_dir)
    return combined_reports(spark, output_dir)


def encode_messages(
    spark: SparkSession, data_dir: str, sent_at: datetime = DELIVERY_SENT_AT
) -> DataFrame:
    """Encode each delivery row as JSON and return the payload with its decoded fields."""
    payloads = encode(
        conform_to_message_schema(read_delivery(spark, data_dir)), sent_at
    )
    return decode(payloads).drop("readable")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived topic into typed rows; malformed messages have all-null fields."""
    messages = decode(archived_topic(data_dir).read(spark))
    return messages.select(*POSITION_COLUMNS, "readable", *MESSAGE_FIELDS)
