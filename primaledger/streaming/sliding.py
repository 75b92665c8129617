"""Aggregate amounts per insurer over sliding windows of send time.

Lateness is determined per message from its send and arrival times. A watermark would make results
depend on read order, and one producer's clock running ahead would mark other messages as late.
"""

from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    make_dt_interval,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from primaledger.functions.dates import floor_time, parse_send_time, seconds_between
from primaledger.operators.summaries import (
    AMOUNT_COLUMNS_DDL,
    PARTIAL_AGG_COLUMNS,
    add_amounts,
    amounts_by,
)
from primaledger.schema import ENVELOPE_SCHEMA
from primaledger.sources.merge_table import MergeTable
from primaledger.sources.messages import decode
from primaledger.sources.tables import archived_topic
from primaledger.sources.topics import Topic
from primaledger.streaming.runner import (
    append_batch,
    merge_batch,
    run_batches,
    new_stream_folders,
)
from primaledger.workspace import persisted

_KEYS = ["window_start", "insurer"]
_SCHEMA_DDL = f"window_start timestamp_ntz, insurer string, {AMOUNT_COLUMNS_DDL}"


@dataclass(frozen=True)
class SlidingWindowConfig:
    """Window length, slide interval and allowed lateness, in minutes."""

    length: int = 60
    slide: int = 15
    allowed_delay: int = 10

    def __post_init__(self) -> None:
        if (
            not 0 < self.slide <= self.length
            or self.length % self.slide
            or 24 * 60 % self.slide
        ):
            raise ValueError("The slide must divide both the window length and a day")


def slide_amounts(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
    *,
    windows: SlidingWindowConfig = SlidingWindowConfig(),
) -> None:
    """Incrementally update the window aggregates returned by `read_windows`.

    Messages that are late or have no valid send time go to the `set_aside` dead-letter table.
    """
    table = _open_table(spark, output_dir)
    delay_seconds = seconds_between(col("sent_at"), col("arrived_at"))
    reject_reason = when(col("sent_at").isNull(), "untimed").when(
        delay_seconds > windows.allowed_delay * 60, "late"
    )
    is_on_time = col("reason").isNull()
    messages = (
        decode(topic.stream(spark), ["ingested_at", "insurer", "amount"])
        .withColumn("sent_at", parse_send_time(col("ingested_at")))
        .select(
            *ENVELOPE_SCHEMA.names,
            "sent_at",
            "insurer",
            "amount",
            reject_reason.alias("reason"),
        )
        .withColumn("payload", when(~is_on_time, col("payload")))
    )

    def merge_aggregates(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return add_amounts(existing.unionByName(changes), _KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            rejected_df = batch_df.filter(~is_on_time).select(
                *ENVELOPE_SCHEMA.names, "reason"
            )
            append_batch(rejected_df, f"{output_dir}/set_aside", batch_id)
            merge_batch(
                table,
                _compute_window_partials(batch_df.filter(is_on_time), windows),
                merge_aggregates,
                batch_id,
            )

    run_batches(messages, process_batch, output_dir, progress_dir, stop)


def read_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read message counts and amounts per `window_start` and insurer."""
    return _open_table(spark, output_dir).read().drop(*PARTIAL_AGG_COLUMNS)


def _open_table(spark: SparkSession, output_dir: str) -> MergeTable:
    epoch_day = unix_date(col("window_start").cast("date"))
    return MergeTable(
        spark, f"{output_dir}/windows", StructType.fromDDL(_SCHEMA_DDL), epoch_day
    )


def _compute_window_partials(
    messages: DataFrame, windows: SlidingWindowConfig
) -> DataFrame:
    """Pre-aggregate per slide interval, then explode each result into the windows containing it."""
    slide_start = floor_time(col("sent_at"), windows.slide).alias("slide_start")
    window_starts = [
        col("slide_start") - make_dt_interval(mins=lit(minutes))
        for minutes in range(0, windows.length, windows.slide)
    ]
    slide_partials = amounts_by(messages, [slide_start, "insurer"])
    return slide_partials.withColumn(
        "window_start", explode(array(window_starts))
    ).drop("slide_start")


def stream_sliding_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and totals per insurer in one-hour windows sliding every 15 minutes."""
    output_dir, progress_dir = new_stream_folders(spark, "sliding")
    slide_amounts(spark, archived_topic(data_dir), output_dir, progress_dir)
    return read_windows(spark, output_dir).select(*_KEYS, "n", "total")
