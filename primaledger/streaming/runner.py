"""Streaming query lifecycle helpers and idempotent micro-batch writes."""

import uuid
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from primaledger import filesystem
from primaledger.session import ROCKSDB_STATE_CONFIG, defaults
from primaledger.sources.merge_table import MergeFunction, MergeTable
from primaledger.workspace import new_working_folder, persisted, tidy_up

_POLL_SECONDS = 0.5
_STREAM_ID_FILE = "_stream_id"


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
) -> None:
    """Run a streaming query until `stop` is set or, without `stop`, until it has caught up.

    Query failures propagate to the caller.
    """
    _bind_output_to_checkpoint(spark, output_dir, progress_dir)
    if stop is None:
        writer = writer.trigger(availableNow=True)
    # A streaming query copies the session config when it starts.
    with defaults(spark, ROCKSDB_STATE_CONFIG):
        query = writer.option("checkpointLocation", progress_dir).start()
    try:
        while stop is not None and query.isActive:
            if stop.wait(_POLL_SECONDS):
                return
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its id, replaying the last after a crash."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run(stream_df.sparkSession, writer, output_dir, progress_dir, stop)


def is_shutdown(error: Exception, stop: Event | None) -> bool:
    """Return whether an error was caused by shutdown or cancellation rather than by the batch."""
    return (stop is not None and stop.is_set()) or "[SPARK_JOB_CANCELLED]" in str(error)


def _bind_output_to_checkpoint(
    spark: SparkSession, output_dir: str, progress_dir: str
) -> None:
    """Tag both directories with a stream id, rejecting output that belongs to another checkpoint.

    A new checkpoint restarts batch ids at 0, so its batches would be mistaken for replays.
    """
    paths = [
        f"{directory}/{_STREAM_ID_FILE}" for directory in (progress_dir, output_dir)
    ]
    checkpoint_id, output_id = (filesystem.read_text(spark, path) for path in paths)
    if output_id is None:
        stream_id = checkpoint_id or uuid.uuid4().hex
        for path in paths:
            filesystem.write_text(spark, path, stream_id)
    elif output_id != checkpoint_id:
        raise ValueError(
            f"{output_dir} belongs to another progress folder than {progress_dir}"
        )


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> str:
    """Write a batch's Parquet partition, overwriting any earlier attempt, and return its path."""
    partition_dir = f"{path}/batch_id={batch_id}"
    batch_df.write.mode("overwrite").parquet(partition_dir)
    return partition_dir


def merge_batch(
    table: MergeTable, changes: DataFrame, merge_fn: MergeFunction, batch_id: int
) -> None:
    """Merge a batch's changes into a table, skipping batches that were already merged."""
    with tidy_up(), persisted(changes):
        table.merge(changes, merge_fn, source="stream", sequence=batch_id)


def new_stream_folders(spark: SparkSession, label: str) -> tuple[str, str]:
    """Return new output and checkpoint paths for a one-off run of a streaming job."""
    working_dir = new_working_folder(spark, label)
    return f"{working_dir}/output", f"{working_dir}/progress"
