"""Byte-level file I/O on executors, where Spark's data sources cannot name, split or concatenate."""

import os
import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from primaledger import filesystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_BUFFER_BYTES = 8 * 2**20
_PEEK_BYTES = 2**16
_PART_PREFIX = "part-"
_LINE_END = re.compile(rb"[\r\n]")


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="%/:@"))


def read_bytes(uri: str, start: int, stop: int) -> bytes:
    store, path = _resolve_uri(uri)
    with store.open_input_file(path) as file:
        return file.read_at(stop - start, start)


def can_read_ranges(spark: SparkSession, uri: str) -> bool:
    """Check whether a task can read the file directly. Some stores require Spark's data sources."""

    def try_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with suppress(OSError, pa.ArrowException):
                read_bytes(uri, 0, 1)
                yield batch

    return bool(spark.range(0, 1, 1, 1).mapInArrow(try_read, "id bigint").collect())


def read_lines(uri: str, start: int, stop: int) -> tuple[int, bytes]:
    """Return the offset and bytes of the lines starting in a range. CR and LF each end a line."""
    store, path = _resolve_uri(uri)
    with store.open_input_file(path) as file:
        start, stop = (_next_line_start(file, offset) for offset in (start, stop))
        return start, file.read_at(stop - start, start)


def _next_line_start(file: pa.NativeFile, offset: int) -> int:
    if offset == 0:
        return 0
    for chunk_start in range(offset - 1, file.size(), _PEEK_BYTES):
        if line_end := _LINE_END.search(file.read_at(_PEEK_BYTES, chunk_start)):
            return chunk_start + line_end.end()
    return file.size()


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `name` of each zero-byte file in a folder. Spark's data sources skip these."""
    uri = filesystem.get_qualified_uri(spark, folder)

    def list_folder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _resolve_uri(uri)
        for _ in batches:
            root_info = store.get_file_info(root)
            is_folder = root_info.type == fs.FileType.Directory
            files = (
                store.get_file_info(fs.FileSelector(root)) if is_folder else [root_info]
            )
            names = [
                f.base_name for f in files if f.size == 0 and f.base_name[0] not in "._"
            ]
            yield pa.record_batch({"name": pa.array(names, pa.string())})

    return spark.range(0, 1, 1, 1).mapInArrow(list_folder, "name string")


@contextmanager
def _open_atomic_writer(store: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write via a hidden temp file, so a failed or retried task leaves no partial file at `path`."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with store.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    store.move(temp_path, path)


def _run_in_tasks(
    rows: DataFrame, task_fn: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_fn(batches)
        return iter(())

    rows.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's `content` to the file `name` in a folder, in parallel."""
    filesystem.make_directory(files_df.sparkSession, folder)
    folder_uri = filesystem.get_qualified_uri(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        store, root = _resolve_uri(folder_uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                with _open_atomic_writer(store, f"{root}/{name.as_py()}") as stream:
                    stream.write(content.as_buffer())

    _run_in_tasks(files_df.select("name", "content"), write_partition)


def concat_part_files(
    spark: SparkSession, parts_folder: str, path: str, head: str
) -> None:
    """Overwrite the file at `path` with `head` followed by a staging folder's part files, in order.

    If the file system supports native concatenation, no data is copied. On a mounted file system,
    the parts are copied to their offsets in parallel. Otherwise, one executor streams the bytes
    through a fixed-size buffer; no rows are parsed or held in memory.
    """
    merged_path = f"{parts_folder}/joined"
    if filesystem.can_concatenate(spark, path):
        # Name the header file with just the prefix so that it sorts before all other parts.
        filesystem.write_text(spark, f"{parts_folder}/{_PART_PREFIX}", head)
        filesystem.concatenate(spark, merged_path, _PART_PREFIX)
        filesystem.move_file(spark, merged_path, path)
    elif filesystem.get_qualified_uri(spark, path).startswith("file:"):
        _place_parts(spark, parts_folder, merged_path, head.encode())
        filesystem.move_file(spark, merged_path, path)
    else:
        _copy_parts(spark, parts_folder, path, head.encode())


def _place_parts(
    spark: SparkSession, parts_folder: str, path: str, head: bytes
) -> None:
    """Write the header and parts in parallel. Fixed offsets make task retries idempotent."""
    _, target_path = _resolve_uri(filesystem.get_qualified_uri(spark, path))
    uri = col("_metadata.file_path").alias("uri")
    size = col("length")
    parts_df = spark.read.format("binaryFile").load(parts_folder).select(uri, size)
    header_df = spark.range(1).select(lit(""), lit(len(head)))
    offset = F.sum(size).over(Window.orderBy("uri")) - size

    def write_at_offsets(batches: Iterator[pa.RecordBatch]) -> None:
        with open(
            os.open(target_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as target:
            for part in (row for batch in batches for row in batch.to_pylist()):
                target.seek(part["offset"])
                if not part["uri"]:
                    target.write(head)
                    continue
                with open(_resolve_uri(part["uri"])[1], "rb") as source:
                    shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)

    offsets_df = parts_df.union(header_df).withColumn("offset", offset)
    _run_in_tasks(
        offsets_df.repartition(spark.sparkContext.defaultParallelism), write_at_offsets
    )


def _copy_parts(spark: SparkSession, parts_folder: str, path: str, head: bytes) -> None:
    parts_uri = filesystem.get_qualified_uri(spark, parts_folder)
    target_uri = filesystem.get_qualified_uri(spark, path)

    def concatenate_parts(batches: Iterator[pa.RecordBatch]) -> None:
        list(batches)
        store, root = _resolve_uri(parts_uri)
        listing = store.get_file_info(fs.FileSelector(root))
        parts = sorted(
            file.path for file in listing if file.base_name.startswith(_PART_PREFIX)
        )
        with _open_atomic_writer(*_resolve_uri(target_uri)) as target:
            target.write(head)
            for part in parts:
                with store.open_input_stream(part, compression=None) as source:
                    shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)

    _run_in_tasks(spark.range(0, 1, 1, 1), concatenate_parts)
