"""Hadoop API helpers for metadata and small files on any file system the session can access."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_FILES_PER_CONCAT = 500


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_java_array(
    spark: SparkSession, kind: JavaClass, items: Sequence[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(kind, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and subdirectory names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, which resolves identically on every cluster node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, returning None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file, using a temporary file to prevent partial writes.

    Concurrent writers in the same directory are not supported.
    """
    temp_path = posixpath.join(posixpath.dirname(path), ".draft")
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move_file(spark, temp_path, path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, overwriting `target`. Not atomic outside HDFS: both may be briefly missing."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _resolve_path(spark, source)
    overwrite = _to_java_array(
        spark, hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
    )
    hadoop.FileUtil.rename(fs, hadoop_path, hadoop.Path(target), overwrite)


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system supports native concat, which HDFS does without copying."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, path: str, prefix: str) -> None:
    """Create `path` by concatenating sibling files that start with `prefix`, in name order."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()
    non_empty_files = [
        file for file in fs.listStatus(hadoop_path.getParent()) if file.getLen()
    ]
    paths_by_name = {
        file.getPath().getName(): file.getPath() for file in non_empty_files
    }
    parts = [
        paths_by_name[name] for name in sorted(paths_by_name) if name.startswith(prefix)
    ]
    for start in range(0, len(parts), _FILES_PER_CONCAT):
        batch = parts[start : start + _FILES_PER_CONCAT]
        fs.concat(
            hadoop_path,
            _to_java_array(spark, spark._jvm.org.apache.hadoop.fs.Path, batch),
        )


def make_unique_path(parent: str, label: str) -> str:
    return posixpath.join(parent, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique path under `parent` without creating it, and delete it recursively on exit."""
    folder = make_unique_path(parent, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_path(spark, folder)
        fs.delete(hadoop_path, True)
