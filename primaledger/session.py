"""SparkSession configuration. The CLI starts its own session; the library uses the caller's."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Spark's default open cost is 4 MB per file. Most exports are far smaller, so each task would read
# a few hundred kilobytes and write even smaller files. A lower cost packs files by actual size.
SMALL_FILES_CONFIG = {"spark.sql.files.openCostInBytes": "16k"}
# Store streaming state in RocksDB rather than on the JVM heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STARTUP_CONFIG = {
    # Recording the Python call site of every column makes building a plan three times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Number of active `defaults` contexts using each (session id, config key) pair.
_ref_counts: Counter[tuple[int, str]] = Counter()
_ref_counts_lock = Lock()


def session_builder(app_name: str = "primaledger") -> SparkSession.Builder:
    """Return a builder that leaves master, memory and parallelism to `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=_STARTUP_CONFIG)


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` without overriding values the caller has already set.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    acquired_keys = []
    with _ref_counts_lock:
        for key, value in settings.items():
            if _ref_counts[id(spark), key] or spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                _ref_counts[id(spark), key] += 1
                acquired_keys.append(key)
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired_keys:
                _ref_counts[id(spark), key] -= 1
                if not _ref_counts[id(spark), key]:
                    spark.conf.unset(key)
