"""Working directories on the cluster's shared storage, for data that must survive executor loss.

All data is written under `<spark.checkpoint.dir>/primaledger/<application id>`. Lazily evaluated
results still read from there, so consume them inside a `tidy_up` block, or clean up the
application's directory after it ends, as with Spark's own checkpoints.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from primaledger import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Small row groups let multiple tasks read one file in parallel.
_ROW_GROUP_BYTES = 16 * 2**20

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="primaledger-"))
    return spark.sparkContext.getCheckpointDir()


def new_working_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for a new working directory."""
    app_dir = (
        f"{_get_shared_folder(spark)}/primaledger/{spark.sparkContext.applicationId}"
    )
    cleanup_stack = _cleanups.get()
    if cleanup_stack is None:
        return filesystem.make_unique_path(app_dir, label)
    return cleanup_stack.enter_context(
        filesystem.temporary_folder(spark, app_dir, label)
    )


@contextmanager
def tidy_up() -> Iterator[None]:
    """On exit, delete the working directories that this thread created inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanups.reset, _cleanups.set(cleanup_stack))
        yield


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to an intermediate Parquet table and read it back.

    This truncates the lineage, survives executor loss, and lets downstream steps prune columns and
    plan joins using the table's actual size.
    """
    spark = rows.sparkSession
    path = path or new_working_folder(spark, "step")
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
