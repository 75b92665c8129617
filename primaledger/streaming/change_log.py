"""A keyed, merge-on-read table to which each micro-batch appends its changes.

`changes` is a plain Parquet table partitioned by `batch_id`; multiple versions of a key are
resolved at read time. To keep reads cheap, the resolved rows are periodically compacted into a
partition of `snapshots`, which covers all batches up to and including its `batch_id`.

Nothing is deleted. Once a snapshot is complete, the changes it covers and all earlier snapshots
are no longer read and may be expired. Concurrent writers are not supported.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from primaledger import filesystem
from primaledger.sources.parquet import read_table
from primaledger.streaming.runner import append_batch


@dataclass(frozen=True)
class ChangeLog:
    """An append-only change log with periodic compaction.

    `resolve` must return one row per key and give the same result however its input is batched.
    """

    spark: SparkSession
    path: str
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]
    compact_every: int = 32

    def __post_init__(self) -> None:
        # Resuming a table with the legacy layout would silently ignore all its existing data.
        if filesystem.exists(self.spark, f"{self.path}/run-0"):
            raise ValueError(
                f"{self.path} has an older layout; replay the topic into new folders"
            )

    def read(self) -> DataFrame:
        """Return one row per key, resolved from all changes written so far."""
        snapshot_df, new_changes_df = self._versions()
        return self.resolve(snapshot_df.union(new_changes_df))

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch's changes, unless a previous attempt already committed them."""
        self._write(changes_df, "changes", batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            snapshot_df, new_changes_df = self._versions()
            # Limit write amplification: compaction costs at most twice the size of the new changes.
            if new_changes_df.count() > snapshot_df.count():
                self._write(snapshot_df.union(new_changes_df), "snapshots", batch_id)

    def _versions(self) -> tuple[DataFrame, DataFrame]:
        """Return the latest complete snapshot and the changes written after it."""
        names = filesystem.list_directory(self.spark, f"{self.path}/snapshots")
        snapshot_ids = sorted(
            int(name.split("=")[1]) for name in names if name.startswith("batch_id=")
        )
        latest_id = next(
            (n for n in reversed(snapshot_ids) if self._is_complete("snapshots", n)), -1
        )
        snapshot_df = read_table(
            self.spark, f"{self.path}/snapshots/batch_id={latest_id}", self.schema
        )
        fields = [field for field in self.schema if field.name != "batch_id"]
        changes_schema = StructType([*fields, StructField("batch_id", LongType())])
        changes_df = read_table(self.spark, f"{self.path}/changes", changes_schema)
        return snapshot_df, changes_df.filter(col("batch_id") > latest_id).select(
            *self.schema.names
        )

    def _is_complete(self, table: str, batch_id: int) -> bool:
        return filesystem.exists(
            self.spark, f"{self.path}/{table}/batch_id={batch_id}/_SUCCESS"
        )

    def _write(self, versions_df: DataFrame, table: str, batch_id: int) -> None:
        if not self._is_complete(table, batch_id):
            resolved_df = self.resolve(versions_df).select(*self.schema.names)
            append_batch(resolved_df, f"{self.path}/{table}", batch_id)
