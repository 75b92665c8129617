"""A Parquet table with atomic, idempotent, partition-level merges.

Each partition has two directories, `part=<n>/slot=0` and `slot=1`, and a small manifest tracks the
active one. A merge rewrites only the affected partitions into their inactive slots, then commits by
writing a new manifest, also to an inactive slot. A failed merge therefore leaves the table
unchanged and can be retried, even on storage without atomic file replacement, and the table never
uses more than twice its size.

Only one writer may run at a time, and a read must finish before the second merge after it started.
"""

import json
import logging
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from primaledger import filesystem
from primaledger.sources.parquet import create_empty_df

logger = logging.getLogger(__name__)

MAX_PARTITIONS = 4096

# Takes the affected partitions' existing rows and the changes; returns those partitions' new rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass
class _Manifest:
    version: int = 0
    slot_of_part: dict[str, int] = field(default_factory=dict)
    last_sequence_of_source: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class MergeTable:
    """A copy-on-write table partitioned by `part`, a non-null integer expression.

    Partition values are taken modulo `MAX_PARTITIONS`, which bounds the size of the manifest.
    """

    spark: SparkSession
    path: str
    schema: StructType
    part: Column

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        manifest = self._load_manifest()
        return self._read_parts(manifest, manifest.slot_of_part)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction,
        source: str,
        sequence: int = 0,
    ) -> bool:
        """Merge changes from `source`, unless this `sequence` or a later one was already applied.

        `merge_fn` must return at least one row for every affected partition. `changes` is
        evaluated more than once. Return whether the changes were applied.
        """
        manifest = self._load_manifest()
        if manifest.last_sequence_of_source.get(source, -1) >= sequence:
            logger.info("%s already has change %d of %r", self.path, sequence, source)
            return False
        partitions = [
            str(row[0])
            for row in changes.select(self._part_number).distinct().collect()
        ]
        target_slots = {
            partition: 1 - manifest.slot_of_part.get(partition, 1)
            for partition in partitions
        }
        if partitions:
            self._write_parts(
                merge_fn(self._read_parts(manifest, partitions), changes), target_slots
            )
        manifest.slot_of_part.update(target_slots)
        manifest.last_sequence_of_source[source] = sequence
        manifest.version += 1
        path = self._manifest_path(slot=manifest.version % 2)
        filesystem.write_text(self.spark, path, json.dumps(asdict(manifest)))
        return True

    @property
    def _part_number(self) -> Column:
        return pmod(self.part, lit(MAX_PARTITIONS)).alias("part")

    def _manifest_path(self, slot: int) -> str:
        return f"{self.path}/_manifest-{slot}.json"

    def _load_manifest(self) -> _Manifest:
        texts = [
            filesystem.read_text(self.spark, self._manifest_path(slot))
            for slot in (0, 1)
        ]
        manifests = [_Manifest(**json.loads(text)) for text in texts if text]
        return max(
            manifests, key=lambda manifest: manifest.version, default=_Manifest()
        )

    def _read_parts(
        self, manifest: _Manifest, partitions: Collection[str]
    ) -> DataFrame:
        slots = manifest.slot_of_part
        paths = [
            f"{self.path}/part={partition}/slot={slots[partition]}"
            for partition in partitions
            if partition in slots
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write_parts(self, df: DataFrame, target_slots: dict[str, int]) -> None:
        slot_1_partitions = [
            int(partition) for partition, slot in target_slots.items() if slot == 1
        ]
        output_df = df.select(*self.schema.names, self._part_number).withColumn(
            "slot", col("part").isin(slot_1_partitions).cast("int")
        )
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        writer = output_df.hint("rebalance", "part").write.partitionBy("part", "slot")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
