"""Test batch replay, compaction and crash recovery for the keyed Parquet change log."""

from functools import partial

import pytest
from pyspark.sql.types import StructType

from primaledger.operators.versions import keep_greatest
from primaledger.streaming.change_log import ChangeLog
from tests.comparison import assert_same_rows

SCHEMA = "key string, version bigint"


def make_change_log(spark, path, **options) -> ChangeLog:
    keep_latest = partial(keep_greatest, keys=["key"], order=["version"])
    return ChangeLog(
        spark, str(path), StructType.fromDDL(SCHEMA), keep_latest, **options
    )


def append(log: ChangeLog, batch_id: int, *rows: tuple[str, int]) -> None:
    log.append(log.spark.createDataFrame(list(rows), SCHEMA), batch_id)


def test_deduplicated_batches_are_readable_as_plain_parquet(spark, tmp_path):
    log = make_change_log(spark, tmp_path)
    assert log.read().isEmpty()
    append(log, 0, ("a", 2), ("a", 3), ("b", 1))
    for _attempt in range(2):
        append(log, 1, ("a", 1), ("b", 2))
    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    assert_same_rows(changes_df, [("a", 3, 0), ("b", 1, 0), ("a", 1, 1), ("b", 2, 1)])
    assert_same_rows(log.read(), [("a", 3), ("b", 2)])
    assert not list(tmp_path.rglob("*.json"))


def test_compacts_when_changes_exceed_last_snapshot_size(spark, tmp_path):
    log = make_change_log(spark, tmp_path, compact_every=2)
    append(log, 0, ("a", 9), ("b", 0), ("c", 0))
    for batch_id in range(1, 7):
        append(log, batch_id, ("b", batch_id))
    snapshots = sorted(path.name for path in (tmp_path / "snapshots").iterdir())
    assert snapshots == ["batch_id=1", "batch_id=5"]
    # Corrupt the files superseded by the latest snapshot so that reading them would fail.
    for file in tmp_path.glob("*/batch_id=[0-4]/*.parquet"):
        file.write_bytes(b"damaged on purpose")
    assert_same_rows(log.read(), [("a", 9), ("b", 6), ("c", 0)])


def test_incomplete_snapshot_is_ignored_and_rewritten(spark, tmp_path):
    log = make_change_log(spark, tmp_path, compact_every=2)
    append(log, 0, ("a", 1))
    snapshot_dir = tmp_path / "snapshots" / "batch_id=1"
    snapshot_dir.mkdir(parents=True)
    # Simulate a partial write left by a crash.
    (snapshot_dir / "part-0.parquet").write_bytes(b"cut off")
    assert_same_rows(log.read(), [("a", 1)])
    append(log, 1, ("b", 1))
    assert (snapshot_dir / "_SUCCESS").exists()
    assert_same_rows(log.read(), [("a", 1), ("b", 1)])


def test_rejects_legacy_table_layout(spark, tmp_path):
    (tmp_path / "run-0").mkdir()
    with pytest.raises(ValueError, match="older layout"):
        make_change_log(spark, tmp_path)
