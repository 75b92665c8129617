"""Tests that table merges are atomic, idempotent, and rewrite only the affected partitions."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from primaledger import filesystem
from primaledger.operators.cleaning import clean_enriched
from primaledger.plans.upkeep.duplicates import deduplicate_by_id
from primaledger.plans.upkeep.stored_ledger import (
    load_records,
    merge_messages,
    open_ledger_table,
)
from primaledger.plans.upkeep.stored_summary import merge_delivery, open_summary_table
from primaledger.sources.merge_table import MergeTable
from primaledger.sources.messages import decode
from primaledger.sources.tables import archived_topic, read_ledger
from tests.comparison import assert_same_rows, rows_of


@pytest.fixture
def table(spark, tmp_path) -> MergeTable:
    return MergeTable(
        spark, str(tmp_path), spark.range(0).schema, floor(col("id") / 10)
    )


def add(table: MergeTable, ids: range, sequence: int) -> bool:
    return table.merge(
        table.spark.range(ids.start, ids.stop), DataFrame.union, "test", sequence
    )


def stored_ids(table: MergeTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_each_change_is_applied_once(table):
    assert stored_ids(table) == []
    assert all(
        add(table, range(4 * sequence, 4 * sequence + 4), sequence)
        for sequence in range(4)
    )
    assert not add(table, range(12, 16), 3)
    assert not add(table, range(0, 4), 0)
    assert stored_ids(table) == list(range(16))


def test_unaffected_partitions_are_not_rewritten(table):
    add(table, range(0, 15), 0)
    first_partition_paths = set(Path(table.path, "part=0").rglob("*"))
    add(table, range(15, 25), 1)
    assert set(Path(table.path, "part=0").rglob("*")) == first_partition_paths


def test_interrupted_merge_can_be_retried(table, monkeypatch):
    def fail_write(*_):
        raise OSError("made up for the test")

    add(table, range(0, 15), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "write_text", fail_write)
        add(table, range(15, 25), 1)
    assert stored_ids(table) == list(range(15))
    assert add(table, range(15, 25), 1)
    assert stored_ids(table) == list(range(25))


def test_table_recovers_from_manifest_lost_during_replacement(table, monkeypatch):
    def delete_target_and_fail(_spark, _source, target):
        Path(target).unlink()
        raise OSError("made up for the test")

    add(table, range(0, 5), 0)
    add(table, range(5, 15), 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(filesystem, "move_file", delete_target_and_fail)
        add(table, range(15, 25), 2)
    assert stored_ids(table) == list(range(15))
    assert add(table, range(15, 25), 2)
    assert stored_ids(table) == list(range(25))


def test_merge_messages_is_idempotent(spark, awkward_dir, tmp_path):
    ledger = open_ledger_table(spark, str(tmp_path))
    messages_df = decode(archived_topic(str(awkward_dir)).read(spark))
    load_records(ledger, read_ledger(spark, str(awkward_dir)), "opening balance")
    merge_messages(ledger, messages_df, "monday")
    merged_rows = rows_of(ledger.read().drop("action"))
    assert not merge_messages(ledger, messages_df, "monday")
    assert merge_messages(ledger, messages_df, "monday, sent again")
    assert_same_rows(ledger.read().drop("action"), merged_rows)


def test_each_delivery_is_merged_into_summary_once(spark, awkward_dir, tmp_path):
    records_df = clean_enriched(read_ledger(spark, str(awkward_dir)))
    applied = [
        merge_delivery(open_summary_table(spark, str(tmp_path)), records_df, name)
        for name in "aba"
    ]
    assert applied == [True, True, False]
    summary_df = open_summary_table(spark, str(tmp_path)).read()
    assert summary_df.agg(F.sum("n")).first()[0] == 2 * records_df.count()


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduplicated_df = deduplicate_by_id(read_ledger(spark, str(awkward_dir)))
    assert_same_rows(deduplicate_by_id(deduplicated_df), rows_of(deduplicated_df))
