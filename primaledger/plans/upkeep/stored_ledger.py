"""A ledger table maintained by upserting the latest record versions from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from primaledger.operators.cleaning import cast_to_ledger_types
from primaledger.operators.joins import lookup
from primaledger.operators.versions import (
    id_partition,
    latest_versions,
    extract_record_versions,
)
from primaledger.schema import LEDGER_SCHEMA, RECORD_COLUMNS
from primaledger.sources.merge_table import MergeTable
from primaledger.sources.messages import decode
from primaledger.sources.tables import archived_topic, read_ledger
from primaledger.workspace import materialize, new_working_folder

_SCHEMA = StructType([*LEDGER_SCHEMA, StructField("action", StringType())])


def open_ledger_table(spark: SparkSession, path: str) -> MergeTable:
    """Open the ledger table; a row's last `action` is "kept" (loaded), "updated" or "inserted"."""
    return MergeTable(spark, path, _SCHEMA, id_partition())


def load_records(table: MergeTable, records: DataFrame, batch_name: str) -> bool:
    """Append typed records unchanged, unless `batch_name` has already been applied."""
    return table.merge(
        records.withColumn("action", lit("kept")), DataFrame.unionByName, batch_name
    )


def merge_messages(table: MergeTable, messages: DataFrame, batch_name: str) -> bool:
    """Upsert the latest decoded message per id, replacing all existing rows with that id.

    This is a no-op if `batch_name` has already been applied.
    """
    latest = cast_to_ledger_types(
        latest_versions(extract_record_versions(messages)).select(*RECORD_COLUMNS)
    )
    return table.merge(materialize(latest), _upsert, batch_name)


def _upsert(stored: DataFrame, latest: DataFrame) -> DataFrame:
    incoming_ids = latest.select("income_id", lit(True).alias("replaced"))
    unchanged = lookup(stored, incoming_ids, ["income_id"]).filter(
        col("replaced").isNull()
    )
    existing_ids = (
        stored.select("income_id").distinct().withColumn("action", lit("updated"))
    )
    upserts = latest.join(existing_ids, "income_id", "left").fillna(
        {"action": "inserted"}
    )
    return unchanged.drop("replaced").unionByName(upserts)


def merge_messages_into_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger, merge the archived topic into it, and return all its rows."""
    table = open_ledger_table(spark, new_working_folder(spark, "ledger"))
    load_records(table, read_ledger(spark, data_dir), "ledger")
    merge_messages(table, decode(archived_topic(data_dir).read(spark)), "topic")
    return table.read()
