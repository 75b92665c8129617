"""A monthly summary table updated incrementally per delivery, without rescanning older records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from primaledger.operators.cleaning import clean_enriched, cast_to_ledger_types
from primaledger.operators.summaries import (
    AMOUNT_COLUMNS_DDL,
    PARTIAL_AGG_COLUMNS,
    add_amounts,
)
from primaledger.plans.reports.periods import MONTH_KEYS, summarise_months
from primaledger.sources.merge_table import MergeTable
from primaledger.sources.tables import read_delivery, read_ledger
from primaledger.workspace import new_working_folder, persisted

_SCHEMA_DDL = f"year int, month int, {AMOUNT_COLUMNS_DDL}"


def open_summary_table(spark: SparkSession, path: str) -> MergeTable:
    """Open the summary table. With one row per month, a single partition is enough."""
    return MergeTable(spark, path, StructType.fromDDL(_SCHEMA_DDL), part=lit(0))


def merge_delivery(table: MergeTable, records: DataFrame, batch_name: str) -> bool:
    """Merge enriched records into the summary; return False if `batch_name` was already applied."""

    def merge_aggregates(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return add_amounts(stored.unionByName(changes), MONTH_KEYS)

    with persisted(summarise_months(records)) as changes:
        return table.merge(changes, merge_aggregates, batch_name)


def incremental_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger's monthly summary, merge the delivery into it, and return the result."""
    table = open_summary_table(spark, new_working_folder(spark, "summary"))
    merge_delivery(table, clean_enriched(read_ledger(spark, data_dir)), "ledger")
    merge_delivery(
        table,
        clean_enriched(cast_to_ledger_types(read_delivery(spark, data_dir))),
        "delivery",
    )
    return table.read().drop(*PARTIAL_AGG_COLUMNS)
