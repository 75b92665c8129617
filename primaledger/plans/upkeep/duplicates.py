"""Ledger deduplication by `income_id`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from primaledger.functions.dates import parse_date
from primaledger.operators.versions import keep_greatest
from primaledger.sources.parquet import replace_table
from primaledger.sources.tables import read_ledger
from primaledger.workspace import new_working_folder


def deduplicate_by_id(ledger: DataFrame) -> DataFrame:
    """Keep the latest registered row per id, breaking ties by the greatest values in column order.

    Rows with a null id have no key to match on, so only their exact duplicates are dropped.
    """
    fallback_key = when(col("income_id").isNull(), struct(*ledger.columns))
    registered_on = parse_date(col("registered_on"))
    return keep_greatest(ledger, ["income_id", fallback_key], [registered_on])


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated ledger, so duplicates do not inflate reports."""
    return replace_table(
        deduplicate_by_id(read_ledger(spark, data_dir)),
        new_working_folder(spark, "deduped"),
    )
