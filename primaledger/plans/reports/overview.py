"""Exploratory ledger reports: column statistics, insurers, payment methods and months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first

from primaledger.operators.cleaning import clean_basic, clean_enriched
from primaledger.operators.ranking import (
    order_by_measure_desc,
    with_place,
    with_group_row_number,
)
from primaledger.operators.summaries import count_by, describe, share_by, total_by
from primaledger.sources.tables import read_ledger
from primaledger.sources.views import show_preview
from primaledger.workspace import materialize


def rank_insurers(records: DataFrame) -> DataFrame:
    """Rank insurers by record count as `place`. Names are free text, so cardinality may be high."""
    return with_place(
        materialize(count_by(records, ["insurer"])),
        order_by_measure_desc("n", "insurer"),
    )


def count_records_by_month(records: DataFrame) -> DataFrame:
    """Count basic-cleaned records per `year_month`, numbered chronologically with nulls first."""
    order = [asc_nulls_first("year_month")]
    return with_group_row_number(count_by(records, ["year_month"]), order).orderBy(
        "place"
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev and range of numeric and string columns after basic cleaning."""
    return describe(clean_basic(read_ledger(spark, data_dir)))


def count_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all raw insurer names by record count and preview the top ten."""
    ranking = rank_insurers(read_ledger(spark, data_dir))
    show_preview("Insurers with most records", ranking.orderBy("place"), 10)
    return ranking


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per registration month, chronologically, and preview the first ten months."""
    monthly_counts = materialize(
        count_records_by_month(clean_basic(read_ledger(spark, data_dir)))
    )
    show_preview("Records in the first months", monthly_counts.orderBy("place"), 10)
    return monthly_counts


def amount_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per payment method, with credit variants normalized to a single value."""
    return total_by(clean_basic(read_ledger(spark, data_dir)), ["payment_method"])


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, total amount and percentage of records per raw payment method."""
    return share_by(clean_enriched(read_ledger(spark, data_dir)), ["payment_method"])
