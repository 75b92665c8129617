"""Audit the stored ledger for unparseable dates, name collisions, duplicate IDs and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, struct, when

from primaledger.functions.dates import parse_date
from primaledger.functions.numbers import is_finite
from primaledger.functions.text import empty_to_null, keep_characters
from primaledger.operators.cleaning import clean_enriched
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.joins import lookup
from primaledger.operators.percentiles import exact_percentiles
from primaledger.operators.summaries import count_by
from primaledger.schema import DATE_COLUMNS, RECORD_COLUMNS
from primaledger.sources.tables import read_ledger

# Amounts this close to an outlier bound are treated as equal to it, to absorb floating-point error.
_OUTLIER_BOUND_TOLERANCE = 0.001


def audit_dates(ledger: DataFrame) -> DataFrame:
    """Count padded, unpadded, missing and invalid dates per advisor and date column."""
    raw_date = col("cell")
    date_status = (
        when(parse_date(raw_date, padded=True).isNotNull(), "padded")
        .when(parse_date(raw_date).isNotNull(), "unpadded")
        .when(empty_to_null(raw_date).isNull(), "missing")
        .otherwise("invalid")
    )
    counts = [
        count_if(col("kind") == status).alias(f"n_{status}")
        for status in ("padded", "unpadded", "missing", "invalid")
    ]
    unpivoted = ledger.unpivot("advisor", list(DATE_COLUMNS), "column_name", "cell")
    return (
        unpivoted.withColumn("kind", date_status)
        .groupBy("advisor", "column_name")
        .agg(*counts)
    )


def audit_merged_names(ledger: DataFrame) -> DataFrame:
    """Find cleaned client and insurer names that have more than one raw spelling."""
    names = ledger.unpivot(
        [], ["client", "insurer"], "column_name", "spelling"
    ).dropna()
    return (
        count_by(names, ["column_name", "spelling"])
        .groupBy("column_name", keep_characters(col("spelling")).alias("cleaned"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n").alias("n"),
            F.min(struct(-col("n"), "spelling"))["spelling"].alias("commonest"),
        )
        .filter(col("n_spellings") > 1)
    )


def audit_duplicate_ids(ledger: DataFrame) -> DataFrame:
    """Find duplicate IDs, with their number of distinct versions and the columns that differ."""

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    # Counting scans only the ID column; full rows are compared only for duplicate IDs.
    id_counts = count_by(ledger.dropna(subset="income_id"), ["income_id"])
    duplicates = lookup(ledger, id_counts.filter(col("n") > 1), ["income_id"]).dropna(
        subset="n"
    )
    fields = [name for name in RECORD_COLUMNS if name != "income_id"]
    return (
        duplicates.distinct()
        .groupBy("income_id", "n")
        .agg(
            count("*").alias("n_versions"),
            concat_ws(",", *(when(has_conflict(name), name) for name in fields)).alias(
                "differing"
            ),
        )
    )


def find_outliers(records: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find amounts over `iqr_multiplier` interquartile ranges outside their insurer's quartiles."""
    amount = col("amount")
    q1 = col("q1")
    q3 = col("q3")
    amounts = filter_without_pushdown(records, is_finite(amount)).select(
        "income_id", "insurer", "amount"
    )
    quartiles = exact_percentiles(
        amounts, "amount", {"q1": 0.25, "q3": 0.75}, ["insurer"]
    )
    threshold = (q3 - q1) * iqr_multiplier + _OUTLIER_BOUND_TOLERANCE
    side = when(q1 - amount > threshold, "low").when(amount - q3 > threshold, "high")
    return (
        lookup(amounts, quartiles, ["insurer"])
        .withColumn("side", side)
        .dropna(subset="side")
    )


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which advisors enter dates that fail parsing in enriched or both cleaning profiles."""
    return audit_dates(read_ledger(spark, data_dir))


def name_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ledger names that collide after unsupported characters are stripped."""
    return audit_merged_names(read_ledger(spark, data_dir))


def duplicate_income_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate income IDs, distinguishing exact duplicates from conflicting versions."""
    return audit_duplicate_ids(read_ledger(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier amounts per insurer, such as those caused by a missing decimal point."""
    return find_outliers(clean_enriched(read_ledger(spark, data_dir)))
