"""Validate a raw delivery before cleaning silently converts invalid values to null."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from primaledger.functions.dates import parse_date
from primaledger.functions.numbers import parse_integer, parse_number
from primaledger.functions.text import has_non_ascii, is_not_blank
from primaledger.operators.cleaning import (
    clean_basic,
    clean_enriched,
    conform_to_message_schema,
    repair_raw_values,
    cast_to_ledger_types,
)
from primaledger.operators.summaries import mean_amount, row_count, total_amount
from primaledger.schema import DATE_COLUMNS, MONEY_COLUMNS, RECORD_COLUMNS
from primaledger.sources.parquet import replace_table
from primaledger.sources.tables import read_delivery
from primaledger.workspace import new_working_folder

_PARSERS = (
    {"income_id": parse_integer}
    | dict.fromkeys(DATE_COLUMNS, parse_date)
    | dict.fromkeys(MONEY_COLUMNS, parse_number)
)
_REQUIRED = ("income_id",)
_REPAIR_TYPE = "struct<column_name: string, cell: string, repaired: string>"


def failed_checks() -> Column:
    """Return comma-separated `bad_<column>` codes for malformed or missing required values."""

    def is_invalid(name: str) -> Column:
        is_unparseable = _PARSERS[name](col(name)).isNull()
        return (
            is_unparseable
            if name in _REQUIRED
            else is_not_blank(col(name)) & is_unparseable
        )

    return concat_ws(",", *(when(is_invalid(name), f"bad_{name}") for name in _PARSERS))


def quarantine(raw_df: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the `accepted` and `quarantine` tables in `output_dir` and return them in order.

    Accepted rows are typed, including dates. Rejected rows keep their raw values and get a
    `reasons` column.
    """
    validated = raw_df.withColumn("reasons", failed_checks())
    is_valid = col("reasons") == ""
    typed_df = cast_to_ledger_types(
        validated.filter(is_valid).drop("reasons")
    ).withColumns({name: parse_date(col(name)) for name in DATE_COLUMNS})
    return (
        replace_table(typed_df, f"{output_dir}/accepted"),
        replace_table(validated.filter(~is_valid), f"{output_dir}/quarantine"),
    )


def list_repairs(raw_df: DataFrame) -> DataFrame:
    """List each raw `cell` that `repair_raw_values` changes into a parseable `repaired` value."""

    def build_repair_struct(name: str) -> Column:
        original = col("original")[name]
        repaired = col(name)
        return when(
            (original != repaired) & _PARSERS[name](repaired).isNotNull(),
            struct(lit(name), original, repaired).cast(_REPAIR_TYPE),
        )

    df = repair_raw_values(raw_df.withColumn("original", struct(*_PARSERS)))
    return df.select(
        "row_no", inline(array_compact(array(*map(build_repair_struct, _PARSERS))))
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count the null, blank, unparseable, non-ASCII and distinct values in each record column.

    Values are pre-aggregated so that each distinct value is validated only once.
    """
    name, value = col("column_name"), col("value")
    counts = raw_df.unpivot([], list(RECORD_COLUMNS), "column_name", "value")
    counts = counts.groupBy("column_name", "value").agg(row_count())
    # Zero-count rows ensure that every column appears in the profile, even for an empty delivery.
    zero_counts = raw_df.sparkSession.range(1).select(
        explode(lit(list(RECORD_COLUMNS))), lit(None), lit(0)
    )
    is_unparseable = coalesce(
        *(
            when(name == column, parse(value).isNull())
            for column, parse in _PARSERS.items()
        )
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            count_where(value.isNull()).alias("n_null"),
            count_where(value.isNotNull() & ~is_not_blank(value)).alias("n_blank"),
            count_where(is_not_blank(value) & is_unparseable).alias("n_invalid"),
            count_where(has_non_ascii(value)).alias("n_non_ascii"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
        )
    )


def compare_cleanings(raw_df: DataFrame) -> DataFrame:
    """Compute summary metrics for a delivery under each of the three cleaning profiles."""

    def compute_metrics(profile: str, records: DataFrame, n_dated: Column) -> DataFrame:
        return records.agg(
            lit(profile).alias("profile"),
            row_count(),
            n_dated.cast("bigint").alias("n_dated"),
            count("amount").alias("n_amounts"),
            total_amount(),
            mean_amount(),
            count_distinct("client").alias("n_clients"),
            count_distinct("insurer").alias("n_insurers"),
            count_distinct("payment_method").alias("n_methods"),
        )

    typed_df = cast_to_ledger_types(raw_df)
    profile_metrics = [
        compute_metrics("basic", clean_basic(typed_df), count("registered_on")),
        compute_metrics("enriched", clean_enriched(typed_df), count("registered_on")),
        compute_metrics("wire", conform_to_message_schema(raw_df), lit(None)),
    ]
    return reduce(DataFrame.union, profile_metrics)


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivery into accepted and quarantined rows, and return each row's status."""
    accepted, rejected = quarantine(
        read_delivery(spark, data_dir), new_working_folder(spark, "validated")
    )
    passed = accepted.select(
        "row_no", lit(True).alias("accepted"), lit("").alias("reasons")
    )
    return passed.union(rejected.select("row_no", lit(False), "reasons"))


def repairable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List repairs for the delivery's IDs, dates and amounts that cleaning would set to null."""
    return list_repairs(read_delivery(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and validity of each column in the delivery."""
    return profile_columns(read_delivery(spark, data_dir))


def compare_cleaning_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaning profiles to explain why the basic, enriched and stream reports differ."""
    return compare_cleanings(read_delivery(spark, data_dir))
