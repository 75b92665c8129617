"""Detect gaps in the income ID sequence: entries that were voided or never reached the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    coalesce,
    col,
    expr,
    get,
    getbit,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    transform,
)

from primaledger.operators.running import with_preceding_max
from primaledger.sources.tables import read_ledger


def find_id_gaps(ledger: DataFrame) -> DataFrame:
    """Return each gap between existing IDs as a range from `first_missing` to `last_missing`.

    IDs are mostly consecutive, so each task first packs them into 64-bit bitmaps, one bit per ID.
    Only the bitmaps are shuffled and sorted.
    """
    bitmaps = (
        ledger.dropna(subset="income_id")
        .groupBy(shiftright("income_id", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(income_id & 63))")).alias("bits"))
    )
    set_bits = F.filter(sequence(lit(0), lit(63)), lambda bit: getbit("bits", bit) == 1)
    used_ids = transform(set_bits, lambda bit: shiftleft("word", 6) + bit)
    ordered = with_preceding_max(
        bitmaps.withColumn("last", array_max(used_ids)), "last", "word"
    )

    prev_id = coalesce(get("used", col("index") - 1), "earlier_maximum")
    return (
        ordered.withColumn("used", used_ids)
        .select("used", "earlier_maximum", posexplode("used").alias("index", "after"))
        .filter(prev_id + 1 < col("after"))
        .select(
            (prev_id + 1).alias("first_missing"),
            (col("after") - 1).alias("last_missing"),
        )
    )


def missing_income_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the income ID ranges missing from the ledger, for the offices to investigate."""
    return find_id_gaps(read_ledger(spark, data_dir))
