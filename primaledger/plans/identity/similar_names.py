"""Fuzzy matching of client names, to find typos or dropped letters that split a client's totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from primaledger.operators.cleaning import clean_enriched, has_client
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.similarity import find_one_edit_pairs
from primaledger.operators.summaries import count_by
from primaledger.sources.tables import read_ledger


def find_similar_names(records: DataFrame) -> DataFrame:
    """Return the pairs of names at Levenshtein distance 1, with the row count of each name."""
    name_counts = count_by(filter_without_pushdown(records, has_client()), ["client"])
    return find_one_edit_pairs(name_counts, "client").select(
        col("a.client").alias("client_a"),
        col("b.client").alias("client_b"),
        col("a.n").alias("n_a"),
        col("b.n").alias("n_b"),
    )


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of stripped client names in the ledger at edit distance 1."""
    return find_similar_names(clean_enriched(read_ledger(spark, data_dir)))
