"""Reports on income by client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from primaledger.functions.dates import calendar_parts
from primaledger.functions.money import round_money, to_scaled_units
from primaledger.operators.cleaning import clean_enriched, has_client
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.ranking import order_by_total_desc, top_k
from primaledger.operators.running import with_running_totals
from primaledger.operators.summaries import row_count, total_amount, total_by
from primaledger.sources.tables import read_ledger


def get_top_clients(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` clients by total. Records without a client are ranked as one group."""
    ranked = top_k(total_by(records, ["client"]), order_by_total_desc("client"), k)
    return ranked.select("place", "client", "total")


def get_top_clients_per_insurer(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` named clients by total for each insurer and year."""
    totals = (
        filter_without_pushdown(
            records, has_client() & isnotnull("registered_on") & isnotnull("amount")
        )
        .groupBy("insurer", *calendar_parts("registered_on", "year"), "client")
        .agg(row_count(), total_amount())
    )
    ranked = top_k(totals, order_by_total_desc("client"), k, within=["insurer", "year"])
    return ranked.select("insurer", "year", "place", "client", "n", "total")


def compute_concentration_curve(records: DataFrame) -> DataFrame:
    """Rank named clients with a positive total, adding individual and cumulative income shares."""
    total = col("total")
    client_records = filter_without_pushdown(records, has_client())
    totals = total_by(client_records, ["client"]).filter(round_money(total) > 0)
    measures = {"clients": lit(1), "income": to_scaled_units(total)}
    return with_running_totals(totals, order_by_total_desc("client"), measures).select(
        "client",
        "total",
        col("running_clients").alias("place"),
        (to_scaled_units(total) / col("overall_income")).alias("share"),
        (col("running_income") / col("overall_income")).alias("cumulative_share"),
    )


def amount_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total ledger amount per client, grouped by cleaned name."""
    return total_by(clean_enriched(read_ledger(spark, data_dir)), ["client"])


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's top ten clients by total amount."""
    return get_top_clients(clean_enriched(read_ledger(spark, data_dir)))


def top_clients_per_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's top ten clients for each insurer and year."""
    return get_top_clients_per_insurer(clean_enriched(read_ledger(spark, data_dir)))


def client_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated the ledger's income is across clients."""
    return compute_concentration_curve(clean_enriched(read_ledger(spark, data_dir)))
