"""Policy renewal and client retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    posexplode,
    some,
)

from primaledger.functions.dates import calendar_parts
from primaledger.functions.money import money_sum
from primaledger.operators.cleaning import clean_enriched, has_client, has_policy
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.summaries import total_by
from primaledger.sources.tables import read_ledger


def compute_renewal_rates(records: DataFrame) -> DataFrame:
    """Compute the share of policies reissued the following year, per insurer and issue year."""
    # Avoid a self-join by emitting each record for its issue year and as a prior-year renewal.
    year = F.year("issued_on")
    exploded_years = posexplode(array(year, year - 1)).alias("years_later", "year")
    policy_years = (
        filter_without_pushdown(records, has_policy() & isnotnull("issued_on"))
        .select("insurer", "policy_no", exploded_years)
        .groupBy("insurer", "policy_no", "year")
        .agg(
            some(col("years_later") == 0).alias("issued"),
            some(col("years_later") == 1).alias("renewed"),
        )
    )
    return (
        policy_years.filter("issued")
        .groupBy("insurer", "year")
        .agg(count("*").alias("n_policies"), count_if("renewed").alias("n_renewed"))
        .withColumn("renewal_rate", col("n_renewed") / col("n_policies"))
    )


def build_retention_cohorts(records: DataFrame) -> DataFrame:
    """Compute yearly client retention by `cohort_year`, the year of first registration."""
    dated = filter_without_pushdown(
        records, has_client() & col("registered_on").isNotNull()
    )
    client_years = total_by(dated, ["client", *calendar_parts("registered_on", "year")])
    cohort_size = F.max("n_clients").over(Window.partitionBy("cohort_year"))
    return (
        client_years.withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("client"))
        )
        .groupBy("cohort_year", "year")
        .agg(count("*").alias("n_clients"), money_sum("total").alias("total"))
        .withColumn("retention", col("n_clients") / cohort_size)
        .select("cohort_year", "year", "n_clients", "retention", "total")
    )


def policy_renewal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly policy renewal rate for each insurer in the ledger."""
    return compute_renewal_rates(clean_enriched(read_ledger(spark, data_dir)))


def client_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly retention and total amount for each client cohort in the ledger."""
    return build_retention_cohorts(clean_enriched(read_ledger(spark, data_dir)))
