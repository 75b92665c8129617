"""Groups of client names linked by shared policies, such as spelling variants and later holders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from primaledger.functions.money import money_sum
from primaledger.operators.cleaning import clean_enriched, has_client, has_policy
from primaledger.operators.components import connected_components
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.joins import lookup
from primaledger.operators.summaries import total_by
from primaledger.sources.tables import read_ledger
from primaledger.workspace import materialize


def link_clients(records: DataFrame) -> DataFrame:
    """Return each named client with the name, size and total amount of its group.

    Each group is a connected component, named after the client name that sorts first.
    """
    policy = when(has_policy(), struct("insurer", "policy_no")).alias("policy")
    client_policies = materialize(
        total_by(filter_without_pushdown(records, has_client()), ["client", policy])
    )
    components = connected_components(
        _build_policy_edges(client_policies)
    ).withColumnRenamed("node", "client")
    clients = materialize(
        client_policies.groupBy("client")
        .agg(money_sum("total").alias("total"))
        .join(components, "client", "left")
    )

    is_linked = col("component").isNotNull()
    linked = clients.filter(is_linked)
    groups = linked.groupBy("component").agg(
        F.min("client").alias("group_name"),
        count("*").alias("group_size"),
        money_sum("total").alias("group_total"),
    )
    singletons = clients.filter(~is_linked).select("client", "client", lit(1), "total")
    return (
        lookup(linked, groups, ["component"])
        .drop("component", "total")
        .union(singletons)
    )


def _build_policy_edges(client_policies: DataFrame) -> DataFrame:
    """Build an edge from each holder of a policy to the one that sorts first.

    This connects all holders without generating every pair.
    """
    holders = client_policies.select("policy", col("client").alias("a")).dropna()
    first_holders = (
        holders.groupBy("policy")
        .agg(F.min("a").alias("b"), count("*").alias("n_holders"))
        .filter(col("n_holders") > 1)
    )
    return lookup(holders, first_holders, ["policy"]).select("a", "b").dropna()


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ledger's stripped client names that are transitively linked by shared policies."""
    return link_clients(clean_enriched(read_ledger(spark, data_dir)))
