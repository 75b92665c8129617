"""Build the advisors' call list of policies that are about to expire."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    collect_list,
    datediff,
    size,
    sort_array,
    struct,
    when,
)

from primaledger.functions.money import money_sum, round_money
from primaledger.operators.cleaning import has_policy
from primaledger.operators.filters import filter_without_pushdown
from primaledger.plans.policies.premiums import (
    POLICY_KEY_COLUMNS,
    TERM_MONTHS,
    get_premium_records,
)
from primaledger.sources.tables import read_ledger

AS_OF = date(2024, 12, 31)
NOTICE = timedelta(days=60)
# A policy may be renewed up to twelve weeks before its term ends.
EARLIEST_RENEWAL_DAYS = 280


def find_policies_due_for_renewal(
    premiums: DataFrame, as_of: date, notice: timedelta = NOTICE
) -> DataFrame:
    """Return policies in force on `as_of` whose `due_on` date falls within the notice period.

    Records do not distinguish new terms from mid-term adjustments. A charge is assumed to start a
    new term if it is late enough to be a renewal, regardless of amount, or if it exceeds the current
    term's initial premium, which an adjustment would not. Fully refunded terms count as cancelled.
    """
    premium = col("net_premium")
    charge = when(premium > 0, struct("net_premium", "advisor", "client"))
    daily_premiums = (
        filter_without_pushdown(premiums, has_policy() & (col("issued_on") <= as_of))
        .groupBy(*POLICY_KEY_COLUMNS, "issued_on")
        .agg(F.max(charge).alias("charge"), money_sum("net_premium").alias("balance"))
    )
    # The collected array is bounded at one element per date, regardless of the record count.
    history = sort_array(collect_list(struct("issued_on", "charge", "balance")))
    term = aggregate(F.slice(history, 2, size(history)), history[0], _update_term)
    due_on = add_months("term.issued_on", TERM_MONTHS)
    return (
        daily_premiums.groupBy(*POLICY_KEY_COLUMNS)
        .agg(term.alias("term"))
        .filter((round_money(col("term.balance")) > 0) & (due_on > as_of))
        .filter(due_on <= as_of + notice)
        .select(*POLICY_KEY_COLUMNS, due_on.alias("due_on"), "term.charge.*")
        .select(*POLICY_KEY_COLUMNS, "due_on", "advisor", "client", "net_premium")
    )


def _update_term(term: Column, day: Column) -> Column:
    """Start a new term from a daily aggregate, or add its balance to the current term."""
    new_premium = day["charge"]["net_premium"]
    initial_premium = term["charge"]["net_premium"]
    is_renewable = (
        datediff(day["issued_on"], term["issued_on"]) >= EARLIEST_RENEWAL_DAYS
    )
    starts_term = new_premium.isNotNull() & (
        is_renewable | initial_premium.isNull() | (new_premium > initial_premium)
    )
    adjusted_term = term.withField("balance", term["balance"] + day["balance"])
    return when(starts_term, day).otherwise(adjusted_term)


def policies_due_for_renewal(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the ledger's policies expiring in the 60 days after `as_of`, with client and advisor."""
    return find_policies_due_for_renewal(
        get_premium_records(read_ledger(spark, data_dir)), as_of
    )
