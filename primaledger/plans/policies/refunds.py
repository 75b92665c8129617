"""Validate refunds against each policy's charge history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, some, unix_date, when

from primaledger.functions.money import money_sum, round_money
from primaledger.operators.cleaning import has_policy
from primaledger.operators.joins import lookup
from primaledger.plans.policies.premiums import POLICY_KEY_COLUMNS, get_premium_records
from primaledger.sources.tables import read_ledger
from primaledger.workspace import materialize

# Maximum number of days between the first and last day of a term.
_TERM_DAYS = 365


def audit_refunds(premiums: DataFrame) -> DataFrame:
    """Return each `refund` with its policy's last charge date and trailing-year `charged` total.

    `status` is the first that applies: "untraceable" (no policy or issue date), "never_charged",
    "expired" (last charged over a year earlier), "excessive" (refund exceeds charges), or "ok".
    """
    premiums = materialize(
        premiums.select("income_id", *POLICY_KEY_COLUMNS, "issued_on", "net_premium")
    )
    refund = col("refund")
    charged = col("charged")
    refunds = premiums.filter(col("net_premium") < 0).select(
        "income_id",
        *POLICY_KEY_COLUMNS,
        "issued_on",
        (-col("net_premium")).alias("refund")
    )
    traced_status = (
        when(col("last_charged_on").isNull(), "never_charged")
        .when(charged.isNull(), "expired")
        .when(round_money(refund) > round_money(charged), "excessive")
        .otherwise("ok")
    )
    is_traceable = has_policy() & col("issued_on").isNotNull()
    charge_history = _charges_before_refunds(premiums.filter(is_traceable), refunds)
    return lookup(
        refunds, charge_history, [*POLICY_KEY_COLUMNS, "issued_on"]
    ).withColumn("status", when(is_traceable, traced_status).otherwise("untraceable"))


def _charges_before_refunds(premiums: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute the last charge date and trailing-year charges per policy and refund date.

    Records are pre-aggregated by day, which limits each window partition to one row per date.
    """
    premium = col("net_premium")
    refunded_policies = refunds.select(
        *POLICY_KEY_COLUMNS, lit(True).alias("is_refunded")
    ).distinct()
    daily_charges = (
        lookup(premiums, refunded_policies, POLICY_KEY_COLUMNS)
        .filter("is_refunded")
        .withColumn("charge", when(premium > 0, premium))
        .groupBy(*POLICY_KEY_COLUMNS, "issued_on")
        .agg(money_sum("charge").alias("charge"), some(premium < 0).alias("has_refund"))
    )
    policy_window = Window.partitionBy(*POLICY_KEY_COLUMNS).orderBy("day")
    charged_on = when(col("charge").isNotNull(), col("issued_on"))
    return (
        daily_charges.withColumn("day", unix_date("issued_on"))
        .withColumns(
            {
                "last_charged_on": F.max(charged_on).over(policy_window),
                "charged": money_sum(
                    "charge", over=policy_window.rangeBetween(-_TERM_DAYS, 0)
                ),
            }
        )
        .filter("has_refund")
        .select(*POLICY_KEY_COLUMNS, "issued_on", "last_charged_on", "charged")
    )


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger's refunds, flagging those not covered by earlier charges on the policy."""
    return audit_refunds(get_premium_records(read_ledger(spark, data_dir)))
