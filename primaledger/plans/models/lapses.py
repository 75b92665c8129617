"""Predict next-year renewal probability so that advisors can call before a policy lapses.

The additive model starts from the global renewal rate, then adds a policy profile effect followed
by an insurer effect. Each effect is the group's mean residual, shrunk towards zero for small
samples so that rare profiles and small insurers do not cause overfitting.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    month,
    some,
    when,
)

from primaledger.functions.dates import parse_date
from primaledger.operators.cleaning import has_policy
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.joins import lookup
from primaledger.plans.models.splits import TEST, TRAIN
from primaledger.plans.policies.premiums import POLICY_KEY_COLUMNS, with_policy_keys
from primaledger.sources.tables import read_ledger
from primaledger.sources.views import show_preview
from primaledger.workspace import materialize

FIRST_YEAR, CURRENT_YEAR = 2019, 2024
CURRENT_SPLIT = "current"
# Smoothing strength: the number of zero-residual pseudo-observations added to each group.
PRIOR_ROWS = 50


def build_policy_years(
    ledger: DataFrame, first_year: int = FIRST_YEAR, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Build one row per policy and issue `year`, with its `split`, `profile` and `renewed` label.

    The year before `current_year` is the test set. To avoid leakage, a profile uses no data from
    later years. It combines how many of the previous two years had an issue, a refund flag and the
    first issue month.
    """
    year = col("year")
    records = with_policy_keys(ledger, ledger).withColumn(
        "day", parse_date(col("issued_on"))
    )
    policy_window = Window.partitionBy(*POLICY_KEY_COLUMNS).orderBy("year")
    years_held = count("*").over(policy_window.rangeBetween(-2, -1))
    is_renewed = count("*").over(policy_window.rangeBetween(1, 1)) > 0
    has_refund = coalesce(some(col("net_premium") < 0), lit(False))
    split = when(year == current_year, CURRENT_SPLIT).when(
        year == current_year - 1, TEST
    )
    return (
        filter_without_pushdown(
            records, has_policy() & F.year("day").between(first_year, current_year)
        )
        .groupBy(*POLICY_KEY_COLUMNS, F.year("day").alias("year"))
        .agg(has_refund.alias("refunded"), month(F.min("day")).alias("month"))
        .select(
            *POLICY_KEY_COLUMNS,
            "year",
            split.otherwise(TRAIN).alias("split"),
            when(year < current_year, is_renewed).alias("renewed"),
            concat_ws("/", years_held, "refunded", "month").alias("profile"),
        )
    )


def estimate_renewals(policy_years: DataFrame) -> DataFrame:
    """Add the predicted `probability` and a `baseline`, the insurer's training renewal rate."""
    policy_years = materialize(policy_years)
    is_train = col("split") == TRAIN
    label = col("renewed").cast("double")
    global_rate = (
        policy_years.filter(is_train).agg(coalesce(avg(label), lit(0.5))).first()[0]
    )
    effect = (F.sum(label - col("probability")) / (count("*") + PRIOR_ROWS)).alias(
        "effect"
    )
    adjusted = col("probability") + coalesce("effect", lit(0.0))
    clipped = least(greatest(adjusted, lit(0.0)), lit(1.0))

    scored = policy_years.withColumn("probability", lit(global_rate))
    for key in ("profile", "insurer"):
        effects = scored.filter(is_train).groupBy(key).agg(effect)
        scored = (
            lookup(scored, effects, [key])
            .withColumn("probability", clipped)
            .drop("effect")
        )
    rates = (
        policy_years.filter(is_train)
        .groupBy("insurer")
        .agg(avg(label).alias("baseline"))
    )
    return lookup(scored, rates, ["insurer"]).fillna({"baseline": global_rate})


def evaluate_renewal_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and the baseline on the test set."""

    def mean_squared_error(prediction_col: str) -> Column:
        return avg((col(prediction_col) - col("renewed").cast("double")) ** 2)

    return estimates.filter(col("split") == TEST).agg(
        count("*").alias("n_test"),
        mean_squared_error("probability").alias("model_error"),
        mean_squared_error("baseline").alias("baseline_error"),
    )


def predict_policy_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the renewal probability per policy and year, and show the test-year error."""
    estimates = estimate_renewals(build_policy_years(read_ledger(spark, data_dir)))
    show_preview(
        "Mean squared error on the test year", evaluate_renewal_estimates(estimates)
    )
    return estimates.drop("profile", "baseline")
