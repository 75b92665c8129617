"""Imputation of missing or zero amounts.

The gross amount is premium plus expenses, times a tax factor that depends on the product. The
product is not recorded, but the insurer and tariff type act as a proxy for it: flat, tax-free
tariffs have round premiums and no fee. The model is the median factor of each such segment. Unlike
a least-squares fit, the median is robust to outliers caused by a missing decimal point.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from primaledger.functions.numbers import is_finite
from primaledger.functions.text import keep_characters
from primaledger.operators.joins import lookup
from primaledger.operators.percentiles import (
    distribution,
    exact_percentiles,
    percentile,
)
from primaledger.plans.models.splits import TEST, TEST_YEAR, TRAIN, split
from primaledger.sources.tables import read_ledger
from primaledger.sources.views import show_preview
from primaledger.workspace import materialize

# Segments with fewer training rows fall back to the tariff's factor across all insurers.
MIN_SEGMENT_ROWS = 5
# Amounts are rounded to cents, so any further decimals of the factor are rounding noise.
_FACTOR_DECIMALS = 6


def estimate_amounts(ledger: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Return `split`, `predicted_amount` and `baseline_amount` for each row with a valid premium.

    A valid premium is finite and non-zero. The baseline uses the median factor of all training rows.
    """
    features = ledger.filter(_is_finite_nonzero(col("net_premium"))).select(
        "income_id",
        "net_premium",
        "amount",
        split(_is_finite_nonzero(col("amount")), test_year).alias("split"),
        (col("net_premium") + _fee_or_default(0.0)).alias("base"),
        _tariff().alias("tariff"),
        coalesce(keep_characters(col("insurer")), lit("")).alias("insurer"),
    )
    ratio = try_divide("amount", "base")
    train = features.filter((col("split") == TRAIN) & is_finite(ratio))
    observed_factors = materialize(
        train.select("insurer", "tariff", ratio.alias("factor"))
    )
    factors = _compute_median_factors(observed_factors)
    median = (
        exact_percentiles(observed_factors, "factor", {"median": 0.5}).first().median
    )
    global_factor = 1.0 if median is None else median

    # Safe to collect: at most six factors have a null insurer, one per tariff.
    tariff_factors = {
        row.tariff: row.factor for row in factors.filter(isnull("insurer")).collect()
    }
    tariff_fallbacks = [
        when(col("tariff") == tariff, factor)
        for tariff, factor in tariff_factors.items()
    ]
    insurer_factors = factors.filter(
        isnotnull("insurer") & (col("n") >= MIN_SEGMENT_ROWS)
    )
    factor = coalesce("factor", *tariff_fallbacks, lit(global_factor))
    return lookup(features, insurer_factors, ["insurer", "tariff"]).select(
        "income_id",
        "net_premium",
        "amount",
        "split",
        (col("base") * factor).alias("predicted_amount"),
        (col("base") * global_factor).alias("baseline_amount"),
    )


def evaluate_amount_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline on the test set."""

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - col("amount")))

    return estimates.filter(col("split") == TEST).agg(
        count("*").alias("n_test"),
        mean_absolute_error("predicted_amount").alias("model_error"),
        mean_absolute_error("baseline_amount").alias("baseline_error"),
    )


def _is_finite_nonzero(amount: Column) -> Column:
    return is_finite(amount) & (amount != 0)


def _fee_or_default(default: float | None) -> Column:
    return when(is_finite(col("expenses")), col("expenses")).otherwise(default)


def _tariff() -> Column:
    fee = _fee_or_default(None)
    fee_type = when(fee == 0, "no fee").when(fee != 0, "fee").otherwise("unknown fee")
    premium_type = when(col("net_premium") % 100 == 0, "round").otherwise("uneven")
    return concat_ws(", ", premium_type, fee_type)


def _compute_median_factors(observed_factors: DataFrame) -> DataFrame:
    """Compute the row count `n` and median `factor` per insurer and tariff.

    Rows with a null insurer hold the rollup across all insurers.
    """
    keys = ["insurer", "tariff"]
    all_insurers = lit(None).cast("string").alias("insurer")
    segments = inline(array(struct(*keys), struct(all_insurers, "tariff")))
    factor = F.round("factor", _FACTOR_DECIMALS).alias("factor")
    return materialize(
        distribution(observed_factors.select(factor, segments), "factor", keys)
        .groupBy(keys)
        .agg(F.max("overall_values").alias("n"), percentile(0.5).alias("factor"))
    )


def impute_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount of each ledger row with a premium and show the error on the test year."""
    estimates = estimate_amounts(read_ledger(spark, data_dir))
    show_preview(
        "Mean absolute error on the test year", evaluate_amount_estimates(estimates)
    )
    return estimates.drop("baseline_amount")
