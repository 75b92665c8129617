"""Predict the payment method for records where it is missing.

The features are client, advisor and premium band: clients tend to reuse a method, advisors
influence the choice, and large premiums get financed. The model learns the most frequent method and
a confidence score for each feature value, then predicts from the record's most confident feature.
Confidence is the method's relative frequency for that value, shrunk towards the chance level.
Shrinkage is stronger for smaller samples and less informative features.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log2,
    rint,
    struct,
    try_divide,
    when,
)

from primaledger.functions.text import is_not_blank, recode_containing
from primaledger.operators.cleaning import CREDIT_METHODS, UNSPECIFIED_METHOD
from primaledger.operators.joins import lookup
from primaledger.operators.summaries import count_by
from primaledger.plans.models.splits import TEST, TEST_YEAR, TRAIN, split
from primaledger.sources.tables import read_ledger
from primaledger.sources.views import show_preview
from primaledger.workspace import materialize

_FEATURES = ("advisor", "premium_band", "client")
# A constant feature, used to compute the most frequent method overall and the chance level.
_GLOBAL_FEATURE = "everyone"
_BANDS_PER_DOUBLING = 4


def predict_methods(ledger: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Return the `label`, `split`, `predicted_method` and `baseline_method` for each row.

    The baseline is the advisor's most frequent method, falling back to the most frequent overall.
    """
    premium_band = rint(log2(F.abs("net_premium")) * _BANDS_PER_DOUBLING).cast("string")
    df = ledger.withColumn("label", _label()).withColumns(
        {
            "split": split(col("label").isNotNull(), test_year),
            "premium_band": premium_band,
            _GLOBAL_FEATURE: lit(""),
        }
    )
    value_stats = materialize(_compute_feature_stats(df.filter(col("split") == TRAIN)))
    feature_summary = value_stats.groupBy("clue").agg(
        avg("agreement").alias("agreement"),
        F.max(struct((col("wins") / col("n")).alias("trust"), "method")).alias("best"),
    )
    feature_stats = {row.clue: row for row in feature_summary.collect()}
    agreement = {
        feature: row.agreement or 0.0 for feature, row in feature_stats.items()
    }
    mode_share, global_mode = (
        feature_stats[_GLOBAL_FEATURE].best if feature_stats else (0.0, None)
    )

    for feature in _FEATURES:
        confidence = _posterior_probability(
            agreement.get(feature, 0.0), chance=agreement.get(_GLOBAL_FEATURE, 0.0)
        )
        votes = value_stats.filter(col("clue") == feature).select(
            col("value").alias(feature),
            struct(confidence, "method").alias(f"{feature}_vote"),
        )
        df = lookup(df, votes, [feature])

    default_method = lit(global_mode).cast("string").alias("method")
    default_vote = struct(lit(mode_share).alias("trust"), default_method)
    best_vote = greatest(default_vote, *(f"{feature}_vote" for feature in _FEATURES))
    return df.select(
        "income_id",
        "advisor",
        "label",
        "split",
        best_vote["method"].alias("predicted_method"),
        coalesce("advisor_vote.method", default_method).alias("baseline_method"),
    )


def evaluate_method_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and the baseline on the test set."""

    def accuracy(prediction_col: str) -> Column:
        return avg(col(prediction_col).eqNullSafe(col("label")).cast("int"))

    return predictions.filter(col("split") == TEST).agg(
        count("*").alias("n_test"),
        accuracy("predicted_method").alias("model_accuracy"),
        accuracy("baseline_method").alias("baseline_accuracy"),
    )


def _label() -> Column:
    method = col("payment_method")
    is_specified = is_not_blank(method) & (method != UNSPECIFIED_METHOD)
    return when(is_specified, recode_containing(method, CREDIT_METHODS))


def _compute_feature_stats(train: DataFrame) -> DataFrame:
    """Compute label statistics for each feature (`clue`) and `value`.

    `n` is the row count, `method` the most frequent label and `wins` its count. `agreement` is the
    probability that two rows in the group have the same label.
    """
    feature_values = train.unpivot(
        "label", [*_FEATURES, _GLOBAL_FEATURE], "clue", "value"
    ).dropna()
    n = col("n")
    return (
        count_by(feature_values, ["clue", "value", "label"])
        .groupBy("clue", "value")
        .agg(
            F.sum(n).alias("n"),
            F.max(n).alias("wins"),
            F.min(struct(-n, "label"))["label"].alias("method"),
            try_divide(F.sum(n * (n - 1.0)), F.sum(n) * (F.sum(n) - 1.0)).alias(
                "agreement"
            ),
        )
    )


def _posterior_probability(agreement: float, chance: float) -> Column:
    """Estimate the probability that a new row has its feature value's most frequent method.

    Uses a Dirichlet prior whose weight depends on how far within-group agreement exceeds chance.
    """
    kappa = (agreement - chance) / (1 - chance) if agreement > chance else 0.0
    weight = col("n") * kappa / (col("n") * kappa + (1 - kappa))
    return (weight * col("wins") / col("n") + (1 - weight) * chance).alias("trust")


def predict_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a payment method for every ledger row, and show the test-year accuracy."""
    predictions = materialize(predict_methods(read_ledger(spark, data_dir)))
    show_preview("Accuracy on the test year", evaluate_method_predictions(predictions))
    return predictions.drop("baseline_method")
