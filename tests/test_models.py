"""Tests for the models: held-out accuracy, data leakage, and agreement with reference fits."""

import math
import random
from collections import Counter
from datetime import date
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, when

from primaledger.operators.cleaning import clean_enriched
from primaledger.plans.models import amounts, forecast, payment_methods, segments
from primaledger.schema import LEDGER_SCHEMA
from primaledger.sources.tables import read_ledger
from tests import plain
from tests.comparison import assert_same_rows, rows_of


def is_finite_nonzero(value: float | None) -> bool:
    return bool(value) and math.isfinite(value)


def assign_split(row: dict, has_target: bool) -> str:
    registered_on = plain.day(row["registered_on"])
    return (
        "missing"
        if not has_target
        else "test" if registered_on and registered_on.year == 2024 else "train"
    )


def label_of(row: dict) -> str | None:
    method = plain.basic(row)["payment_method"]
    return (
        None if method == "NO_ESPECIFICADO" or not (method or "").strip(" ") else method
    )


def in_test_year() -> Column:
    return col("registered_on").rlike(r"\A1\d/0[1-9]/2024\z")


def test_predicts_finite_amount_for_every_row_with_premium(spark, data_dir):
    expected = [
        (
            row["income_id"],
            row["net_premium"],
            row["amount"],
            assign_split(row, is_finite_nonzero(row["amount"])),
        )
        for row in plain.table(data_dir, "policy_income")
        if is_finite_nonzero(row["net_premium"])
    ]
    actual = rows_of(amounts.impute_missing_amounts(spark, str(data_dir)))
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(math.isfinite(row[4]) for row in actual)


def test_amount_model_beats_the_baseline(spark, sample_dir):
    rows = [
        row
        | {
            "base": row["net_premium"]
            + (row["expenses"] if is_finite_nonzero(row["expenses"]) else 0)
        }
        for row in plain.table(sample_dir, "policy_income")
        if is_finite_nonzero(row["net_premium"])
    ]
    splits = plain.group_by(
        rows, lambda row: assign_split(row, is_finite_nonzero(row["amount"]))
    )
    median_ratio = median(
        row["amount"] / row["base"] for row in splits["train"] if row["base"]
    )
    baseline_error = fmean(
        abs(row["base"] * median_ratio - row["amount"]) for row in splits["test"]
    )

    estimates_df = amounts.estimate_amounts(read_ledger(spark, str(sample_dir)))
    metrics = amounts.evaluate_amount_estimates(estimates_df).first()
    assert metrics.n_test == len(splits["test"])
    assert metrics.baseline_error == pytest.approx(baseline_error, rel=1e-5)
    assert metrics.model_error < baseline_error


def test_held_out_amounts_do_not_leak(spark, awkward_dir):
    ledger_df = read_ledger(spark, str(awkward_dir))
    modified_df = ledger_df.withColumn(
        "amount", when(in_test_year(), 77.0).otherwise(col("amount"))
    )
    before_df, after_df = (
        amounts.estimate_amounts(df).select(
            "income_id", "net_premium", "predicted_amount"
        )
        for df in (ledger_df, modified_df)
    )
    assert_same_rows(after_df, rows_of(before_df))


def test_predicts_method_from_training_labels_for_every_row(spark, data_dir):
    expected = [
        (
            row["income_id"],
            row["advisor"],
            label_of(row),
            assign_split(row, label_of(row) is not None),
        )
        for row in plain.table(data_dir, "policy_income")
    ]
    actual = rows_of(payment_methods.predict_payment_method(spark, str(data_dir)))
    assert_same_rows([row[:4] for row in actual], expected)
    assert {row[4] for row in actual} <= {
        row[2] for row in expected if row[3] == "train"
    }


def test_method_model_beats_the_baseline(spark, sample_dir):
    def get_most_frequent_label(rows: list[dict]) -> str:
        counts = Counter(map(label_of, rows))
        return min(counts, key=lambda label: (-counts[label], label))

    rows = plain.table(sample_dir, "policy_income")
    splits = plain.group_by(
        rows, lambda row: assign_split(row, label_of(row) is not None)
    )
    rows_by_advisor = plain.group_by(splits["train"], lambda row: row["advisor"]) | {
        None: splits["train"]
    }
    mode_by_advisor = {
        advisor: get_most_frequent_label(rows)
        for advisor, rows in rows_by_advisor.items()
    }
    baseline = fmean(
        mode_by_advisor.get(r["advisor"], mode_by_advisor[None]) == label_of(r)
        for r in splits["test"]
    )

    predictions_df = payment_methods.predict_methods(
        read_ledger(spark, str(sample_dir))
    )
    metrics = payment_methods.evaluate_method_predictions(predictions_df).first()
    assert metrics.baseline_accuracy == pytest.approx(baseline)
    assert metrics.model_accuracy > baseline + 0.1


def test_method_model_does_not_overfit_uninformative_feature(spark):
    rng = random.Random(5)
    rows = [
        {
            "registered_on": rng.choice(["01/01/2022", "01/01/2023", "01/01/2024"]),
            "advisor": advisor,
            "client": f"CLIENTE {rng.randint(1, 2000)}",
            "payment_method": advisor if rng.random() < 0.3 else rng.choice("ABCDEF"),
        }
        for advisor in rng.choices("ABCDEF", k=9000)
    ]
    predictions_df = payment_methods.predict_methods(
        spark.createDataFrame(rows, LEDGER_SCHEMA)
    )
    metrics = payment_methods.evaluate_method_predictions(predictions_df).first()
    assert metrics.model_accuracy >= metrics.baseline_accuracy - 0.01


def test_held_out_methods_do_not_leak(spark, awkward_dir):
    ledger_df = read_ledger(spark, str(awkward_dir))
    modified_method = when(in_test_year(), "CHEQUE").otherwise(col("payment_method"))
    before_df, after_df = (
        payment_methods.predict_methods(df).select(
            "income_id", "advisor", "predicted_method"
        )
        for df in (ledger_df, ledger_df.withColumn("payment_method", modified_method))
    )
    assert_same_rows(after_df, rows_of(before_df))


def test_models_handle_empty_training_set(spark):
    row = {
        "registered_on": "1/1/2024",
        "net_premium": 5.0,
        "amount": 6.0,
        "payment_method": "A",
    }
    ledger_df = spark.createDataFrame([row], LEDGER_SCHEMA)
    assert amounts.estimate_amounts(ledger_df).first().predicted_amount == 5.0
    assert payment_methods.predict_methods(ledger_df).first().predicted_method is None


def test_forecast_matches_least_squares_fit(spark, awkward_dir):
    records = [plain.enriched(row) for row in plain.table(awkward_dir, "policy_income")]
    monthly_totals = np.zeros(36)
    for row in records:
        day = row["registered_on"]
        if (
            row["insurer"] == "ANDINA"
            and is_finite_nonzero(row["amount"])
            and day
            and 2021 <= day.year < 2024
        ):
            monthly_totals[(day.year - 2021) * 12 + day.month - 1] += row["amount"]
    design_matrix = np.column_stack([np.arange(48), np.tile(np.eye(12), (4, 1))])
    coefficients = np.linalg.lstsq(design_matrix[:36], monthly_totals)[0]

    cleaned_df = clean_enriched(read_ledger(spark, str(awkward_dir)))
    actual = forecast.forecast_next_year(cleaned_df, range(2021, 2024)).where(
        "insurer = 'ANDINA'"
    )
    actual = actual.orderBy("month").collect()
    assert [row.forecast for row in actual] == pytest.approx(
        design_matrix[36:] @ coefficients, abs=1e-4
    )
    assert (actual[0].year, actual[0].slope) == (2024, pytest.approx(coefficients[0]))


def test_purchase_profiles(spark, data_dir):
    as_of = date(2024, 12, 31)
    purchases = [
        row
        for row in map(plain.enriched, plain.table(data_dir, "policy_income"))
        if row["client"] and is_finite_nonzero(row["amount"]) and row["amount"] > 0
        if row["registered_on"] and row["registered_on"] <= as_of
    ]
    expected = [
        (
            client,
            len(rows),
            math.fsum(row["amount"] for row in rows),
            min((as_of - row["registered_on"]).days for row in rows),
        )
        for client, rows in plain.group_by(purchases, lambda row: row["client"]).items()
    ]
    assert_same_rows(
        segments.client_segments(spark, str(data_dir)).drop("segment"), expected
    )


def test_segments_are_compact_and_ordered_by_spend(spark, sample_dir):
    clients = segments.client_segments(spark, str(sample_dir)).toPandas()
    features = np.column_stack(
        [clients.recency_days, np.log(clients.n), np.log(clients.total)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clients.segment) == set(range(5))
    centroids = np.array(
        [features[clients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == clients.segment).mean() >= 0.97
    assert ((features - centroids[clients.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()
    assert (np.diff(centroids[:, 2]) > 0).all()


def test_identical_profiles_share_one_segment(spark):
    schema = "client string, n bigint, total double, recency_days int"
    profiles_df = spark.createDataFrame([(name, 3, 0.1, 7) for name in "ABC"], schema)
    assert {row.segment for row in segments.segment_clients(profiles_df).collect()} == {
        0
    }


def test_extreme_outlier_does_not_cause_empty_segments(spark):
    rows = [(f"C{i}", 1, 100 + i / 100, 7) for i in range(120)] + [
        ("FLOTA", 9000, 1e12, 40_000)
    ]
    profiles_df = spark.createDataFrame(rows, ["client", "n", "total", "recency_days"])
    assert {
        row.segment for row in segments.segment_clients(profiles_df).collect()
    } == set(range(5))
