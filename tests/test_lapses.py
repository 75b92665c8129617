"""Tests for renewal prediction on synthetic ledgers and the sample dataset."""

from pyspark.sql.functions import col, every

from primaledger.plans.models import lapses
from primaledger.schema import LEDGER_SCHEMA
from primaledger.sources.tables import read_ledger
from tests.comparison import assert_same_rows

POLICY_ISSUANCES = [
    ("ANDINA", "007", "5/3/2021"),
    ("ANDINA", "007", "5/3/2021"),
    ("andina ", "7", "05/03/2022"),
    ("ANDINA", "8", "05/03/2023"),
    ("ANDINA", "9", "05/03/2018"),
    ("ANDINA", "9", "5/3/23"),
    ("ANDINA", "S/N", "05/03/2022"),
    (None, "7", "05/03/2023"),
]
LATER_POLICY_ISSUANCES = [("ANDINA", "7", "05/03/2024"), ("ANDINA", "8", "31/12/2024")]


def compute_renewal_estimates(spark, issuances):
    rows = [
        dict(zip(["insurer", "policy_no", "issued_on"], issuance))
        for issuance in issuances
    ]
    return lapses.estimate_renewals(
        lapses.build_policy_years(spark.createDataFrame(rows, LEDGER_SCHEMA))
    )


def test_later_issuances_set_test_label_without_leaking_into_probability(spark):
    before_df = compute_renewal_estimates(spark, POLICY_ISSUANCES)
    after_df = compute_renewal_estimates(
        spark, POLICY_ISSUANCES + LATER_POLICY_ISSUANCES
    )
    assert_same_rows(
        after_df.select("policy_no", "year", "split", "renewed"),
        [
            ("7", 2021, "train", True),
            ("7", 2022, "train", False),
            ("7", 2024, "current", None),
            ("8", 2023, "test", True),
            ("8", 2024, "current", None),
        ],
    )
    columns = ["policy_no", "year", "probability"]
    assert_same_rows(
        after_df.filter("year < 2024").select(columns),
        before_df.select(columns).collect(),
    )


def test_model_is_no_worse_than_baseline_on_test_year(spark, sample_dir):
    ledger_df = read_ledger(spark, str(sample_dir))
    estimates_df = lapses.estimate_renewals(lapses.build_policy_years(ledger_df))
    metrics = lapses.evaluate_renewal_estimates(estimates_df).first()
    assert (
        metrics.n_test >= 2000 and metrics.model_error <= 1.01 * metrics.baseline_error
    )
    assert estimates_df.agg(every(col("probability").between(0, 1))).first()[0]
