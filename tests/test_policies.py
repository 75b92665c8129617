"""Tests for earned premiums, refunds, renewals and ID gaps against hand-calculated results."""

from datetime import date, timedelta

from primaledger.plans.policies.earnings import (
    compute_earned_premiums,
    earned_premium_by_month,
)
from primaledger.plans.policies.premiums import get_premium_records
from primaledger.plans.policies.refunds import audit_refunds
from primaledger.plans.policies.renewals import find_policies_due_for_renewal
from primaledger.plans.quality.numbering import find_id_gaps
from primaledger.schema import LEDGER_SCHEMA
from tests.comparison import assert_same_rows, rows_of


def make_premium_records(spark, *entries: tuple[str, str | None, float]):
    rows = [
        {
            "insurer": "ANDINA",
            "policy_no": policy_no,
            "issued_on": day,
            "net_premium": premium,
        }
        for policy_no, day, premium in entries
    ]
    return get_premium_records(spark.createDataFrame(rows, LEDGER_SCHEMA))


def test_premium_is_earned_pro_rata_by_day(spark):
    earnings_df = compute_earned_premiums(
        make_premium_records(spark, ("1", "22/1/24", 366.0), ("2", None, 50.0))
    )
    monthly_rows = rows_of(earnings_df.drop("insurer").orderBy("year", "month"))
    assert monthly_rows[:2] == [
        (2024, 1, 366.0, 10.0, 356.0),
        (2024, 2, 0.0, 29.0, 327.0),
    ]
    assert monthly_rows[12:] == [(2025, 1, 0.0, 21.0, 0.0)]
    assert sum(row[3] for row in monthly_rows) == 366.0


def test_refunds_are_audited_against_charges_in_one_year_lookback(spark):
    charges = [("1", "01/03/2022", 100.0), ("1", "2022-06-01", 20.0)]
    status_by_refund = {
        ("1", "28/02/2022", -1.0): "never_charged",
        ("1", "01/03/2022", -100.0): "ok",
        ("1", "01/03/2023", -120.0): "ok",
        ("1", "02/03/2023", -20.01): "excessive",
        ("1", "02/06/2023", -2.0): "expired",
        ("2", "01/06/2022", -3.0): "never_charged",
        ("1", None, -4.0): "untraceable",
        ("S/N", "01/06/2022", -5.0): "untraceable",
    }
    audit_df = audit_refunds(
        make_premium_records(spark, *charges, *status_by_refund)
    ).select("refund", "status")
    assert_same_rows(
        audit_df, [(-entry[2], status) for entry, status in status_by_refund.items()]
    )


def test_insurer_and_policy_number_are_normalized_before_matching(spark):
    entries = [
        ("PREVISIÓN", "007", 100.0),
        ("previsión ", "7", 20.0),
        ("PREVISIÓN®", "07", -120.0),
    ]
    rows = [
        {
            "insurer": name,
            "policy_no": policy_no,
            "issued_on": "01/03/2022",
            "net_premium": premium,
        }
        for name, policy_no, premium in entries
    ]
    audit_df = audit_refunds(
        get_premium_records(spark.createDataFrame(rows, LEDGER_SCHEMA))
    )
    assert rows_of(audit_df.select("insurer", "policy_no", "status")) == [
        ("PREVISIÓN", "7", "ok")
    ]


def test_earned_premiums_exclude_duplicates_and_placeholder_dates(spark):
    entries = [("1", "01/01/2023", 365.0)] * 2
    entries += [("2", "01/01/1900", 9.0), ("3", "05/03/2204", 9.0)]
    monthly_rows = compute_earned_premiums(
        make_premium_records(spark, *entries)
    ).collect()
    assert {row.year for row in monthly_rows} == {2023}
    assert sum(row.written for row in monthly_rows) == 365.0


def test_earned_premiums_are_grouped_by_canonical_insurer(spark, sample_dir):
    monthly_df = earned_premium_by_month(spark, str(sample_dir))
    assert monthly_df.select("insurer").dropna().distinct().count() == 24


def test_only_policies_expiring_within_notice_period_are_due_for_renewal(spark):
    premiums_df = make_premium_records(
        spark,
        ("1 changed", "10/01/2024", 100.0),
        ("1 changed", "10/07/2024", 30.0),
        ("2 renewed early", "05/01/2024", 100.0),
        ("2 renewed early", "28/12/2024", 105.0),
        ("3 lapsed", "31/12/2023", 100.0),
        ("4 last day", "30/01/2024", 100.0),
        ("5 later", "31/01/2024", 100.0),
        ("6 renewed for less", "05/01/2024", 100.0),
        ("6 renewed for less", "20/12/2024", 40.0),
        ("007", "05/01/2024", 100.0),
        ("7", "28/12/2024", 100.0),
        ("8 cancelled", "05/01/2024", 100.0),
        ("8 cancelled", "05/02/2024", -100.0),
        ("9 in its second year", "20/01/2023", 500.0),
        ("9 in its second year", "20/02/2023", -450.0),
        ("9 in its second year", "20/01/2024", 100.0),
        ("9 in its second year", "20/03/2024", -30.0),
    )
    due_df = find_policies_due_for_renewal(
        premiums_df, date(2024, 12, 31), timedelta(days=30)
    )
    expected = [("1 changed", date(2025, 1, 10)), ("4 last day", date(2025, 1, 30))]
    expected += [("9 in its second year", date(2025, 1, 20))]
    assert_same_rows(due_df.select("policy_no", "due_on"), expected)


def test_finds_id_gaps_across_bitmap_words_and_full_int64_range(spark, many_tasks):
    min_id, max_id = -(2**63), 2**63 - 1
    used_ids = [None, min_id, -1, 0, 0, 62, *range(64, 700), 702, max_id]
    gaps_df = find_id_gaps(
        spark.createDataFrame([(id_,) for id_ in used_ids], "income_id long")
    )
    assert_same_rows(
        gaps_df, [(min_id + 1, -2), (1, 61), (63, 63), (700, 701), (703, max_id - 1)]
    )
