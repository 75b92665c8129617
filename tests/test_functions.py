"""The column expressions, value by value. The garbled names are made up for the tests."""

import math
import random
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from primaledger.functions import dates, money, names, numbers, repairs, text
from primaledger.operators.summaries import add_amounts, amounts_by
from tests.comparison import assert_same_rows
from tests.plain import MOJIBAKE_SEQUENCES, cents


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected output) pairs."""

    def assert_cases(column_fn, data_type: str, cases: list[tuple]) -> None:
        inputs = [(index, value) for index, (value, _) in enumerate(cases)]
        df = spark.createDataFrame(inputs, f"index int, value {data_type}")
        expected = [(index, output) for index, (_, output) in enumerate(cases)]
        assert_same_rows(df.select("index", column_fn(F.col("value"))), expected)

    return assert_cases


def expected_null_cases(*inputs) -> list[tuple]:
    return [(value, None) for value in inputs]


def test_parse_date_with_optional_padding(check):
    valid = [("5/3/2024", date(2024, 3, 5)), ("29/02/2024", date(2024, 2, 29))]
    invalid = expected_null_cases(
        None, "", "31/2/2024", "5/3/24", "2024-03-05", "5/3/2024 10:00", " 5/3/2024"
    )
    check(
        dates.parse_date,
        "string",
        valid + invalid + expected_null_cases("5/3/2024\n", "1/1/0000"),
    )


def test_parse_date_with_required_padding(check):
    cases = [
        ("05/03/2024", date(2024, 3, 5)),
        *expected_null_cases("5/03/2024", "05/3/2024", "30/02/2024"),
    ]
    check(lambda col: dates.parse_date(col, padded=True), "string", cases)


def test_year_month(check):
    cases = [(date(2024, 3, 31), "2024-03"), (date(999, 1, 1), "0999-01"), (None, None)]
    check(dates.year_month, "date", cases)


def test_parse_send_time(check):
    valid = [
        ("2025-03-09T02:30:00", datetime(2025, 3, 9, 2, 30)),
        ("2025-01-06T09:30:00.5", datetime(2025, 1, 6, 9, 30, 0, 500000)),
    ]
    invalid = expected_null_cases(
        "2025-01-06", "2025-01-06T24:00:00", "2025-01-06T09:30:00Z", "sin hora"
    )
    check(
        dates.parse_send_time,
        "string",
        valid + invalid + expected_null_cases("2025-01-06T09:30:00.1234567"),
    )


def test_time_arithmetic_ignores_dst(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 44, 59, 999999)
    quarter_hour = datetime(2025, 3, 9, 2, 30)
    check(
        lambda time: dates.floor_time(time, 15),
        "timestamp_ntz",
        [(dst_gap_time, quarter_hour)],
    )
    midnight = expr("timestamp_ntz'2025-03-09 00:00:00'")
    cases = [(datetime(2025, 3, 9, 4, 0, 0, 1), 14400.000001)]
    check(lambda time: dates.seconds_between(midnight, time), "timestamp_ntz", cases)


def test_parse_integer(check):
    valid = [("007", 7), ("+7", 7), ("-9223372036854775808", -(2**63))]
    invalid = expected_null_cases(
        None, "", " 7", "7.0", "7L", "٧", "9223372036854775808"
    )
    check(numbers.parse_integer, "string", valid + invalid)


def test_parse_number(check):
    valid = [
        (" 12.5 ", 12.5),
        ("1.2E+06", 1.2e6),
        ("+5", 5.0),
        (".5", 0.5),
        ("5.", 5.0),
    ]
    invalid = [
        (value, 0.0)
        for value in (None, "", " ", "12,50", "$ 5", ".", "1e", "0x10", "\t5")
    ]
    check(lambda col: numbers.parse_number(col, 0.0), "string", valid + invalid)


def test_zero_to_null(check):
    cases = [
        *expected_null_cases(0.0, -0.0, None),
        (0.004, 0.004),
        (math.nan, math.nan),
    ]
    check(numbers.zero_to_null, "double", cases)


def test_is_finite(check):
    cases = [(1e308, True), (math.nan, False), (-math.inf, False), (None, None)]
    check(numbers.is_finite, "double", cases)


def test_round_money_uses_decimal_representation(check):
    cases = [
        (1.005, 1.01),
        (2.675, 2.68),
        (-0.125, -0.13),
        (0.004, 0.0),
        (math.inf, math.inf),
    ]
    check(money.round_money, "double", cases)


def test_round_money_matches_decimal_across_magnitudes(check):
    rng = random.Random(2)
    amounts = [
        round(rng.uniform(-1, 1) * 10**exponent, 3)
        for exponent in range(15)
        for _ in range(200)
    ]
    check(money.round_money, "double", [(amount, cents(amount)) for amount in amounts])


def test_money_sum_is_exact_in_any_order(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randint(-(10**9), 10**11)) / 10_000 for _ in range(5000)]
    df = spark.createDataFrame(
        [(float(amount),) for amount in amounts], "amount double"
    )
    for num_partitions in (1, 3, 7):
        total = df.repartition(num_partitions).agg(money.money_sum("amount")).first()[0]
        assert total == float(sum(amounts))


def test_large_totals_are_exact_across_partitions_and_batches(spark):
    rng = random.Random(3)
    amounts = [Decimal(rng.randint(10**13, 10**14)) / 10_000 for _ in range(5000)]
    rows = [(index, float(amount)) for index, amount in enumerate(amounts)]
    df = spark.createDataFrame(rows, "number bigint, amount double")
    assert sum(amounts) > 10**13
    for num_partitions in (1, 3, 8):
        total = df.repartition(num_partitions).agg(money.money_sum("amount")).first()[0]
        assert total == float(sum(amounts))
    for num_batches in (2, 7):
        subtotals_df = amounts_by(df, [df.number % num_batches])
        assert add_amounts(subtotals_df, []).first().total == float(sum(amounts))


@pytest.mark.parametrize(
    "amounts, total",
    [
        ([1e-9, None, 2e-9], 3e-9),
        ([1e30, 1e30], 2e30),
        ([1.0, math.inf], math.inf),
        ([math.inf, -math.inf], math.nan),
    ],
)
def test_money_sum_handles_extreme_values(spark, amounts, total):
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    actual = df.agg(money.money_sum("amount")).first()[0]
    assert actual == pytest.approx(total, rel=1e-12, abs=0, nan_ok=True)


def test_money_sum_returns_null_for_all_null_input(spark):
    df = spark.createDataFrame([(None,)], "amount double")
    assert df.agg(money.money_sum("amount")).first()[0] is None


def test_repair_enye_fixes_mojibake(check):
    cases = [(f"PE{sequence}A {sequence}", "PEÑA Ñ") for sequence in MOJIBAKE_SEQUENCES]
    check(text.repair_enye, "string", [*cases, ("PEÃ\x91A", "PEÃ\x91A"), (None, None)])


def test_disallowed_characters_are_stripped(check):
    cases = [
        ("AGÜERO®", "AGERO"),
        ("Muñoz\tLÓPEZ 🚗", "Muñoz\tLÓPEZ "),
        ("¿¿¿", ""),
        (None, None),
    ]
    check(text.keep_characters, "string", cases)
    check(
        lambda name: text.keep_characters(name, "Ü]-^"), "string", [("AGÜERÓ", "AGÜER")]
    )


def test_recoding_is_case_and_accent_sensitive(check):
    cases = [
        ("A CREDITO", "CARD"),
        ("credito", "credito"),
        ("CRÉDITO", "CRÉDITO"),
        (None, None),
    ]
    check(
        lambda method: text.recode_containing(method, {"CREDITO": "CARD"}),
        "string",
        cases,
    )


def test_name_normalization(check):
    clean_name = "AGÜERO MUÑOZ, S.A."
    dirty_names = [
        clean_name.title(),
        clean_name.encode().decode("latin-1"),
        clean_name.encode().decode("latin-1").title(),
        f"{clean_name}®".encode().decode("latin-1"),
        unicodedata.normalize("NFD", clean_name.encode().decode("latin-1")),
        "AGÜERO MUÑOZ,  S.A. 🚗",
        f"\t{clean_name}\nSEDE PRINCIPAL",
        *(clean_name.replace("Ñ", sequence) for sequence in MOJIBAKE_SEQUENCES),
        *(clean_name.replace("Ñ", sequence).title() for sequence in MOJIBAKE_SEQUENCES),
        *(
            clean_name.replace("Ñ", sequence).encode().decode("latin-1")
            for sequence in MOJIBAKE_SEQUENCES
        ),
    ]
    cases = [(name, clean_name) for name in dirty_names]
    check(names.tidy_name, "string", [*cases, ("ANA\nRUIZ", "ANA RUIZ")])


def test_name_keys(check):
    cases = [('"AGÜERO" & MUÑOZ, S.A.', "AGUERO & MUNOZ SA"), ("¿¿¿", "")]
    check(names.name_key, "string", cases)


def test_dates_are_repaired(check):
    variants = [
        "05/03/2024",
        "5/3/2024",
        "2024-03-05",
        "5/3/24",
        " 05/03/2024",
        "05/03/2024 0:00",
    ]
    unchanged = [(value, value) for value in (None, "", "SIN FECHA", "2024-022")]
    check(
        repairs.repair_date,
        "string",
        [(variant, "05/03/2024") for variant in variants] + unchanged,
    )


def test_money_is_repaired_only_when_unambiguous(check):
    repaired = [
        ("$ 1.200", "1200"),
        ("$ -1.007.753,5", "-1007753.5"),
        ("12,50", "12.50"),
    ]
    unchanged = [
        (value, value) for value in (None, "1.200", " 7 ", "1,200", "$ 12.50", "N/A")
    ]
    check(repairs.repair_money, "string", repaired + unchanged)


def test_ids_are_repaired(check):
    cases = [
        ("ING-007", "007"),
        (" 7 ", "7"),
        ("-7", "-7"),
        ("7-B", "7-B"),
        (None, None),
    ]
    check(repairs.repair_id, "string", cases)
