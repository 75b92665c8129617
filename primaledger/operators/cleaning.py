"""Three cleaning modes for income records: basic, enriched and message schema conformance.

Their rules intentionally differ, so their results do too. All of them preserve the row count, pass
unknown columns through unchanged, and support both batch and streaming DataFrames.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, quarter

from primaledger.functions.dates import parse_date, year_month
from primaledger.functions.money import round_money
from primaledger.functions.numbers import parse_integer, parse_number, zero_to_null
from primaledger.functions.repairs import repair_date, repair_id, repair_money
from primaledger.functions.text import (
    empty_to_null,
    keep_characters,
    recode_containing,
    repair_enye,
)
from primaledger.schema import DATE_COLUMNS, MONEY_COLUMNS, RECORD_COLUMNS

# The canonical label for payment methods that mention credit, and the default for a missing method.
CREDIT_METHODS = {"CREDITO": "TARJETA_CREDITO"}
UNSPECIFIED_METHOD = "NO_ESPECIFICADO"

_ZERO_IF_MISSING = {"net_premium": 0.0, "expenses": 0.0}


def repair_raw_values(records: DataFrame) -> DataFrame:
    """Repair malformed id, date and money strings so that fewer fail to parse during cleaning."""
    repairs = (
        {"income_id": repair_id}
        | dict.fromkeys(DATE_COLUMNS, repair_date)
        | dict.fromkeys(MONEY_COLUMNS, repair_money)
    )
    return _convert_string_columns(records, repairs)


def cast_to_ledger_types(raw_df: DataFrame) -> DataFrame:
    """Cast string record columns to the ledger's types; empty and invalid values become null."""
    parsers = (
        dict.fromkeys(RECORD_COLUMNS, empty_to_null)
        | {"income_id": parse_integer}
        | dict.fromkeys(MONEY_COLUMNS, parse_number)
    )
    return _convert_string_columns(raw_df, parsers)


def _convert_string_columns(
    df: DataFrame, converters: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    string_cols = [
        name
        for name, data_type in df.dtypes
        if name in converters and data_type == "string"
    ]
    return df.withColumns({name: converters[name](col(name)) for name in string_cols})


def clean_basic(records: DataFrame) -> DataFrame:
    """Apply lenient cleaning for exploratory analysis.

    Repairs mis-encoded Ñ in `client`, parses d/m/yyyy dates, converts zero amounts to null,
    fills null premiums and fees with 0, normalizes credit payment methods and adds `year_month`.
    """
    return (
        records.fillna(_ZERO_IF_MISSING)
        .withColumns(
            {
                **{name: parse_date(col(name)) for name in DATE_COLUMNS},
                "client": repair_enye(col("client")),
                "amount": zero_to_null(col("amount")),
                "payment_method": recode_containing(
                    col("payment_method"), CREDIT_METHODS
                ),
            }
        )
        .withColumn("year_month", year_month(col("registered_on")))
    )


def clean_enriched(records: DataFrame) -> DataFrame:
    """Apply strict cleaning for the reporting table.

    Strips disallowed characters from `client` and `insurer`, parses only dd/mm/yyyy dates, rounds
    the amount to cents and then converts zero to null, fills null premiums, fees and payment
    methods, and adds `days_to_register` and `quarter`.
    """
    return (
        records.fillna(_ZERO_IF_MISSING | {"payment_method": UNSPECIFIED_METHOD})
        .withColumns(
            {
                **{name: parse_date(col(name), padded=True) for name in DATE_COLUMNS},
                **{name: keep_characters(col(name)) for name in ("client", "insurer")},
                "amount": zero_to_null(round_money(col("amount"))),
            }
        )
        .withColumns(
            {
                "days_to_register": datediff("registered_on", "issued_on"),
                "quarter": quarter("registered_on"),
            }
        )
    )


def conform_to_message_schema(raw_df: DataFrame) -> DataFrame:
    """Conform raw string columns to the message schema, which has no nullable fields.

    Missing or non-numeric money values become 0.0 and missing strings "". Nothing else changes.
    """

    def conform_column(name: str) -> Column:
        value = col(name) if name in raw_df.columns else lit(None).cast("string")
        return (
            parse_number(value, 0.0)
            if name in MONEY_COLUMNS
            else coalesce(value, lit(""))
        )

    return raw_df.withColumns({name: conform_column(name) for name in RECORD_COLUMNS})


def has_client() -> Column:
    """Check that a record has a non-empty client."""
    return col("client") != ""


def has_policy() -> Column:
    """Check for an insurer and a policy number, rejecting placeholders like PENDIENTE, S/N or 0."""
    return col("insurer").isNotNull() & col("policy_no").rlike("[1-9]")
