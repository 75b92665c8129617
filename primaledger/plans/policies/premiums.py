"""Normalise policy keys and extract premium charges and refunds from the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, ltrim, when, year

from primaledger.functions.numbers import is_finite
from primaledger.operators.cleaning import clean_enriched, repair_raw_values
from primaledger.operators.joins import lookup
from primaledger.plans.identity.spellings import standardise_spellings

POLICY_KEY_COLUMNS = ("insurer", "policy_no")
TERM_MONTHS = 12
# Issue dates outside these years, such as 01/01/1900, are placeholders for unknown dates.
PLAUSIBLE_YEARS = (1970, 2099)


def normalised_policy_number() -> Column:
    """Strip leading zeros from the policy number, since some offices drop them."""
    return ltrim("policy_no", lit("0"))


def with_policy_keys(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Normalise `POLICY_KEY_COLUMNS`, using the ledger's canonical spelling of each insurer."""
    insurer_mapping = standardise_spellings(ledger, ["insurer"]).selectExpr(
        "spelling AS insurer", "standard"
    )
    keys = {"insurer": col("standard"), "policy_no": normalised_policy_number()}
    return (
        lookup(records, insurer_mapping, ["insurer"]).withColumns(keys).drop("standard")
    )


def get_premium_records(ledger: DataFrame) -> DataFrame:
    """Return enriched records that have a non-zero net premium, with normalised policy keys.

    Refunds are negative. Exact duplicates are treated as data entry errors and deduplicated. Dates
    are repaired before cleaning, since one missing issue date would break a policy's history.
    Implausible issue dates become null.
    """
    premium = col("net_premium")
    deduped = ledger.filter(is_finite(premium) & (premium != 0)).distinct()
    cleaned = clean_enriched(
        repair_raw_values(deduped.withColumn("as_written", col("insurer")))
    )
    issued_on = when(year("issued_on").between(*PLAUSIBLE_YEARS), col("issued_on"))
    restored = cleaned.withColumns(
        {"issued_on": issued_on, "insurer": col("as_written")}
    )
    return with_policy_keys(restored.drop("as_written"), ledger)
