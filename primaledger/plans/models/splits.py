"""Split records into training, test and missing-target sets."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when, year

from primaledger.functions.dates import parse_date

TRAIN, TEST, MISSING = "train", "test", "missing"
TEST_YEAR = 2024


def split(has_target: Column, test_year: int = TEST_YEAR) -> Column:
    """Assign each ledger row to a split. Holding out a whole year simulates scoring new records."""
    is_holdout = year(parse_date(col("registered_on"))) == test_year
    return when(has_target, when(is_holdout, TEST).otherwise(TRAIN)).otherwise(MISSING)
