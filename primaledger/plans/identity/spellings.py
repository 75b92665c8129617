"""Name spellings: compare the output of the two cleaning methods and standardise variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from primaledger.functions.names import name_key, tidy_name
from primaledger.functions.text import keep_characters, repair_enye
from primaledger.operators.joins import lookup
from primaledger.operators.summaries import add_counts, count_by
from primaledger.sources.tables import read_ledger
from primaledger.workspace import materialize

CATEGORY_COLUMNS = ("insurer", "advisor", "payment_method")


def clean_client_spellings(ledger: DataFrame) -> DataFrame:
    """Return each raw `client` with its row count, `repaired` (basic job) and `stripped` forms."""
    return count_by(ledger.dropna(subset="client"), ["client"]).withColumns(
        {
            "repaired": repair_enye(col("client")),
            "stripped": keep_characters(col("client")),
        }
    )


def standardise_spellings(
    ledger: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each `spelling` in the given columns with its row count `n` and `standard` form.

    Spellings that differ only in case, accents, spacing, symbols or encoding errors map to their
    most frequent cleaned form. A spelling without a letter or digit maps to null.
    """
    raw_values = ledger.unpivot([], list(columns), "column_name", "spelling").dropna()
    spellings = materialize(
        count_by(raw_values, ["column_name", "spelling"])
        .withColumn("tidied", tidy_name(col("spelling")))
        .withColumn("name", name_key(col("tidied")))
    )
    join_keys = ["column_name", "name"]
    standard_forms = (
        add_counts(spellings.filter(col("name") != ""), [*join_keys, "tidied"])
        .groupBy(join_keys)
        .agg(F.min(struct(-col("n"), "tidied"))["tidied"].alias("standard"))
    )
    return lookup(spellings, standard_forms, join_keys).drop("tidied", "name")


def clean_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every client spelling in the ledger with its repaired and stripped forms."""
    return clean_client_spellings(read_ledger(spark, data_dir))


def standard_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every insurer, advisor and payment method spelling to its standard form."""
    return standardise_spellings(read_ledger(spark, data_dir))
