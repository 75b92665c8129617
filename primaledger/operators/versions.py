"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct

from primaledger.functions.dates import parse_send_time
from primaledger.functions.numbers import parse_integer
from primaledger.schema import POSITION_COLUMNS, RECORD_COLUMNS

IDS_PER_PARTITION = 2**20


def keep_greatest(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the greatest row by `order`.

    Ties are broken by the row's columns from left to right. Null sorts lowest and NaN highest.
    Unlike a window, this uses map-side partial aggregation, so the versions of a skewed key are
    never all shuffled to one task.
    """
    ranked = struct(struct(*order).alias("rank"), struct(*rows.columns).alias("row"))
    return (
        rows.groupBy(*keys)
        .agg(F.max(ranked).alias("greatest"))
        .select("greatest.row.*")
    )


def extract_record_versions(messages: DataFrame) -> DataFrame:
    """Return the decoded messages that have a numeric id, with `sent_at` and position columns."""
    return (
        messages.withColumns(
            {
                "income_id": parse_integer(col("income_id")),
                "sent_at": parse_send_time(col("ingested_at")),
            }
        )
        .filter(col("income_id").isNotNull())
        .select(*RECORD_COLUMNS, "sent_at", *POSITION_COLUMNS)
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per id by `sent_at`, treating a null send time as the earliest."""
    return keep_greatest(versions, ["income_id"], ["sent_at", *POSITION_COLUMNS])


def id_partition() -> Column:
    """Return a record's table partition, or -1 if its id is null.

    Records are partitioned by id range. Ids are assigned sequentially and updates mostly affect
    recent records, so a merge rewrites few partitions.
    """
    return coalesce(floor(col("income_id") / IDS_PER_PARTITION), lit(-1))
