"""Classify messages as new business or existing policies using the ledger's policy history."""

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from primaledger.functions.dates import parse_date
from primaledger.functions.names import name_key, tidy_name
from primaledger.functions.numbers import is_finite
from primaledger.functions.text import empty_to_null
from primaledger.operators.cleaning import has_policy
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.joins import lookup
from primaledger.plans.policies.premiums import (
    POLICY_KEY_COLUMNS,
    normalised_policy_number,
)
from primaledger.schema import POSITION_COLUMNS
from primaledger.sources.messages import decode
from primaledger.sources.parquet import read_table
from primaledger.sources.tables import archived_topic, read_ledger
from primaledger.sources.topics import Topic
from primaledger.streaming.runner import append_batch, run_batches, new_stream_folders
from primaledger.workspace import materialize, persisted, tidy_up

_SCHEMA_DDL = """
    topic_partition bigint, log_offset bigint, issued_on date, status string,
    first_issued_on date, previous_issued_on date, previous_premium double
"""


def look_up_policies(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
    *,
    ledger: DataFrame,
) -> None:
    """Append each message, enriched with its policy's ledger history before its issue date.

    `status` is "unmatchable" if the policy or issue date is missing, "new" if there is no prior
    history, and "existing" otherwise. The ledger is read once, at startup.
    """
    histories = materialize(_build_policy_histories(ledger))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tidy_up(), persisted(batch_df):
            batch_histories = histories.join(
                batch_df.select(*POLICY_KEY_COLUMNS).distinct(),
                list(POLICY_KEY_COLUMNS),
                "semi",
            )
            append_batch(
                _look_up_as_of_issue(
                    lookup(batch_df, batch_histories, POLICY_KEY_COLUMNS)
                ),
                output_dir,
                batch_id,
            )

    messages = _with_join_keys(
        decode(topic.stream(spark), [*POLICY_KEY_COLUMNS, "issued_on"]),
        *POSITION_COLUMNS,
    )
    run_batches(messages, process_batch, output_dir, progress_dir, stop)


def read_lookup_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the enriched messages written by `look_up_policies`."""
    return read_table(spark, output_dir, StructType.fromDDL(_SCHEMA_DDL))


def _with_join_keys(records: DataFrame, *columns: str) -> DataFrame:
    """Select join keys and `columns`, normalising insurer names because their spelling varies."""
    return records.select(
        empty_to_null(name_key(tidy_name(col("insurer")))).alias("insurer"),
        normalised_policy_number().alias("policy_no"),
        parse_date(col("issued_on")).alias("issued_on"),
        *columns,
    )


def _build_policy_histories(ledger: DataFrame) -> DataFrame:
    """Collect each policy's issue dates and their maximum premiums into a sorted `days` array.

    There is at most one entry per calendar date, which bounds the array's size.
    """
    premium = col("net_premium")
    return (
        filter_without_pushdown(
            _with_join_keys(ledger, "net_premium"),
            has_policy() & isnotnull("issued_on"),
        )
        .groupBy(*POLICY_KEY_COLUMNS, col("issued_on").alias("day"))
        .agg(F.max(when(is_finite(premium), premium)).alias("premium"))
        .groupBy(*POLICY_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("day", "premium"))).alias("days"))
    )


def _look_up_as_of_issue(messages: DataFrame) -> DataFrame:
    prior_history = F.filter("days", lambda entry: entry["day"] < col("issued_on"))
    first, last = (try_element_at("earlier", lit(index)) for index in (1, -1))
    match_status = when(first.isNull(), "new").otherwise("existing")
    status = when(has_policy() & isnotnull("issued_on"), match_status).otherwise(
        "unmatchable"
    )
    return messages.withColumn("earlier", prior_history).select(
        *POSITION_COLUMNS,
        "issued_on",
        status.alias("status"),
        first["day"].alias("first_issued_on"),
        last["day"].alias("previous_issued_on"),
        last["premium"].alias("previous_premium"),
    )


def stream_policy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archived message as new or existing business using the ledger's history."""
    output_dir, progress_dir = new_stream_folders(spark, "policy-lookup")
    ledger = read_ledger(spark, data_dir)
    look_up_policies(
        spark, archived_topic(data_dir), output_dir, progress_dir, ledger=ledger
    )
    return read_lookup_results(spark, output_dir)
