"""Audit the message topic for consistency with the ledger and for delivery latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, every, lit, when

from primaledger.functions.dates import parse_send_time, seconds_between
from primaledger.operators.cleaning import cast_to_ledger_types
from primaledger.operators.percentiles import exact_percentiles
from primaledger.operators.running import with_preceding_max
from primaledger.operators.summaries import row_count
from primaledger.sources.messages import decode
from primaledger.sources.tables import archived_topic, read_ledger
from primaledger.workspace import materialize

# Ordering is checked in blocks of this many offsets to spread a large partition across tasks.
_OFFSETS_PER_BLOCK = 2**16


def reconcile(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ledger row count, message count and match status for each ID in either source.

    An ID matches if both sources have the same set of amounts. Null amounts count as 0, as in the
    wire format. The sources are unioned and aggregated to avoid a many-to-many join.
    """

    def select_amounts(df: DataFrame, in_ledger: bool) -> DataFrame:
        amount = coalesce("amount", lit(0.0)).alias("amount")
        return df.select("income_id", amount, lit(in_ledger).alias("in_ledger"))

    n_ledger = col("n_ledger")
    n_messages = col("n_messages")
    status = (
        when(F.sum(n_messages) == 0, "ledger_only")
        .when(F.sum(n_ledger) == 0, "stream_only")
        .when(every((n_ledger > 0) & (n_messages > 0)), "matched")
        .otherwise("amount_differs")
    )
    return (
        select_amounts(ledger, True)
        .union(select_amounts(cast_to_ledger_types(messages), False))
        .dropna(subset="income_id")
        .groupBy("income_id", "amount")
        .agg(
            count_if("in_ledger").alias("n_ledger"),
            count_if(~col("in_ledger")).alias("n_messages"),
        )
        .groupBy("income_id")
        .agg(
            F.sum(n_ledger).alias("n_ledger"),
            F.sum(n_messages).alias("n_messages"),
            status.alias("status"),
        )
    )


def summarise_message_delays(
    messages: DataFrame, late_after_seconds: float = 600
) -> DataFrame:
    """Compute late and out-of-order counts and median and max delay per partition and arrival day.

    A message is out of order if one with a lower offset in the same partition was sent after it.
    """
    keys = ["topic_partition", "arrival_day"]
    sent_at, delay = col("sent_at"), col("delay")
    # Materialize the few required columns to avoid reparsing the JSON on each of the passes below.
    timings = materialize(
        messages.withColumn("sent_at", parse_send_time(col("ingested_at"))).select(
            "topic_partition",
            "log_offset",
            "sent_at",
            col("arrived_at").cast("date").alias("arrival_day"),
            seconds_between(sent_at, col("arrived_at")).alias("delay"),
        )
    )
    counts = (
        with_preceding_max(
            timings, "sent_at", "log_offset", ["topic_partition"], _OFFSETS_PER_BLOCK
        )
        .groupBy(keys)
        .agg(
            row_count(),
            count(sent_at).alias("n_timed"),
            count_if(delay > late_after_seconds).alias("n_late"),
            count_if(sent_at < col("earlier_maximum")).alias("n_out_of_order"),
            F.max(delay).alias("max_delay"),
        )
    )
    medians = exact_percentiles(timings, "delay", {"median_delay": 0.5}, keys)
    return counts.join(medians, keys).select(
        *counts.columns[:-1], "median_delay", "max_delay"
    )


def reconcile_messages_with_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the ledger, flagging missing, extra and mismatched records."""
    messages = decode(archived_topic(data_dir).read(spark), ["income_id", "amount"])
    return reconcile(read_ledger(spark, data_dir), messages)


def message_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise message delays in the archived topic to help choose a report's allowed lateness."""
    return summarise_message_delays(
        decode(archived_topic(data_dir).read(spark), ["ingested_at"])
    )
