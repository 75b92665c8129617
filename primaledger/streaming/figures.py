"""Micro-batch metrics, computed in a single aggregation for the batch log and all live reports.

Metrics are stored unrounded so that they can be aggregated across batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, when
from pyspark.sql.types import StructType

from primaledger import filesystem
from primaledger.operators.summaries import partial_amount_aggs, row_count
from primaledger.sources.parquet import read_table
from primaledger.streaming.runner import append_batch

# Metrics up to this size are sorted in a single task, which avoids a shuffle for each report.
SINGLE_TASK_MAX_BYTES = 8 * 2**20

_PARTITION_COLUMN = "topic_partition"
_SCHEMA_DDL = """
    grouped_by string, group_key string, n bigint,
    n_amounts bigint, exact_total decimal(38,4), inexact_total double,
    minimum double, maximum double, first_offset bigint, last_offset bigint
"""


def write_batch_metrics(
    messages_df: DataFrame, fields: Sequence[str], output_dir: str, batch_id: int
) -> DataFrame:
    """Write and return a batch's metrics, grouped separately by each field and by topic partition."""
    spark = messages_df.sparkSession
    group_keys = list(dict.fromkeys([_PARTITION_COLUMN, *fields]))
    metrics_df = messages_df.groupingSets(
        [[key] for key in group_keys], *group_keys
    ).agg(
        coalesce(*(when(grouping(key) == 0, key) for key in group_keys)).alias(
            "grouped_by"
        ),
        coalesce(*(col(key).cast("string") for key in group_keys)).alias("group_key"),
        row_count(),
        *partial_amount_aggs(),
        F.min("amount").alias("minimum"),
        F.max("amount").alias("maximum"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
    batch_dir = append_batch(
        metrics_df.drop(*group_keys), _metrics_dir(output_dir), batch_id
    )
    saved_df = spark.read.schema(_SCHEMA_DDL).parquet(batch_dir)
    is_small = filesystem.size_in_bytes(spark, batch_dir) <= SINGLE_TASK_MAX_BYTES
    return saved_df.coalesce(1) if is_small else saved_df


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics of all batches, with their `batch_id`."""
    schema = StructType.fromDDL(f"{_SCHEMA_DDL}, batch_id bigint")
    return read_table(spark, _metrics_dir(output_dir), schema)


def get_field_metrics(
    metrics_df: DataFrame, field: str = _PARTITION_COLUMN
) -> DataFrame:
    """Return the metrics grouped by `field`. Every message is counted in exactly one group."""
    return metrics_df.filter(col("grouped_by") == field).withColumnRenamed(
        "group_key", field
    )


def _metrics_dir(output_dir: str) -> str:
    return f"{output_dir}/figures"
