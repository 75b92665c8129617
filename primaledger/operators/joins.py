"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)

from primaledger import filesystem
from primaledger.workspace import materialize, new_working_folder

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT_BUCKET = 1_000_000
# Per-row overhead in a join's hash table, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 64


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left-join `table`, which must have one row per key, to `rows`. The join is null-safe.

    The table is materialized and measured first. It is broadcast if its uncompressed size is at
    most `broadcast_bytes`; otherwise both sides are shuffled and skewed keys are salted.
    """
    join_key = struct(*keys).alias("_key")
    value_cols = [name for name in table.columns if name not in keys]
    keyed_rows = rows.select("*", join_key)
    lookup_df, can_broadcast = _materialize_and_check_size(
        table.select(join_key, *value_cols), broadcast_bytes
    )
    if can_broadcast:
        joined = keyed_rows.join(broadcast(lookup_df), "_key", "left")
    else:
        joined = _salted_join(keyed_rows, lookup_df, rows_per_lane)
    return joined.select(*rows.columns, *value_cols)


def _materialize_and_check_size(
    table: DataFrame, max_bytes: int
) -> tuple[DataFrame, bool]:
    spark = table.sparkSession
    folder = new_working_folder(spark, "lookup")
    lookup_df = materialize(table, folder)
    # File size rules out a large table without a scan, but undercounts compressed repeated values.
    can_broadcast = (
        filesystem.size_in_bytes(spark, folder) <= max_bytes
        and _estimate_uncompressed_bytes(lookup_df) <= max_bytes
    )
    return lookup_df, can_broadcast


def _estimate_uncompressed_bytes(table: DataFrame) -> int:
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _salted_join(rows: DataFrame, table: DataFrame, rows_per_lane: int) -> DataFrame:
    """Join with one salt per `rows_per_lane` rows of a skewed key, replicating its lookup row."""
    # The number of keys larger than an average partition cannot exceed the number of partitions.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_keys = materialize(
        rows.groupBy("_key")
        .agg(ceil(count("*") / rows_per_lane).cast("int").alias("_lanes"))
        .filter(col("_lanes") > 1)
        .orderBy(desc("_lanes"))
        .limit(num_partitions)
    )
    num_salts = coalesce("_lanes", lit(1))
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_rows = rows.join(broadcast(skewed_keys), "_key", "left").withColumn(
        "_lane", spark_partition_id() % num_salts
    )
    replicated_table = table.join(broadcast(skewed_keys), "_key", "left").select(
        *table.columns, explode(sequence(lit(0), num_salts - 1)).alias("_lane")
    )
    return salted_rows.join(replicated_table.hint("merge"), ["_key", "_lane"], "left")
