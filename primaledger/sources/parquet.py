"""Read and overwrite Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from primaledger import filesystem


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path`, including all partitions, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_table(df.sparkSession, path, df.schema)
