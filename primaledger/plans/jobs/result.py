"""Return type of the cleaning jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's stored, cleaned records and its reports by name, as lazy, untruncated DataFrames."""

    records: DataFrame
    reports: dict[str, DataFrame]
