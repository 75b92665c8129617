"""Map between internal column names and those expected by external tools."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame

# Maps internal column names to external ones. Unlisted columns are not renamed.
ColumnMapping = Mapping[str, str]
DEFAULT_COLUMN_MAPPING: ColumnMapping = MappingProxyType({})
# Column mappings keyed by report.
HeaderMappings = Mapping[str, ColumnMapping]
DEFAULT_HEADER_MAPPINGS: HeaderMappings = MappingProxyType({})


def to_external_names(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def to_internal_names(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    return df.withColumnsRenamed(
        {external: internal for internal, external in mapping.items()}
    )
