"""JSON serialization and deserialization of income record messages."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    json_object_keys,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StringType, StructField, StructType

from primaledger.schema import MESSAGE_FIELDS, MESSAGE_KEYS, MESSAGE_SCHEMA

_CORRUPT_RECORD_COLUMN = "_flawed"


def encode(records: DataFrame, sent_at: datetime | None = None) -> DataFrame:
    """Replace the record columns with a JSON `payload` that uses the external field names.

    Every message is timestamped with `sent_at`, which defaults to the current local time.
    """
    timestamp = (
        (sent_at or datetime.now())
        .replace(tzinfo=None)
        .isoformat(timespec="microseconds")
    )
    fields = struct(*(col(name).alias(key) for name, key in MESSAGE_KEYS.items()))
    return (
        records.withColumn("ingested_at", lit(timestamp))
        .withColumn("payload", to_json(fields, {"ignoreNullFields": "false"}))
        .drop(*MESSAGE_FIELDS)
    )


def decode(messages: DataFrame, fields: Collection[str] = MESSAGE_FIELDS) -> DataFrame:
    """Parse `payload` and add `readable`, `ingested_at` and the record columns.

    If a payload is not one complete JSON object, `readable` is false and all its fields are null.
    Otherwise, a missing key or type mismatch nulls only that field. Pass `fields` to parse only
    the columns you need.
    """
    keys = {name: key for name, key in MESSAGE_KEYS.items() if name in fields}
    selected_fields = [
        StructField(key, MESSAGE_SCHEMA[name].dataType) for name, key in keys.items()
    ]
    schema = StructType(
        [*selected_fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    json_text = col("payload").cast("string")
    parsed = from_json(
        json_text, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    # Malformed JSON and type mismatches are both flagged as corrupt; only those rows are reparsed.
    is_readable = col("_parsed").isNotNull() & (
        col(f"_parsed.{_CORRUPT_RECORD_COLUMN}").isNull()
        | json_object_keys(json_text).isNotNull()
    )
    # explode() is an optimizer barrier, so later filters reuse the parsed value without reparsing.
    return messages.withColumn("_parsed", explode(array(parsed))).select(
        *messages.columns,
        is_readable.alias("readable"),
        *(col(f"_parsed.{key}").alias(name) for name, key in keys.items()),
    )
