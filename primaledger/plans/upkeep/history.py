"""Record change history (SCD Type 2), rebuilt from topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from primaledger.operators.running import with_preceding_max, with_running_totals
from primaledger.operators.versions import extract_record_versions
from primaledger.schema import POSITION_COLUMNS, RECORD_COLUMNS
from primaledger.sources.messages import decode
from primaledger.sources.tables import archived_topic
from primaledger.workspace import materialize

_TRACKED_COLUMNS = [name for name in RECORD_COLUMNS if name != "income_id"]


def build_change_history(messages: DataFrame) -> DataFrame:
    """Return one row per record `version`, with its validity interval and `changed` fields.

    Messages are ordered by send time, partition and offset. Consecutive duplicates are dropped,
    but reverting to earlier values creates a new version. Each id's messages are compared and
    numbered in blocks to handle heavily skewed ids.
    """
    sort_key = struct("sent_at", *POSITION_COLUMNS).alias("moment")
    message = struct(sort_key, *_TRACKED_COLUMNS).alias("message")
    events = materialize(
        extract_record_versions(messages).select("income_id", message).distinct()
    )
    current = col("message")
    previous = col("earlier_maximum")
    changed_fields = [
        when(~current[name].eqNullSafe(previous[name]), name)
        for name in _TRACKED_COLUMNS
    ]
    changes = (
        with_preceding_max(events, "message", "message.moment", ["income_id"])
        .withColumn(
            "changed",
            when(previous.isNull(), "").otherwise(concat_ws(",", *changed_fields)),
        )
        .filter(previous.isNull() | (col("changed") != ""))
        .select("income_id", "message.*", "changed")
    )
    versioned = with_running_totals(
        changes, ["moment"], {"versions": lit(1)}, ["income_id"]
    )
    version = col("running_versions")
    valid_from = col("moment.sent_at")
    end_times = versioned.select("income_id", version - 1, valid_from)
    return (
        versioned.withColumn("version", version)
        .join(
            end_times.toDF("income_id", "version", "valid_to"),
            ["income_id", "version"],
            "left",
        )
        .select(
            "income_id",
            "version",
            *_TRACKED_COLUMNS,
            valid_from.alias("valid_from"),
            "valid_to",
            (version == col("overall_versions")).alias("is_current"),
            "changed",
        )
    )


def record_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each record in the archived topic, with the fields that changed."""
    return build_change_history(decode(archived_topic(data_dir).read(spark)))
