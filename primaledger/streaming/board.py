"""Streaming leaderboard of the top clients by running total amount.

A refund can drop a client from the leaderboard, so all totals are kept in both the streaming state
and a change log. However, each micro-batch ranks only its updated clients against a small candidate
list. The list ends in a cutoff row (`is_bar`), which no client outside the list outranks. It is
rebuilt from the change log only when refunds leave too few clients above the cutoff.
"""

from threading import Event

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from primaledger.functions.money import round_money
from primaledger.functions.numbers import zero_to_null
from primaledger.functions.text import keep_characters
from primaledger.operators.cleaning import has_client
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.ranking import order_by_total_desc, top_k
from primaledger.operators.summaries import total_by
from primaledger.operators.versions import keep_greatest
from primaledger.sources.merge_table import MergeTable
from primaledger.sources.messages import decode
from primaledger.sources.tables import archived_topic
from primaledger.sources.topics import Topic
from primaledger.streaming.change_log import ChangeLog
from primaledger.streaming.runner import run_batches, new_stream_folders
from primaledger.workspace import persisted

_TOTALS_DDL = "client string, total double, batch_id bigint"
_CANDIDATES_DDL = (
    "place bigint, client string, total double, is_bar boolean, on_board boolean"
)


def keep_client_board(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    progress_dir: str,
    stop: Event | None = None,
    *,
    size: int = 10,
    reserve: int = 1000,
) -> None:
    """Atomically overwrite the leaderboard at `output_dir` after each micro-batch.

    `read_board` never sees a partial update. Up to `reserve` clients beyond the top `size` are
    retained as candidates.
    """
    candidates_table = _open_candidates_table(spark, output_dir)
    totals_log = ChangeLog(
        spark,
        f"{output_dir}/totals",
        StructType.fromDDL(_TOTALS_DDL),
        _get_latest_totals,
    )
    records = decode(topic.stream(spark), ["client", "amount"]).select(
        keep_characters(col("client")).alias("client"),
        zero_to_null(round_money(col("amount"))).alias("amount"),
    )
    totals = total_by(
        filter_without_pushdown(records, has_client() & isnotnull("amount")), ["client"]
    )

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        with persisted(updated_totals):
            totals_log.append(
                updated_totals.withColumn("batch_id", lit(batch_id).cast("bigint")),
                batch_id,
            )
            top_rows = _collect_to_cutoff(
                _merge_candidates(candidates_table.read(), updated_totals),
                size + reserve,
            )
        if top_rows and top_rows[-1]["is_bar"] and len(top_rows) <= size:
            top_rows = _collect_to_cutoff(
                totals_log.read().withColumn("is_bar", lit(False)), size + reserve
            )
        rows = [row | {"on_board": row["place"] <= size} for row in top_rows]
        arrow_table = pa.Table.from_pylist(
            rows, to_arrow_schema(candidates_table.schema)
        )
        candidates_table.merge(
            spark.createDataFrame(arrow_table),
            lambda _old, new: new,
            "stream",
            batch_id,
        )

    run_batches(
        totals, process_batch, output_dir, progress_dir, stop, output_mode="update"
    )


def read_board(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the leaderboard as of the last completed micro-batch, ordered by rank."""
    leaderboard = _open_candidates_table(spark, output_dir).read().where("on_board")
    return leaderboard.select("place", "client", "total").orderBy("place")


def _open_candidates_table(spark: SparkSession, output_dir: str) -> MergeTable:
    return MergeTable(
        spark, f"{output_dir}/board", StructType.fromDDL(_CANDIDATES_DDL), part=lit(0)
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    return keep_greatest(totals, ["client"], ["batch_id"])


def _merge_candidates(candidates: DataFrame, updated_totals: DataFrame) -> DataFrame:
    """Upsert the updated client totals into the candidates, leaving the cutoff row unchanged."""
    updated_totals = updated_totals.withColumn("is_bar", lit(False))
    unchanged = candidates.join(updated_totals, ["client", "is_bar"], "anti")
    return updated_totals.unionByName(unchanged.select(updated_totals.columns))


def _collect_to_cutoff(candidates: DataFrame, max_candidates: int) -> list[dict]:
    """Collect the top-ranked rows up to and including the cutoff row.

    If more than `max_candidates` rows rank above the cutoff, the first excess row becomes the new
    cutoff.
    """
    ranked = top_k(
        candidates, order_by_total_desc("client", "is_bar"), max_candidates + 1
    )
    top_rows = []
    for row in map(
        Row.asDict, ranked.select("place", "client", "total", "is_bar").collect()
    ):
        top_rows.append(
            row | {"is_bar": row["is_bar"] or row["place"] > max_candidates}
        )
        if top_rows[-1]["is_bar"]:
            break
    return top_rows


def stream_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived topic to the end and return the final top ten clients."""
    output_dir, progress_dir = new_stream_folders(spark, "client-board")
    keep_client_board(spark, archived_topic(data_dir), output_dir, progress_dir)
    return read_board(spark, output_dir)
