"""Small corpora that are made up for the tests, and plain ways to the right answers."""

import random
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba co di fe gu ha jo ki lu mé no ña pi qua ro sü te vo wi zé".split()


def words(count: int, rng: random.Random) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(word_count: int, rng: random.Random) -> str:
    return " ".join(words(word_count, rng))


def replace_random_words(text: str, count: int, rng: random.Random) -> str:
    """Return `text` with `count` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so reading it does not start a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def read_texts(data_dir: Path) -> dict[int, str]:
    arrow_table = pq.read_table(data_dir / "documents.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist()))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    records = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v) for vec_id, v in rows
    ]
    return table(spark, records, "vec_id bigint, embedding array<float>")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with that name as its value."""
    return df.withColumns({name: lit(name) for name in names})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_top_k(
    vectors: dict[int, np.ndarray], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return (query id, rank, id, score) for each query's top `k` neighbours by inner product."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    results = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        hits = zip(ids[top_indices].tolist(), scores[top_indices].tolist())
        results += [(query_id, rank, *hit) for rank, hit in enumerate(hits, start=1)]
    return sorted(results)
