"""Training data pipeline: filter, deduplicate, redact, resample and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. Stages
process texts without truncation and return an empty DataFrame for empty input. All but the last
preserve their input columns, including extra columns with any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from primaledger.llm import corpus
from primaledger.llm.credentials import redact_credentials
from primaledger.llm.near_duplicates import drop_near_duplicates
from primaledger.llm.queries import token_table
from primaledger.llm.rows import select_with_passthrough, restore_with_results
from primaledger.llm.toxicity import drop_toxic
from primaledger.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, corpus.toxicity_classifier(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Repeated rows count as duplicates, as do null and empty texts. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` for the affected documents. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    redacted_df = redact_credentials(
        select_with_passthrough(docs, "doc_id", "text", "n_chars")
    )
    length = when(size("credentials") > 0, F.length("text")).otherwise(col("n_chars"))
    return restore_with_results(redacted_df, text=col("text"), n_chars=length)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to the target weights, returning one row per sample.

    A null language or source forms its own group, and duplicate rows are sampled together.
    """
    return restore_with_results(
        corpus.training_mix(
            select_with_passthrough(docs, "doc_id", "text", "lang", "source")
        )
    )


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, verified by a round-trip decode.

    Null and empty texts produce no ids. Extra columns that clash with output names are overwritten.
    """
    return token_table(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", with_secrets_masked),
    ("mixing", mixed_to_weights),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in `sf_dir`, materializing each stage's output."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
