"""Readers and preprocessing settings for the corpus, stored as Parquet tables in one directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from primaledger.llm.mixing import MixLevel, MixConfig, sample_mixture
from primaledger.llm.sentence_pieces import load_model
from primaledger.llm.toxicity import train_toxicity
from primaledger.llm.window_classifier import WindowClassifier

PIECE_MODEL = "piece_bpe_32k.model"

# Documents have a source but no domain column. Unlisted sources default to web.
SOURCES_BY_DOMAIN = {
    "news": ("src1", "src2", "src3", "src4", "src5"),
    "books": ("src6", "src7", "src8"),
    "science": ("src9", "src10", "src11"),
}
TRAINING_MIX = MixConfig(
    levels=(
        MixLevel("domain", {"web": 45, "news": 20, "books": 20, "science": 15}),
        MixLevel("lang", {"en": 50, "de": 17, "fr": 17, "es": 16}, other_weight=5),
        MixLevel("source"),
    ),
    max_epochs=2,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 `quality` and `toxic` labels for a subset of documents, keyed by `doc_id`."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return true for the 20% of documents held out for classifier evaluation."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 5 == 0, lit(False))


def toxicity_classifier(spark: SparkSession, data_dir: str) -> WindowClassifier:
    """Train a toxicity classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_labels(spark, data_dir).filter(~is_held_out(col("doc_id")))
    return train_toxicity(read_documents(spark, data_dir), train_labels)


def training_mix(documents: DataFrame) -> DataFrame:
    """Sample documents according to `TRAINING_MIX`, adding `domain`, `epoch` and `n_tokens`."""
    cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in SOURCES_BY_DOMAIN.items()
    ]
    return sample_mixture(
        documents.withColumn("domain", coalesce(*cases, lit("web"))), TRAINING_MIX
    )


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """Load the corpus's SentencePiece model from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return load_model(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL)
