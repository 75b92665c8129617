"""Predefined queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    unhex,
)

from primaledger.llm import approximation_files, corpus, posting_lists, toxicity
from primaledger.llm.credentials import STRONG_RULES, find_credentials
from primaledger.llm.main_text import extract_main_text
from primaledger.llm.near_duplicates import cluster_near_duplicates
from primaledger.llm.repeated_passages import remove_repeated_passages
from primaledger.llm.sentence_pieces import encode_documents
from primaledger.llm.sharding import assign_shards, build_duplicate_edges
from primaledger.workspace import materialize

NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
SHARDS = 16


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(corpus.read_pages(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = posting_lists.searchable_vectors(corpus.read_embeddings(spark, data_dir))
    index = posting_lists.build_index(vectors)
    return posting_lists.nearest_neighbours(
        index, _sample_query_vectors(index.vectors), NEIGHBOURS
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours by integer inner product for every 20th embedding."""
    vectors = approximation_files.quantize_vectors(
        corpus.read_embeddings(spark, data_dir)
    )
    index = approximation_files.build_approximation_files(vectors)
    return approximation_files.exact_top_k(
        index, _sample_query_vectors(index.rows), NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents = corpus.read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        documents, corpus.toxicity_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        corpus.is_held_out(col("doc_id")).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum `doc_id` in its cluster of exact and near duplicates."""
    clusters = cluster_near_duplicates(corpus.read_documents(spark, data_dir))
    return clusters.select("doc_id", "class_id")


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids with parity and lossless round-trip checks."""
    return token_table(corpus.read_documents(spark, data_dir), tokenizer_dir).select(
        "doc_id", "token_ids", "n_tokens", "parity", "lossless"
    )


def token_table(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace each document's text with token ids, a token count and the two validation flags."""
    encoded = encode_documents(documents, corpus.piece_model(tokenizer_dir))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint")).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating exact duplicates."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata = materialize(
        corpus.read_documents(spark, data_dir).select(
            "doc_id",
            (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    edges = build_duplicate_edges(metadata, "digest")
    return assign_shards(metadata, col("size"), edges, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row for each time a document is sampled."""
    sampled = corpus.training_mix(corpus.read_documents(spark, data_dir))
    return sampled.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong match counts by kind, their digest, and all reported spans."""
    spans = col("credentials")
    strong_spans = F.filter(spans, lambda span: ~span["linked"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_credentials(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in STRONG_RULES),
        sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, repeated word count, and deduplicated text digest."""
    cleaned = remove_repeated_passages(corpus.read_documents(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def _sample_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0).select(
        "vec_id", "vector"
    )
