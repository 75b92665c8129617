"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Buckets are never expanded into all pairs, and never truncated:

1. Exact duplicates are collapsed to one representative document.
2. Documents that match in a band share a bucket, and each is verified against the bucket's pivot.
   This resolves every bucket of size two, and every bucket that turns out to be a single cluster.
3. Members of the remaining buckets are indexed by their rarest shingles, using just enough that
   any two similar documents share a posting list (prefix filtering). This prunes pairs that only
   share boilerplate. The top-ranked remaining members of each list are then verified against the
   others and removed, until no list contains more than one cluster.

Counts are partially aggregated before the shuffle, and the joins on buckets, shingles and pivots
are eligible for AQE skew-join splitting, so a single hot key can cover most of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from primaledger.llm.arrays import SLICE_BYTES, byte_lengths, list_array, chunk_by_size
from primaledger.llm.probminhash import Shingles, band_keys, similarity_upper_bound
from primaledger.llm.rows import (
    select_with_passthrough,
    join_group_aggregates,
    restore_with_results,
)
from primaledger.operators.components import connected_components
from primaledger.workspace import materialize

# Up to this rank, Spark applies the window group limit within each task before the shuffle.
_MAX_PIVOTS = 512
_PIVOT_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the similarity of their `shingle_words`-word shingles reaches `threshold`.

    With the default bands, the false negative rate at the threshold is three in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5

    @property
    def floor(self) -> float:
        """The threshold minus a tolerance for floating-point rounding error."""
        return self.threshold - 1e-9


def cluster_near_duplicates(
    documents: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add `class_id`, the minimum `doc_id` in the row's connected component of similar texts.

    All rows are retained. Null, empty and blank texts are duplicates of each other, and texts
    shorter than a shingle match only if their words are identical. Rows that share an id are one
    document, with the matches of all its texts. Rows with a null id are skipped and get a null
    `class_id`. An existing `class_id` column is replaced, and all other columns pass through.
    """
    clusters = _find_clusters(documents, likeness)
    rows = select_with_passthrough(documents, col("doc_id").alias("node")).join(
        clusters, "node", "left"
    )
    return restore_with_results(rows, class_id=coalesce("least", "node"))


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each cluster, with its columns unchanged.

    Ties on that id are broken by a hash of the text. All rows with a null id are retained.
    """
    duplicate_ids = (
        _find_clusters(documents, likeness)
        .filter("node > least")
        .selectExpr("node AS doc_id")
    )
    has_id = col("doc_id").isNotNull()
    rows = select_with_passthrough(
        documents.filter(has_id), "doc_id", xxhash64("text").alias("lot")
    )
    # The join key is also the window partition key, so the texts are shuffled only once.
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("lot"))
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return restore_with_results(deduplicated).union(documents.filter(~has_id))


def _find_clusters(documents: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Map each `node` with an exact or near duplicate to its cluster's minimum id (`least`)."""
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    components = _find_duplicate_components(texts, likeness)
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    return materialize(
        join_group_aggregates(components, min_ids, "component").select("node", "least")
    )


def _find_duplicate_components(
    texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return the connected `component` of each `node` that has an exact or near duplicate."""
    signatures = materialize(
        texts.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
            partial(_compute_lsh_bands, likeness),
            "doc_id bigint, digest binary, buckets array<bigint>",
        )
    )
    representatives = signatures.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    exact_matches = join_group_aggregates(
        signatures, representatives.toDF("digest", "b"), "digest"
    )
    edges = exact_matches.selectExpr("doc_id AS a", "b")
    bucket_entries = signatures.join(
        representatives, ["digest", "doc_id"], "left_semi"
    ).select("doc_id", explode("buckets").alias("list"))
    buckets = bucket_entries.groupBy("list").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    collisions = join_group_aggregates(
        bucket_entries, buckets.filter(col("n") > 1), "list"
    )
    members = materialize(collisions.repartition("doc_id"))
    texts = materialize(
        texts.join(members.select("doc_id"), "doc_id", "left_semi").distinct()
    )

    pairs = members.filter(col("doc_id") != col("leader")).select("doc_id", "leader")
    edges = materialize(edges.union(_verify_candidate_pairs(pairs, texts, likeness)))
    clusters = connected_components(edges)

    large_bucket_members = _with_cluster_id(members.filter(col("n") > 2), clusters)
    unresolved_buckets = (
        large_bucket_members.groupBy("list")
        .agg(_has_multiple_clusters())
        .filter("is_mixed")
    )
    unresolved_ids = (
        join_group_aggregates(large_bucket_members, unresolved_buckets, "list")
        .select("doc_id")
        .distinct()
    )
    postings = _build_prefix_index(
        texts.join(unresolved_ids, "doc_id", "left_semi"), likeness
    )
    num_pivots = 1
    while not (
        postings := materialize(
            _filter_unresolved_candidates(
                _with_cluster_id(postings, clusters), likeness
            )
        )
    ).isEmpty():
        pairs, postings = _pair_with_pivots(postings, num_pivots, likeness)
        new_edges = materialize(_verify_candidate_pairs(pairs, texts, likeness))
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            clusters = connected_components(edges)
        num_pivots = min(num_pivots * _PIVOT_GROWTH_FACTOR, _MAX_PIVOTS)
    return clusters


def _with_cluster_id(postings: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = postings.join(clusters.toDF("doc_id", "class"), "doc_id", "left")
    return joined.withColumn("class", coalesce("class", "doc_id"))


def _has_multiple_clusters() -> Column:
    return (F.min("class") < F.max("class")).alias("is_mixed")


def _build_prefix_index(texts: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Index each document by the shingles that could be the rarest it shares with a near duplicate.

    The `rest` struct describes the suffix made of that shingle and all more frequent ones: their
    count `n`, their `share` of the document's weight, and the minimum share per shingle, `unit`.
    """
    shingles = materialize(
        texts.withColumn("version", xxhash64("text")).mapInArrow(
            partial(_explode_shingles, likeness),
            "doc_id bigint, version bigint, list bigint, weight double, unit double",
        )
    )
    frequencies = shingles.groupBy("list").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "list"
    )
    cumulative_window = frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("weight").over(cumulative_window) * col("unit")
    suffix = struct(
        share.alias("share"), count("*").over(cumulative_window).alias("n"), "unit"
    )
    shared_shingles = join_group_aggregates(shingles, frequencies, "list")
    postings = shared_shingles.select("list", "doc_id", suffix.alias("rest"))
    return materialize(postings.filter(col("rest.share") >= likeness.floor))


def _max_weight_share(suffix: Column, num_shingles: Column) -> Column:
    """Return the maximum share of a document's weight in `num_shingles` shingles of its suffix."""
    return (
        suffix["share"] - greatest(suffix["n"] - num_shingles, lit(0)) * suffix["unit"]
    )


def _filter_unresolved_candidates(
    postings: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Keep postings in multi-cluster lists whose similarity upper bound reaches the threshold.

    `is_central` marks the cluster of the list member with the highest suffix weight share.
    """
    suffix = col("rest")
    list_stats = postings.groupBy("list").agg(
        _has_multiple_clusters(),
        F.max(struct(suffix["share"], "class"))["class"].alias("central"),
        *(F.max(suffix[field]).alias(field) for field in ("share", "n", "unit")),
        F.max(_max_weight_share(suffix, lit(0))).alias("surplus"),
    )
    max_match_share = least("share", col("surplus") + suffix["n"] * col("unit"))
    return (
        join_group_aggregates(postings, list_stats.filter("is_mixed"), "list")
        .filter(
            similarity_upper_bound(_max_weight_share(suffix, col("n")), max_match_share)
            >= likeness.floor
        )
        .select(*postings.columns, (col("class") == col("central")).alias("is_central"))
    )


def _pair_with_pivots(
    postings: DataFrame, num_pivots: int, likeness: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs of each list's members and pivots, and the non-pivot postings.

    Up to `num_pivots` pivots come from the central cluster, to merge other members into it, and as
    many from outside it, since a list is resolved once only the central cluster remains.
    """
    rank_window = Window.partitionBy("list", "is_central").orderBy(
        desc("rest"), "doc_id"
    )
    ranked = postings.withColumn("rank", F.row_number().over(rank_window))
    pivots = materialize(ranked.filter(col("rank") <= num_pivots))
    suffix = col("rest")
    pivot_suffix = col("leader.rest")
    upper_bound = similarity_upper_bound(
        _max_weight_share(suffix, pivot_suffix["n"]),
        _max_weight_share(pivot_suffix, suffix["n"]),
    )
    pairs = (
        pivots.select("list", struct("doc_id", "rest", "class").alias("leader"))
        .join(postings, "list")
        .filter((col("class") != col("leader.class")) & (upper_bound >= likeness.floor))
        .select(greatest("doc_id", "leader.doc_id"), least("doc_id", "leader.doc_id"))
    )
    join_keys = ["list", "doc_id", "rest"]
    return pairs, postings.select(join_keys).join(pivots, join_keys, "left_anti")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return the id pairs whose exact similarity meets the threshold, as edges from `a` to `b`."""
    return (
        pairs.toDF("a", "b")
        .distinct()
        .join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .mapInArrow(partial(_filter_similar_pairs, likeness), "a bigint, b bigint")
    )


def _iter_batch_chunks(
    batches: Iterator[pa.RecordBatch], *text_columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by byte size, allowing 500 extra bytes per row for computing its signature."""
    for batch in batches:
        for chunk in chunk_by_size(
            500 + sum(byte_lengths(batch[name]) for name in text_columns), SLICE_BYTES
        ):
            yield batch[chunk]


def _compute_lsh_bands(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_batch_chunks(batches, "text"):
        shingles = Shingles.of(rows["text"], likeness.shingle_words)
        keys = band_keys(
            shingles.signatures(likeness.bands * likeness.band_rows), likeness.bands
        )
        buckets = list_array(
            np.arange(len(rows) + 1) * likeness.bands, keys.ravel().view(np.int64)
        )
        yield rows.select(["doc_id", "digest"]).append_column("buckets", buckets)


def _explode_shingles(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_batch_chunks(batches, "text"):
        shingles = Shingles.of(rows["text"], likeness.shingle_words)
        yield (
            rows.select(["doc_id", "version"])
            .take(shingles.owners)
            .append_column("list", pa.array(shingles.hashes.view(np.int64)))
            .append_column("weight", pa.array(shingles.weights))
            .append_column(
                "unit", pa.array(1 / shingles.total_weights()[shingles.owners])
            )
        )


def _filter_similar_pairs(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in _iter_batch_chunks(batches, "text_a", "text_b"):
        texts = pa.concat_arrays([pairs["text_a"], pairs["text_b"]]).dictionary_encode()
        shingles = Shingles.of(texts.dictionary, likeness.shingle_words)
        pair_indices = np.split(texts.indices.to_numpy(), 2)
        similarities = [
            shingles.similarity(a, b, likeness.floor) for a, b in zip(*pair_indices)
        ]
        yield pairs.select(["a", "b"]).filter(np.array(similarities) >= likeness.floor)
