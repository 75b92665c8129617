"""Shared vector search utilities: vector validation, bounded-size blocks and top-k merging.

An index is a table whose rows are grouped into numbered blocks. Queries are routed to the blocks
they probe, each task searches one block for a bounded batch of queries, and the results are merged.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from primaledger.llm.arrays import (
    lengths_to_offsets,
    group_offsets,
    list_array,
    concat_ranges,
)
from primaledger.operators.joins import lookup

BLOCK_ROWS = 4096
QUERIES_PER_TASK = 4096
QUERY_BATCH_SIZE = 128
_LISTS_PER_MERGE = 256
_PART_ROWS = 128
_SCORE_TYPES = {"bigint": np.int64, "double": np.float64}
_HITS_SCHEMA = "query_id bigint, block int, found array<struct<cost:{},vec_id:bigint>>"

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
Searcher = Callable[[pa.Table, pa.Table], pa.Table]


def filter_valid_vectors(
    rows: DataFrame, condition: Callable[[Column], Column]
) -> DataFrame:
    """Return `vec_id` and `vector` for rows with an id and a finite `embedding` meeting `condition`.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return (
        rows.filter(col("vec_id").isNotNull() & when(is_finite, condition(vector)))
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded, and truncated to `width` if it is given."""
    lists = pa.chunked_array(vectors).combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    rows = np.zeros((len(lists), lengths.max(initial=width or 1)), values.dtype)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    return np.ascontiguousarray(rows[:, :width])


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in a fixed summation order, unlike matmul, so equal vectors tie."""
    return np.einsum("...qd,...vd->...qv", queries, vectors)


def iter_row_batches(
    rows: np.ndarray, batch_size: int = QUERY_BATCH_SIZE
) -> Iterator[np.ndarray]:
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def assign_hash_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Hash each vector to a `block` of about `block_rows` rows, and also return the block count."""
    num_blocks = max(ceil(vectors.count() / block_rows), 1)
    block = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    return vectors.withColumn("block", block), num_blocks


def replicate_to_blocks(queries: DataFrame, num_blocks: int) -> DataFrame:
    return queries.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))


def search_blocks(
    index: DataFrame,
    probes: DataFrame,
    search_fn: Searcher,
    num_blocks: int,
    k: int,
    score_type: str,
) -> DataFrame:
    """Return each query's top `k` in the blocks it probes: `query_id`, `rank`, `vec_id`, `score`.

    A block with too many queries for one task is replicated, with queries salted across replicas.
    """
    # Queries often come from the index, so re-alias their columns to avoid self-join ambiguity.
    probes = probes.toDF(*probes.columns)
    num_replicas = F.ceil(count("*") / QUERIES_PER_TASK).alias("copies")
    replica_counts = probes.groupBy("block").agg(num_replicas)
    salted_probes = lookup(probes, replica_counts, ["block"]).withColumn(
        "copy", pmod(xxhash64("vec_id"), col("copies"))
    )
    replicated_index = lookup(index, replica_counts, ["block"]).withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )

    def search_if_nonempty(block: pa.Table, queries: pa.Table) -> pa.Table:
        if len(block) and len(queries):
            return search_fn(block.sort_by("vec_id"), queries)
        empty = np.empty(0, np.int64)
        return build_top_k_table(
            queries, empty, empty, np.empty(0, _SCORE_TYPES[score_type]), k
        )

    hits = (
        replicated_index.groupBy("block", "copy")
        .cogroup(salted_probes.groupBy("block", "copy"))
        .applyInArrow(search_if_nonempty, _HITS_SCHEMA.format(score_type))
    )
    top_k = F.slice("found", 1, k)
    sorted_hits = sort_array(flatten(collect_list(top_k))).alias("found")
    # Duplicates are adjacent after sorting; `array_distinct` would compare all pairs of structs.
    distinct_hits = F.filter(
        "found", lambda hit, i: ~hit.eqNullSafe(get("found", i - 1))
    )
    while num_blocks > 1:
        merge_group = floor(col("block") / _LISTS_PER_MERGE).alias("block")
        hits = (
            hits.groupBy("query_id", merge_group)
            .agg(sorted_hits)
            .withColumn("found", distinct_hits)
        )
        num_blocks = ceil(num_blocks / _LISTS_PER_MERGE)
    return hits.select("query_id", posexplode(top_k).alias("place", "hit")).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0 - col("hit.cost")).alias("score"),
    )


def build_top_k_table(
    queries: pa.Table, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Build a `Searcher` result from hits, each a row index into `queries`, an id and a score."""
    (_, ids, scores), counts = _select_top_k_hits(rows, ids, scores, len(queries), k)
    hits = pa.StructArray.from_arrays([-scores, ids], ["cost", "vec_id"])
    hit_lists = list_array(lengths_to_offsets(counts), hits)
    return pa.table(
        {"query_id": queries["vec_id"], "block": queries["block"], "found": hit_lists}
    )


def _select_top_k_hits(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, queries: int, k: int
) -> tuple[Hits, np.ndarray]:
    """Return each query's top `k` distinct hits, ordered by query, and the hit count per query."""
    order = np.lexsort((ids, -scores, rows))
    order = order[group_offsets(rows[order], ids[order])[:-1]]
    offsets = np.searchsorted(rows[order], np.arange(queries + 1))
    counts = np.minimum(np.diff(offsets), k)
    top_indices = order[concat_ranges(offsets[:-1], counts)]
    return (rows[top_indices], ids[top_indices], scores[top_indices]), counts


def best_hits(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> Hits:
    """Return the query row, id and score of each query's top `k + 1` hits, minus any self-match.

    `vectors` must be sorted by id.
    """
    scores = inner_products(queries, vectors)
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
    rows, ranks = np.nonzero(ids[top_indices] != query_ids[:, None])
    return rows, ids[top_indices[rows, ranks]], scores[rows, top_indices[rows, ranks]]


def search_parts(
    block: pa.Table,
    queries: pa.Table,
    parts: Iterable[tuple[slice, np.ndarray]],
    k: int,
) -> pa.Table:
    """Search the given `parts` of a block and return a `Searcher` result.

    Each part pairs an id-sorted slice of `block` with the sorted rows of the queries that probe it.

    A query's current k-th best score is the threshold for later hits. A matrix product prunes
    candidates that are certainly below it, and only the rest are scored by `inner_products`.
    """
    vectors = to_matrix(block["vector"])
    ids = block["vec_id"].to_numpy()
    query_vectors = to_matrix(queries["vector"], vectors.shape[1])
    query_ids = queries["vec_id"].to_numpy()
    tolerance = _rounding_tolerance(query_vectors, vectors)
    thresholds = np.full(len(queries), -np.inf)

    def update_thresholds_and_prune(
        rows: np.ndarray, hit_ids: np.ndarray, scores: np.ndarray
    ) -> Hits:
        """Update thresholds from hits sorted by query and rank, then drop the hits below them."""
        is_kth = np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1
        np.maximum.at(thresholds, rows[is_kth], scores[is_kth])
        meets_threshold = scores >= thresholds[rows]
        return rows[meets_threshold], hit_ids[meets_threshold], scores[meets_threshold]

    def search_part(part: slice, batch: np.ndarray) -> Iterator[Hits]:
        is_candidate = ~(
            query_vectors[batch] @ vectors[part].T
            < (thresholds[batch] - tolerance[batch])[:, None]
        )
        # With no threshold yet, or many ties, it is cheaper to score a query against the whole part.
        needs_full_scan = is_candidate.sum(axis=1) > k
        if len(full_scan_rows := batch[needs_full_scan]):
            rows, hit_ids, scores = best_hits(
                query_vectors[full_scan_rows],
                query_ids[full_scan_rows],
                vectors[part],
                ids[part],
                k,
            )
            yield update_thresholds_and_prune(full_scan_rows[rows], hit_ids, scores)
            is_candidate[needs_full_scan] = False
        for pairs in iter_row_batches(np.flatnonzero(is_candidate)):
            rows, positions = np.unravel_index(pairs, is_candidate.shape)
            rows = batch[rows]
            positions = part.start + positions
            scores = inner_products(
                query_vectors[rows, None], vectors[positions, None]
            ).ravel()
            is_not_self = ids[positions] != query_ids[rows]
            yield rows[is_not_self], ids[positions[is_not_self]], scores[is_not_self]

    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    num_unranked = 0
    for part, query_rows in parts:
        new_hits = [
            batch_hits
            for batch in iter_row_batches(query_rows)
            for batch_hits in search_part(part, batch)
        ]
        hits += new_hits
        num_unranked += sum(len(rows) for rows, _, _ in new_hits)
        # Ranking across parts needs a sort, so defer it until new hits average over k per query.
        if num_unranked > k * len(queries):
            ranked, _ = _select_top_k_hits(
                *map(np.concatenate, zip(*hits)), len(queries), k
            )
            hits = [update_thresholds_and_prune(*ranked)]
            num_unranked = 0
    return build_top_k_table(queries, *map(np.concatenate, zip(*hits)), k)


def _rounding_tolerance(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return a per-query upper bound on how much summation order can change any score."""
    score_bound = np.abs(queries).sum(axis=1) * max(vectors.max(), -vectors.min())
    return (
        2 * vectors.shape[1] * np.finfo(float).eps * score_bound + np.finfo(float).tiny
    )


def brute_force_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's exact top `k` by inner product, as ground truth for evaluating an index."""
    index, num_blocks = assign_hash_blocks(vectors, BLOCK_ROWS)
    probes = replicate_to_blocks(queries, num_blocks)
    return search_blocks(
        index, probes, partial(_brute_force_block, k), num_blocks, k, "double"
    )


def _brute_force_block(k: int, block: pa.Table, queries: pa.Table) -> pa.Table:
    starts = range(0, len(block), _PART_ROWS)
    query_rows = np.arange(len(queries))
    parts = ((slice(start, start + _PART_ROWS), query_rows) for start in starts)
    return search_parts(block, queries, parts, k)
