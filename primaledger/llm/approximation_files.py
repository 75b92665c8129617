"""Exact top-k inner product search on integer vectors using vector-approximation files (VA-files).

Each block has its own quantization grid, and each vector is encoded as one byte-sized cell index
per dimension. A query scans these codes to get lower and upper bounds on every score, then computes
exact scores in descending order of upper bound until no remaining candidate can enter the top k
(Weber, Schek and Blott, VLDB 1998). An upper bound on the score corresponds to a lower bound on
the distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from primaledger.llm.arrays import lengths_to_offsets, make_arrow_group_func, list_array
from primaledger.llm.vector_search import (
    BLOCK_ROWS,
    iter_row_batches,
    assign_hash_blocks,
    to_matrix,
    search_blocks,
    squared_norm,
    replicate_to_blocks,
    build_top_k_table,
    filter_valid_vectors,
)
from primaledger.workspace import materialize

SCALE = 64
CELL_BITS = 5
_GRID_TYPE = pa.list_(pa.int64())
# Limits memory use: each query in a batch holds two bounds for every vector in the block.
_REFINE_BATCH_SIZE = 32
# Use enough chunks per rank that a query's top vectors rarely fall in the same chunk.
_CHUNKS_PER_RANK = 4


@dataclass(frozen=True)
class ApproximationFiles:
    """VA-file index. `rows` holds each vector's `block`, `vec_id`, `vector` and `cells`.

    The first row of each block also stores the grid's `origins` and cell `widths`.
    """

    rows: DataFrame
    blocks: int


def quantize_vectors(df: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return `vec_id` and an integer `vector`, computed element-wise as floor(embedding * scale).

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is
    large enough that a score could overflow 64 bits. Duplicate ids keep the vector that sorts
    first. Other columns are ignored.
    """
    max_squared_norm = 2.0**62 / scale**2
    valid_df = filter_valid_vectors(df, lambda v: squared_norm(v) < max_squared_norm)
    return valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x * scale))
    )


def build_approximation_files(
    vectors_df: DataFrame, cell_bits: int = CELL_BITS, block_rows: int = BLOCK_ROWS
) -> ApproximationFiles:
    """Index the output of `quantize_vectors`, using 2 ** `cell_bits` cells per dimension."""
    if not 0 < cell_bits <= 8:
        raise ValueError("A cell number takes from 1 to 8 bits")
    blocked_df, num_blocks = assign_hash_blocks(vectors_df, block_rows)
    index_df = blocked_df.groupBy("block").applyInArrow(
        make_arrow_group_func(_approximate_block, cell_bits),
        "vec_id bigint, vector array<bigint>, block int, cells binary, "
        "origins array<bigint>, widths array<bigint>",
    )
    return ApproximationFiles(materialize(index_df), num_blocks)


def exact_top_k(index: ApproximationFiles, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `vec_id`, `score`.

    `queries` must come from `quantize_vectors`. Self-matches are excluded by id, and ties are
    broken by lowest id. Shorter vectors are zero-padded. If there are fewer than `k` other rows,
    all are returned. The result is empty if there are no other rows or no queries.
    """
    replicated_df = replicate_to_blocks(queries, index.blocks)
    search_func = partial(_search_file, k)
    return search_blocks(
        index.rows, replicated_df, search_func, index.blocks, k, "bigint"
    )


def refine_candidates(
    queries: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score candidates `k` at a time by descending upper bound until none can enter the top k.

    Queries are processed as a batch, with one row of bounds each. Yields indices into the flattened
    bounds along with the exact scores. On tied scores, the earlier row ranks higher.
    """
    queries, lower, upper = np.atleast_2d(queries, lower, upper)
    k = min(k, len(vectors))
    flat_candidates = np.flatnonzero(
        upper >= _kth_largest_lower_bound(k, lower)[:, None]
    )
    counts = np.bincount(flat_candidates // len(vectors))
    candidates = to_matrix(list_array(lengths_to_offsets(counts), flat_candidates))
    valid_mask = np.arange(candidates.shape[1]) < counts[:, None]
    order = np.argsort(
        np.where(valid_mask, -upper.take(candidates), np.inf), kind="stable"
    )
    candidates = np.take_along_axis(candidates, order, axis=1)

    top_scores = np.full((len(queries), k), np.iinfo(np.int64).min)
    for start in range(0, candidates.shape[1], k):
        active = valid_mask[:, start] & (
            upper.take(candidates[:, start]) >= top_scores[:, 0]
        )
        if not active.any():
            return
        indices = candidates[active, start : start + k]
        batch_mask = valid_mask[active, start : start + k]
        scores = np.einsum(
            "qkd,qd->qk", vectors[indices % len(vectors)], queries[active]
        )
        # Padding only occurs in a query's last iteration, after which its top scores are unused.
        top_scores[active] = np.sort(np.hstack([top_scores[active], scores]))[:, -k:]
        yield indices[batch_mask], scores[batch_mask]


def _kth_largest_lower_bound(k: int, values: np.ndarray) -> np.ndarray:
    """Return each row's k-th largest chunk maximum, a lower bound on its k-th largest value."""
    chunk_size = max(values.shape[1] // (_CHUNKS_PER_RANK * k), 1)
    maxima = np.maximum.reduceat(
        values, np.arange(0, values.shape[1], chunk_size), axis=1
    )
    return np.partition(maxima, -k)[:, -k]


def _approximate_block(cell_bits: int, block: pa.Table) -> pa.Table:
    vectors = to_matrix(block["vector"])
    origins = vectors.min(axis=0)
    widths = ((vectors.max(axis=0) - origins) >> cell_bits) + 1
    cells = ((vectors - origins) // widths).astype(np.uint8)
    null_padding = [None] * (len(block) - 1)
    return (
        block.append_column("cells", pa.array([row.tobytes() for row in cells]))
        .append_column("origins", pa.array([origins, *null_padding], _GRID_TYPE))
        .append_column("widths", pa.array([widths, *null_padding], _GRID_TYPE))
    )


def _search_file(k: int, block: pa.Table, queries: pa.Table) -> pa.Table:
    origins, widths = (
        to_matrix(block[name].drop_null())[0] for name in ("origins", "widths")
    )
    cells = np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8).reshape(
        len(block), -1
    )
    radii = (widths - 1) / 2
    centres = (origins + cells * widths + radii).astype(np.float32)
    # Bounds are computed in float32, so widen them by more than the worst-case rounding error.
    radii += (
        (len(radii) + 4)
        * np.finfo(np.float32).eps
        * (np.abs(centres).max(axis=0) + radii)
    )

    vectors = to_matrix(block["vector"])
    ids = block["vec_id"].to_numpy()
    query_vectors = to_matrix(queries["vector"], len(origins))
    query_ids = queries["vec_id"].to_numpy()

    def search_batch(batch: np.ndarray) -> pa.Table:
        estimates = query_vectors[batch].astype(np.float32) @ centres.T
        margin = (np.abs(query_vectors[batch]) @ radii[:, None]).astype(np.float32)
        # Request k + 1 because the top results may include a self-match.
        refined = refine_candidates(
            query_vectors[batch], estimates - margin, estimates + margin, vectors, k + 1
        )
        indices, scores = map(np.concatenate, zip(*refined))
        query_rows = indices // len(ids)
        match_ids = ids[indices % len(ids)]
        not_self = match_ids != query_ids[batch[query_rows]]
        query_rows = query_rows[not_self]
        match_ids = match_ids[not_self]
        scores = scores[not_self]
        return build_top_k_table(
            queries.slice(batch[0], len(batch)), query_rows, match_ids, scores, k
        )

    batch_results = map(
        search_batch, iter_row_batches(np.arange(len(queries)), _REFINE_BATCH_SIZE)
    )
    return pa.concat_tables(batch_results).combine_chunks()
