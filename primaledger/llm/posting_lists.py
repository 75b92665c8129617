"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The design follows Chen et al., "SPANN" (NeurIPS 2021). Vectors are assigned to the centroids of
balanced clusters, and those near a boundary are replicated to several. A query traverses a centroid
graph and probes the lists of centroids within a distance ratio of the nearest one. The required
ratio depends on the data, so it is calibrated against brute force on a sample of the queries.

MIPS is reduced to nearest neighbour search by adding a dimension that gives all vectors the same
norm (Bachrach et al., RecSys 2014). Scores are always computed on the original vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exists,
    explode,
    floor,
    lit,
    pmod,
    size,
    sqrt,
    xxhash64,
)

from primaledger.llm.arrays import (
    lengths_to_offsets,
    group_offsets,
    list_array,
    concat_ranges,
)
from primaledger.llm.centroid_graph import CentroidGraph, squared_distances
from primaledger.llm.vector_search import (
    brute_force_top_k,
    iter_row_batches,
    to_matrix,
    search_blocks,
    search_parts,
    squared_norm,
    filter_valid_vectors,
)
from primaledger.workspace import materialize

TARGET_RECALL = 0.96
CALIBRATION_QUERIES = 256


@dataclass(frozen=True)
class IndexSettings:
    """Lists hold about `list_rows` vectors before replication; tasks search `block_rows` postings.

    Centroids are fitted on a sample of at most `sample_values` scalars, with at least eight vectors
    per centroid. This caps the graph size; beyond it, lists grow longer. A vector is assigned to at
    most `replicas` centroids, each within `boundary_ratio` times the distance to its nearest.
    """

    list_rows: int = 64
    block_rows: int = 16_384
    sample_values: int = 2**22
    replicas: int = 4
    boundary_ratio: float = 1.1
    seed: int = 0


@dataclass(frozen=True)
class Router:
    """Routes vectors and queries to centroids. `longest` is the maximum indexed vector norm."""

    graph: CentroidGraph
    longest: float
    settings: IndexSettings

    @property
    def width(self) -> int:
        return self.graph.centroids.shape[1] - 1

    def lists_of(self, vectors: pa.Array) -> np.ndarray:
        """Return the posting list ids assigned to each vector, padded with -1."""
        points = _augment_vectors(to_matrix(vectors, self.width), self.longest)
        limits = self.settings.boundary_ratio, self.settings.replicas
        return np.vstack(
            [self.graph.closures(batch, *limits) for batch in iter_row_batches(points)]
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        points = to_matrix(vectors, self.width)
        norms = np.maximum(
            np.linalg.norm(points, axis=1, keepdims=True), np.finfo(float).tiny
        )
        return np.pad(points / norms, ((0, 0), (0, 1))).astype(np.float32)


@dataclass(frozen=True)
class PostingIndex:
    """`postings` has `list`, `block`, `vec_id` and `vector`; `sizes` is its row count per list.

    Lists are concatenated and partitioned into blocks, so a list skewed by many identical vectors
    spans several blocks and is searched by several tasks.
    """

    vectors: DataFrame
    postings: DataFrame
    sizes: np.ndarray
    router: Router


def searchable_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id` and the `embedding`, cast to double precision, as `vector`.

    A row is dropped if its id is null, or its vector is null, empty or zero or has a null or
    non-finite component. Rows that share an id are deduplicated by keeping the minimum vector.
    Other columns are ignored.
    """
    return filter_valid_vectors(
        embeddings, lambda vector: exists(vector, lambda x: x != 0)
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> PostingIndex:
    """Build a posting list index over the output of `searchable_vectors`."""
    vectors = materialize(vectors)
    router = _fit_router(vectors, settings)
    schema = "vec_id bigint, vector array<double>, lists array<bigint>"
    assignments = materialize(
        vectors.mapInArrow(partial(_assign_posting_lists, router), schema)
    )
    exploded = assignments.withColumn("list", explode("lists"))
    counts = exploded.groupBy("list").count().toArrow()
    sizes = np.zeros(len(router.graph.centroids), np.int64)
    sizes[counts["list"].to_numpy()] = counts["count"].to_numpy()

    layout = vectors.sparkSession.createDataFrame(
        pa.table(
            {
                "list": np.arange(len(sizes)),
                "start": lengths_to_offsets(sizes)[:-1],
                "size": sizes,
            }
        )
    )
    position = col("start") + pmod(xxhash64("vec_id"), col("size"))
    postings = exploded.join(broadcast(layout), "list").select(
        "list",
        floor(position / settings.block_rows).cast("int").alias("block"),
        "vec_id",
        "vector",
    )
    return PostingIndex(vectors, postings, sizes, router)


def calibrate(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    sample_size: int = CALIBRATION_QUERIES,
) -> float:
    """Return the smallest distance ratio that achieves `recall` at `k` on a query sample."""
    sample = materialize(queries.orderBy(xxhash64("vec_id")).limit(sample_size))
    ground_truth = brute_force_top_k(index.vectors, sample, k).select(
        "query_id", "vec_id"
    )
    pairs = (
        index.vectors.join(broadcast(materialize(ground_truth)), "vec_id")
        .join(broadcast(sample.toDF("query_id", "query")), "query_id")
        .toArrow()
    )
    if not len(pairs):
        return 1.0
    router, required_ratios = index.router, []
    points = router.query_points(pairs["query"])
    list_ids = router.lists_of(pairs["vector"])
    list_ids = np.where(list_ids >= 0, list_ids, list_ids[:, :1])
    for batch in iter_row_batches(np.arange(len(pairs))):
        distances = np.maximum(
            squared_distances(points[batch], router.graph.centroids), 1e-6
        )
        target_distances = np.take_along_axis(distances, list_ids[batch], axis=1).min(
            axis=1
        )
        required_ratios.append(np.sqrt(target_distances / distances.min(axis=1)))
    return (
        float(np.quantile(np.concatenate(required_ratios), recall, method="higher"))
        + 1e-5
    )


def nearest_neighbours(
    index: PostingIndex, queries: DataFrame, k: int, ratio: float | None = None
) -> DataFrame:
    """Return the approximate top `k` by inner product as `query_id`, `rank`, `vec_id`, `score`.

    `queries` come from `searchable_vectors`. If omitted, the distance `ratio` is calibrated on
    them. A query never matches its own id, ranks start at 1, and ties go to the smaller id.
    Shorter vectors are zero-padded. Every query probes enough lists to return `k` rows if that many
    exist; with no other rows, or no queries, the result is empty.
    """
    queries = materialize(queries)
    ratio = ratio or calibrate(index, queries, k)
    probes = queries.mapInArrow(
        partial(_route_queries, index.router, index.sizes, ratio, k),
        "vec_id bigint, vector array<double>, block int, lists array<bigint>",
    )
    num_blocks = ceil(index.sizes.sum() / index.router.settings.block_rows)
    search = partial(_search_lists, k)
    return search_blocks(
        index.postings, materialize(probes), search, num_blocks, k, "double"
    )


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
    return np.hstack([scaled, extra_component]).astype(np.float32)


def _fit_router(vectors: DataFrame, settings: IndexSettings) -> Router:
    norm = sqrt(squared_norm(col("vector")))
    num_rows, dim, max_norm = vectors.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    if not num_rows:
        return Router(
            CentroidGraph.fit(np.zeros((1, 2), np.float32), 1, 0), 1.0, settings
        )
    sample_size = ceil(settings.sample_values / dim)
    sample_hash = xxhash64(lit(settings.seed), "vec_id")
    # Without this filter, every task would send `sample_size` rows to the global limit.
    candidates = vectors.filter(pmod(sample_hash, lit(num_rows)) < 2 * sample_size)
    sample = candidates.orderBy(sample_hash).limit(sample_size).toArrow()
    points = _augment_vectors(to_matrix(sample["vector"], dim), max_norm)
    num_clusters = min(ceil(num_rows / settings.list_rows), ceil(len(points) / 8))
    return Router(
        CentroidGraph.fit(points, num_clusters, settings.seed), max_norm, settings
    )


def _assign_posting_lists(
    router: Router, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per vector with all its list ids, to avoid storing duplicate vectors."""
    for batch in filter(len, batches):
        list_ids = router.lists_of(batch["vector"])
        is_assigned = list_ids >= 0
        yield batch.append_column(
            "lists",
            list_array(lengths_to_offsets(is_assigned.sum(1)), list_ids[is_assigned]),
        )


def _route_queries(
    router: Router,
    sizes: np.ndarray,
    ratio: float,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and block, with the posting lists to probe in that block."""
    offsets = lengths_to_offsets(sizes)
    block_rows = router.settings.block_rows
    first_block = offsets[:-1] // block_rows
    block_counts = np.where(
        sizes > 0, (offsets[1:] - 1) // block_rows - first_block + 1, 0
    )
    min_postings = min((k + 1) * router.settings.replicas, sizes.sum())

    def select_probe_lists(point: np.ndarray) -> np.ndarray:
        list_ids = router.graph.search(point, ratio, at_least=1)
        while sizes[list_ids].sum() < min_postings:
            list_ids = router.graph.search(point, ratio, at_least=2 * len(list_ids))
        return np.sort(list_ids)

    for batch in batches:
        for queries in iter_row_batches(batch):
            probe_lists = [
                select_probe_lists(point)
                for point in router.query_points(queries["vector"])
            ]
            list_ids = np.concatenate(probe_lists)
            query_indices = np.repeat(
                np.arange(len(queries)), list(map(len, probe_lists))
            ).repeat(block_counts[list_ids])
            block_ids = concat_ranges(first_block[list_ids], block_counts[list_ids])
            probe_offsets = group_offsets(query_indices, block_ids)
            yield (
                queries.take(query_indices[probe_offsets[:-1]])
                .append_column(
                    "block", pa.array(block_ids[probe_offsets[:-1]], pa.int32())
                )
                .append_column(
                    "lists",
                    list_array(probe_offsets, list_ids.repeat(block_counts[list_ids])),
                )
            )


def _search_lists(k: int, block: pa.Table, queries: pa.Table) -> pa.Table:
    block = block.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    block_list_ids = block["list"].to_numpy()
    probe_lists = queries["lists"].combine_chunks()
    order = np.argsort(list_ids := probe_lists.flatten().to_numpy(), kind="stable")
    list_ids, query_indices = (
        list_ids[order],
        probe_lists.value_parent_indices().to_numpy()[order],
    )
    parts = (
        (
            slice(
                *np.searchsorted(block_list_ids, [list_ids[start], list_ids[start] + 1])
            ),
            query_indices[start:stop],
        )
        for start, stop in pairwise(group_offsets(list_ids))
    )
    return search_parts(block, queries, parts, k)
