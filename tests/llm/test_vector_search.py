import numpy as np
import pyarrow as pa
import pytest

from primaledger.llm import vector_search
from primaledger.llm.approximation_files import (
    build_approximation_files,
    exact_top_k,
    quantize_vectors,
    refine_candidates,
)
from primaledger.llm.centroid_graph import CentroidGraph, squared_distances
from primaledger.llm.posting_lists import (
    IndexSettings,
    _search_lists,
    build_index,
    calibrate,
    nearest_neighbours,
    searchable_vectors,
)
from primaledger.llm.queries import approximate_neighbours
from tests.comparison import get_query_plan
from tests.llm.made_up import (
    embeddings,
    table,
    brute_force_top_k,
    with_conflicting_columns,
)

EDGE_CASE_ROWS = [
    *[
        (0, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [2.0]),
        (3, [-1.0, 0.0, 5.0]),
    ],
    *[(4, [0.0, 0.0]), (5, None), (6, [None, 1.0]), (7, [float("nan"), 1.0])],
    *[(8, [float("-inf"), 1.0]), (9, []), (None, [9.0, 9.0])],
]


def generate_clustered_vectors(count: int, seed: int) -> dict[int, np.ndarray]:
    """Generate vectors with varying norms in 40 clusters. A third of them are identical."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=count)]
    points += 0.3 * rng.normal(size=points.shape)
    points *= rng.uniform(0.8, 1.2, (count, 1))
    points[::3] = points[0]
    return dict(enumerate(points.astype(np.float32).astype(float)))


def recall(actual: list, ground_truth: list) -> float:
    actual_pairs, true_pairs = (
        {(row[0], row[2]) for row in rows} for rows in (actual, ground_truth)
    )
    return len(actual_pairs & true_pairs) / len(true_pairs)


@pytest.fixture
def small_tasks(monkeypatch, many_tasks):
    """Force block replication and a multi-stage merge to simulate a large search."""
    monkeypatch.setattr(vector_search, "QUERIES_PER_TASK", 40)
    monkeypatch.setattr(vector_search, "_LISTS_PER_MERGE", 3)


@pytest.mark.parametrize("cell_bits", [1, 5])
def test_exact_search_matches_brute_force(spark, small_tasks, cell_bits):
    vectors = generate_clustered_vectors(1500, seed=1)
    quantized_df = quantize_vectors(embeddings(spark, vectors.items()))
    files = build_approximation_files(quantized_df, cell_bits, block_rows=300)
    actual = exact_top_k(files, quantized_df.filter("vec_id % 20 = 0"), k=20).collect()
    quantized_vectors = {
        vec_id: np.floor(64 * vector).astype(int) for vec_id, vector in vectors.items()
    }
    assert sorted(actual) == brute_force_top_k(
        quantized_vectors, range(0, 1500, 20), 20
    )


def test_refinement_stops_once_top_k_is_final():
    vectors = np.random.default_rng(2).permutation(1000)[:, None]
    scores = vectors[:, 0]
    batches = list(
        refine_candidates(np.array([1]), scores - 20, scores + 20, vectors, k=10)
    )
    assert np.concatenate(
        [batch_scores for _, batch_scores in batches]
    ).tolist() == list(range(999, 969, -1))


def test_batched_refinement_stops_independently_per_query():
    vectors = np.arange(1000)[:, None]
    queries = np.array([[1], [-1], [2]])
    scores = queries @ vectors.T
    margins = np.array([[20], [2], [0]])
    batches = list(
        refine_candidates(queries, scores - margins, scores + margins, vectors, k=10)
    )
    flat_indices, refined_scores = map(np.concatenate, zip(*batches))
    assert (
        len(batches) == 3
        and refined_scores.tolist() == scores.take(flat_indices).tolist()
    )
    assert sorted(flat_indices) == [
        *range(970, 1000),
        *range(1000, 1020),
        *range(2990, 3000),
    ]


def test_exact_search_distinguishes_scores_beyond_float32_precision(spark):
    near_limit = 2**28 + np.random.default_rng(6).integers(-40, 40, (400, 16))
    vectors = dict(enumerate(near_limit))
    quantized_df = table(
        spark, enumerate(near_limit.tolist()), "vec_id bigint, vector array<bigint>"
    )
    result_df = exact_top_k(
        build_approximation_files(quantized_df), quantized_df.filter("vec_id < 50"), k=5
    )
    assert sorted(result_df.collect()) == brute_force_top_k(vectors, range(50), 5)


def test_exact_search_handles_edge_cases(spark):
    input_df = with_conflicting_columns(
        embeddings(spark, [*EDGE_CASE_ROWS, (10, [1e30, 0.0])]), "vector", "block"
    )
    quantized_df = quantize_vectors(input_df)
    result_df = exact_top_k(
        build_approximation_files(quantized_df), quantized_df.filter("vec_id = 0"), k=20
    )
    assert [row[1:] for row in sorted(result_df.collect())] == [
        (1, 1, 8192),
        (2, 2, 8192),
        (3, 4, 0),
        (4, 9, 0),
        (5, 3, -4096),
    ]
    for subset_df in (quantized_df.filter("vec_id = 0"), quantized_df.limit(0)):
        assert exact_top_k(
            build_approximation_files(subset_df), subset_df, k=20
        ).isEmpty()


def test_merge_sorts_once_and_deduplicates_without_pairwise_comparison(spark):
    vectors = generate_clustered_vectors(300, seed=5)
    quantized_df = quantize_vectors(embeddings(spark, vectors.items()))
    queries_df = quantized_df.filter("vec_id < 2")
    result_df = exact_top_k(
        build_approximation_files(quantized_df, block_rows=30),
        queries_df.union(queries_df),
        k=20,
    )
    plan = get_query_plan(result_df)
    assert "array_distinct" not in plan and "filter(sort_array" not in plan
    quantized_vectors = {
        vec_id: np.floor(64 * vector).astype(int) for vec_id, vector in vectors.items()
    }
    assert sorted(result_df.collect()) == brute_force_top_k(
        quantized_vectors, [0, 1], 20
    )


def test_graph_search_finds_centroids_within_distance_ratio():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(8000, 8)).astype(np.float32)
    graph = CentroidGraph.fit(points, clusters=1000, seed=0)
    cluster_sizes = np.bincount(graph.closures(points, 1.0, 1)[:, 0])
    assert cluster_sizes.max() <= 3 * cluster_sizes.mean()
    mismatch_count = expected_count = 0
    for query in rng.normal(size=(50, 8)).astype(np.float32):
        distances = squared_distances(query[None], graph.centroids)[0]
        expected_ids = set(np.flatnonzero(distances <= 1.5**2 * distances.min()))
        mismatch_count += len(
            expected_ids ^ set(graph.search(query, ratio=1.5, at_least=1))
        )
        expected_count += len(expected_ids)
    assert mismatch_count <= 0.01 * expected_count


def test_graph_search_visits_each_centroid_once_without_sorting_edges(monkeypatch):
    indices = np.arange(2000)[:, None]
    graph = CentroidGraph(
        indices.astype(np.float32), (indices + [-2, -1, 0, 1, 1, 2]) % 2000
    )
    with monkeypatch.context() as patch:
        patch.delattr(np, "unique")
        centroid_ids = graph.search(np.float32([1040.25]), ratio=8, at_least=1)
    assert centroid_ids.tolist() == [1040, 1041, 1039, 1042]


def test_only_boundary_points_are_replicated():
    graph = CentroidGraph(np.array([[0.0], [10.0], [10.1]]), np.zeros((3, 1), int))
    closures = graph.closures(np.array([[1.0], [4.9]]), ratio=1.1, replicas=3)
    assert closures.tolist() == [[0, -1, -1], [0, 1, -1]]


def test_approximate_search_prunes_lists_and_maintains_recall(spark, small_tasks):
    vectors = generate_clustered_vectors(6000, seed=4)
    settings = IndexSettings(list_rows=32, block_rows=700, sample_values=40_000)
    index = build_index(
        searchable_vectors(embeddings(spark, vectors.items())), settings
    )
    assert index.postings.select("vec_id").distinct().count() == len(vectors)
    assert (
        max(row[1] for row in index.postings.groupBy("block").count().collect()) < 800
    )

    queries_df = index.vectors.filter("vec_id % 20 = 0")
    ratio = calibrate(index, queries_df, k=20)
    actual = nearest_neighbours(index, queries_df, k=20, ratio=ratio).collect()
    ground_truth = brute_force_top_k(vectors, range(0, 6000, 20), 20)
    assert len(actual) == len(ground_truth) and recall(actual, ground_truth) >= 0.9

    points = index.router.query_points(queries_df.toArrow()["vector"])
    rows_scanned = [
        index.sizes[index.router.graph.search(point, ratio, 1)].sum()
        for point in points
    ]
    assert np.median(rows_scanned) < 0.2 * index.sizes.sum()


def test_vector_in_multiple_lists_is_stored_once(spark):
    vectors = np.random.default_rng(9).normal(size=(500, 16))
    index = build_index(searchable_vectors(embeddings(spark, enumerate(vectors))))
    stored_df = spark.read.parquet(*index.postings.inputFiles())
    assert (
        stored_df.count() == len(vectors) < index.postings.count() == index.sizes.sum()
    )


def search_inverted_lists(
    vectors: np.ndarray, queries: np.ndarray, probed_lists: range, k: int
) -> list[list]:
    """Return each query's top-k (cost, ID) pairs from `probed_lists`, with each vector in 2 of 50 lists."""
    ids = np.arange(len(vectors))
    list_ids = np.concatenate([ids % 50, (ids + 7) % 50])
    block = pa.table(
        {"vec_id": np.tile(ids, 2), "vector": [*vectors] * 2, "list": list_ids}
    )
    probes = [
        {"vec_id": query_id, "vector": query, "block": 0, "lists": list(probed_lists)}
        for query_id, query in enumerate(queries)
    ]
    results = _search_lists(k, block, pa.Table.from_pylist(probes))["found"].to_pylist()
    return [[(hit["cost"], hit["vec_id"]) for hit in hits] for hits in results]


def test_only_top_k_candidates_are_scored(monkeypatch):
    inner_products = vector_search.inner_products
    score_batches = []

    def spy_inner_products(queries, vectors):
        score_batches.append(inner_products(queries, vectors))
        return score_batches[-1]

    monkeypatch.setattr(vector_search, "inner_products", spy_inner_products)
    vectors = np.random.default_rng(7).normal(size=(3000, 16))
    search_inverted_lists(vectors, vectors[:100], range(50), k=10)
    assert (
        0 < sum(scores.size for scores in score_batches) < 0.1 * 100 * 2 * len(vectors)
    )


def test_candidate_pruning_preserves_ties_and_exact_scores():
    rng = np.random.default_rng(8)
    with_duplicates = np.array(list(generate_clustered_vectors(1000, seed=8).values()))
    # For an all-ones query, these vectors' scores differ only by floating-point rounding.
    permuted = rng.permuted(np.tile(rng.normal(size=16), (1000, 1)), axis=1)
    for vectors in (with_duplicates, permuted):
        queries = np.vstack([vectors[:30], np.ones((5, 16)), np.zeros((1, 16))])
        expected = [
            sorted(
                (-score, vec_id)
                for vec_id, score in enumerate(scores)
                if vec_id != query_id
            )[:5]
            for query_id, scores in enumerate(
                vector_search.inner_products(queries, vectors)
            )
        ]
        assert search_inverted_lists(vectors, queries, range(50), k=5) == expected


def test_list_missing_from_block_returns_no_hits():
    assert search_inverted_lists(np.eye(3), np.eye(3), range(60, 61), k=5) == [
        [],
        [],
        [],
    ]


def test_approximate_search_handles_edge_cases(spark):
    vectors_df = searchable_vectors(
        with_conflicting_columns(embeddings(spark, EDGE_CASE_ROWS), "vector", "list")
    )
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0"), k=20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    for subset_df in (vectors_df.filter("vec_id = 0"), vectors_df.limit(0)):
        assert nearest_neighbours(
            build_index(subset_df), vectors_df.filter("vec_id = 0"), k=20
        ).isEmpty()


def test_recall_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    embedding_rows = spark.read.parquet(str(data_dir / "embeddings.parquet")).collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in embedding_rows}
    actual = sorted(approximate_neighbours(spark, str(data_dir)).collect())
    ground_truth = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert recall(actual, ground_truth) >= 0.9
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores, rel=1e-12)
