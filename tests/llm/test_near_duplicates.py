import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from primaledger.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from primaledger.llm.probminhash import Shingles
from primaledger.llm.queries import duplicate_classes
from tests.llm.made_up import (
    documents,
    replace_random_words,
    generate_text,
    read_texts,
    table,
    with_conflicting_columns,
)


def weights_of(text: str) -> dict[tuple, float]:
    words = text.lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    pairs = Counter((x.get(key, 0), y.get(key, 0)) for key in x | y)
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in pairs.items())
        for (xi, yi), count in pairs.items()
        if xi and yi
    )


def expected_clusters(texts: dict[int, str]) -> dict[int, int]:
    weights = {doc_id: weights_of(text) for doc_id, text in texts.items()}
    shingle_hashes = {
        doc_id: set(map(hash, doc_weights)) for doc_id, doc_weights in weights.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if clusters[a] == clusters[b] or shingle_hashes[a].isdisjoint(
            shingle_hashes[b]
        ):
            continue
        if probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9:
            target_id, merged_id = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: target_id if cluster_id == merged_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


@pytest.mark.parametrize(
    ("length", "changes"), [(12, 1), (150, 2), (150, 20), (6000, 100)]
)
def test_signatures_approximate_exact_similarity(length, changes):
    rng = random.Random(length)
    text = generate_text(length, rng)
    repeated_suffix = f" {generate_text(length // 3, rng)}"
    texts = [
        text + repeated_suffix * 9,
        replace_random_words(text, changes, rng) + repeated_suffix * 2,
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    exact_similarity = probability_jaccard(*map(weights_of, texts))
    assert shingles.similarity(0, 1) == pytest.approx(exact_similarity)
    signature_a, signature_b = shingles.signatures(4096)
    assert (signature_a == signature_b).mean() == pytest.approx(
        exact_similarity, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    rng = random.Random(6)
    texts = [None, "one", generate_text(40, rng), generate_text(3000, rng)]
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(160)
    individual_signatures = [
        Shingles.of(pa.array([text], pa.string()), 5).signatures(160) for text in texts
    ]
    assert (batch_signatures == np.vstack(individual_signatures)).all()


def test_clusters_match_brute_force_with_skewed_lsh_buckets(spark, many_tasks):
    rng = random.Random(7)
    original = generate_text(120, rng)
    boilerplate = generate_text(80, rng)
    texts = [replace_random_words(original, rng.randint(1, 6), rng) for _ in range(120)]
    texts += [
        f"{boilerplate} {generate_text(rng.randint(5, 40), rng)}" for _ in range(80)
    ]
    texts += [replace_random_words(text, 1, rng) for text in rng.sample(texts, 40)]
    lines = [generate_text(25, rng) for _ in range(7)]
    texts += [" ".join(rng.sample(lines, 5)) for _ in range(40)]
    for _ in range(20):
        texts.append(replace_random_words(texts[-1], 2, rng))
    texts += [texts[0]] * 150
    rng.shuffle(texts)

    clustered_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    expected = expected_clusters(dict(enumerate(texts)))
    assert dict(clustered_df["doc_id", "class_id"].collect()) == expected
    assert 100 < len(set(expected.values())) < 250


def test_clusters_transitive_near_duplicates_without_small_table_optimisations(
    spark, nothing_is_small
):
    rng = random.Random(16)
    texts = [generate_text(200, rng)]
    for _ in range(8):
        texts.append(replace_random_words(texts[-1], 3, rng))
    clustered_df = cluster_near_duplicates(
        documents(spark, enumerate([*texts, generate_text(200, rng)]))
    )
    assert probability_jaccard(weights_of(texts[0]), weights_of(texts[-1])) < 0.5
    assert sorted(row.class_id for row in clustered_df.collect()) == [0] * 9 + [9]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(8)
    long_text = generate_text(150_000, rng)
    duplicate_text = generate_text(30, rng)
    threshold_text = generate_text(14, rng)
    rows = [
        *[
            (1, None, 1),
            (2, "", 1),
            (3, " \n", 1),
            (4, "a b", 4),
            (5, "A  b", 4),
            (6, "a b c", 6),
        ],
        *[
            (7, duplicate_text, 7),
            (7, duplicate_text, 7),
            (7, "else", 7),
            (8, "else", 7),
            (None, duplicate_text, None),
        ],
        *[
            (9, long_text, 9),
            (10, replace_random_words(long_text, 500, rng), 9),
            (11, long_text[: len(long_text) // 2], 11),
        ],
        # Sharing eight of ten shingles puts this pair exactly at the similarity threshold.
        *[(12, threshold_text, 12), (13, threshold_text.rsplit(" ", 2)[0], 12)],
    ]
    corpus_df = table(spark, rows, "doc_id bigint, text string, wanted bigint")
    corpus_df = with_conflicting_columns(
        corpus_df, "class_id", "node", "turn", "digest"
    )
    cluster_ids = cluster_near_duplicates(corpus_df)["wanted", "class_id"].collect()
    assert [expected_id == actual_id for expected_id, actual_id in cluster_ids] == [
        True
    ] * len(rows)

    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    expected = [(doc_id, "class_id") for doc_id in (1, 4, 6, 7, None, 9, 11, 12)]
    assert Counter(deduplicated_df["doc_id", "class_id"].collect()) == Counter(expected)
    assert drop_near_duplicates(corpus_df.limit(0)).isEmpty()


def test_sample_clusters_match_brute_force(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.001")
    texts = read_texts(data_dir)
    assert dict(duplicate_classes(spark, str(data_dir)).collect()) == expected_clusters(
        texts
    )
