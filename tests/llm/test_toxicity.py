import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from primaledger.llm import recurrent
from primaledger.llm.queries import toxicity_scores
from primaledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from primaledger.llm.window_classifier import NetworkSettings, TextFeatures
from tests.llm.made_up import (
    documents,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
FAST_SETTINGS = NetworkSettings(passes=2, steps_per_pass=60)
# These toxic words are fake test values.
TOXIC_WORDS = ["grubnik", "snarfling", "blortface"]


def generate_labelled_texts(count: int, seed: int) -> list[tuple[str, int]]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        tokens = words(rng.randint(5, 200), rng)
        if is_toxic := i % 5 == 0:
            tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
        rows.append((" ".join(tokens), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*generate_labelled_texts(600, seed=9))
    corpus_df = documents(
        spark, [*enumerate(texts), (600, None), (601, ""), (None, "no id")]
    )
    edge_case_labels = [(600, 1), (601, 0), (None, 1), (1, None), (0, 1), (9999, 1)]
    return corpus_df, table(
        spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(training):
    return train_toxicity(*training, settings=FAST_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial = recurrent.initial_weights(3, 2, rng)
    weights = {name: rng.normal(size=values.shape) for name, values in initial.items()}
    inputs = rng.normal(size=(5, 3, 4))
    mask = (np.arange(5)[:, None] < [5, 3, 1, 4]).astype(float)
    weight_grads, input_grads = recurrent.gradients(
        weights, inputs, mask, lambda logits: 2 * logits
    )

    def compute_loss() -> float:
        return (recurrent.logits(weights, inputs, mask) ** 2).sum()

    for values, grads in [
        (inputs, input_grads),
        *((weights[k], weight_grads[k]) for k in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-4
            )
            values[index] -= 1e-7


@pytest.mark.parametrize("length", [1, 39, 40, 41, 72, 73, 500])
def test_overlapping_windows_cover_every_bigram(length):
    features = TextFeatures(
        pa.array([" ".join(f"w{i}" for i in range(length))]), FAST_SETTINGS
    )
    word_ids, mask = features.windows(slice(None))
    assert set(word_ids[mask > 0]) == set(range(length))
    assert set(word_ids[:-1][mask[1:] > 0]) == set(range(length - 1))


def test_classifies_unseen_texts(classifier):
    texts, labels = zip(*generate_labelled_texts(300, seed=10))
    assert ((classifier.score(pa.array(texts)) >= 0.5) == labels).mean() >= 0.99


def test_character_ngrams_detect_unseen_word_variants(classifier):
    context = generate_text(30, random.Random(11))
    texts = [
        f"{context} {variant} {context}"
        for variant in ("SNARFLINGS!", "you,blortface", "grubniks")
    ]
    assert (classifier.score(pa.array(texts)) >= 0.5).all()


def test_training_is_independent_of_partitioning_and_extra_columns(
    training, classifier
):
    corpus_df, labels_df = training
    conflicting_df = with_conflicting_columns(corpus_df.repartition(3), "toxic", "lot")
    retrained_model = train_toxicity(
        conflicting_df,
        with_conflicting_columns(labels_df.repartition(5), "text"),
        settings=FAST_SETTINGS,
    )
    assert (retrained_model.grams.vectors == classifier.grams.vectors).all()


def test_training_sample_respects_size_limits(training, classifier):
    zero_pass_settings = NetworkSettings(passes=0)
    for limit_kwargs in ({"sample_documents": 3}, {"sample_bytes": 2000}):
        small_model = train_toxicity(
            *training, **limit_kwargs, settings=zero_pass_settings
        )
        assert len(small_model.words.keys) < len(classifier.words.keys) / 10


def test_handles_edge_case_rows_and_conflicting_columns(spark, classifier):
    long_text = generate_text(100_000, random.Random(12))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "😀 ?!"), (None, long_text)]
    rows += [(5, f"{long_text} grubnik"), (5, f"{long_text} grubnik")]
    corpus_df = with_conflicting_columns(documents(spark, rows), "toxicity")
    scores = [row.toxicity for row in score_toxicity(corpus_df, classifier).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and max(scores[3:5]) < 0.5 <= scores[5] == scores[6] <= 1
    )

    filtered_df = drop_toxic(corpus_df, classifier)
    assert filtered_df.collect() == corpus_df.collect()[:5]
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)
    assert drop_toxic(corpus_df.limit(0), classifier).isEmpty()


def test_keeps_all_documents_when_trained_without_labels(training):
    corpus_df, labels_df = training
    assert (
        drop_toxic(corpus_df, train_toxicity(corpus_df, labels_df.limit(0))).count()
        == corpus_df.count()
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    labels = dict(
        spark.read.parquet(str(data_dir / "labels.parquet"))[
            "doc_id", "toxic"
        ].collect()
    )
    rows = toxicity_scores(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((1, 0.9), (0, 0.98)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
