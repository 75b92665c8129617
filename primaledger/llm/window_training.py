"""Train a window classifier from text-level labels (multiple-instance learning).

A positive label means that at least one window is positive, but does not say which. Each pass
therefore trains on every text's current top-scoring window: the most likely positive window of a
positive text, and the hardest negative of a negative text.
"""

import numpy as np
import pyarrow as pa

from primaledger.llm import recurrent
from primaledger.llm.arrays import group_offsets
from primaledger.llm.window_classifier import (
    NGRAM_SCALE,
    Embedding,
    NetworkSettings,
    TextFeatures,
    WindowClassifier,
)

# The assumed positive rate among texts that contain a marker feature, and the fraction of a text's
# top feature score that another feature must reach to also be credited for that text.
_MARKER_PURITY = 0.98
_RIVAL_SHARE = 0.4


def fit(
    texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
) -> WindowClassifier:
    """Train a classifier on texts with boolean labels. With no data, it scores every text low."""
    features = TextFeatures(texts, settings)
    trainer = _Trainer(features, labels, settings)
    if not len(features.window_text):
        trainer.model.network["offset"] -= 1
        return trainer.model

    is_positive = labels[features.window_text]
    negatives = np.flatnonzero(~is_positive)
    hard_negatives = []
    for pass_index in range(settings.passes):
        scores = (
            trainer.model.window_logits(features)
            if pass_index
            else trainer.window_evidence()
        )
        order = np.lexsort((-scores, features.window_text))
        top_windows = order[group_offsets(features.window_text)[:-1]]
        hard_negatives.append(top_windows[~is_positive[top_windows]])
        pools = (
            top_windows[is_positive[top_windows]],
            np.concatenate(hard_negatives),
            negatives,
        )
        for step in range(settings.steps_per_pass):
            progress = (pass_index + step / settings.steps_per_pass) / settings.passes
            trainer.learn(trainer.draw_batch(pools), pace=1 - progress)
    return trainer.model


class _Trainer:
    """Trains the network with Adam and the embeddings with SGD, so rare words get small updates."""

    def __init__(
        self, features: TextFeatures, labels: np.ndarray, settings: NetworkSettings
    ) -> None:
        self._reading, self._settings = features, settings
        self._targets = labels[features.window_text].astype(np.float32)
        self._random = np.random.default_rng(settings.seed)
        network = recurrent.initial_weights(
            2 * settings.width, settings.hidden, self._random
        )
        word_embedding, ngram_embedding = _initial_embeddings(
            features, labels, settings
        )
        self.model = WindowClassifier(
            settings, word_embedding, ngram_embedding, network
        )
        self._word_rows = word_embedding.rows_of(features.word_hashes)
        self._gram_rows = ngram_embedding.rows_of(features.gram_hashes)
        self._optimiser = recurrent.Adam(network)

    def window_evidence(self) -> np.ndarray:
        """Return each window's maximum initial word score, to rank windows before training."""
        word_scores = self.model.word_inputs(self._reading)[
            :, :: self._settings.width
        ].sum(axis=1)
        return np.concatenate(
            [word_scores[codes].max(axis=0) for codes, _ in self._reading]
        )

    def draw_batch(self, pools: tuple[np.ndarray, ...]) -> np.ndarray:
        pools_with_sizes = zip(pools, self._settings.batch)
        return np.concatenate(
            [self._random.choice(pool, n) for pool, n in pools_with_sizes if len(pool)]
        )

    def learn(self, windows: np.ndarray, pace: float) -> None:
        model = self.model
        settings = self._settings
        targets = self._targets[windows]
        codes, mask = self._reading.windows(windows)
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        ngram_indices, ngram_counts = self._reading.grams_of(unique_codes)
        ngram_rows = self._gram_rows[ngram_indices]
        is_dropped = self._random.random(len(unique_codes)) < settings.word_dropout
        word_rows = np.where(
            is_dropped, len(model.words.keys), self._word_rows[unique_codes]
        )
        weight_grads, input_grads = recurrent.gradients(
            model.network,
            model.inputs(word_rows, ngram_rows, ngram_counts)[inverse].transpose(
                0, 2, 1
            ),
            mask,
            lambda logits: (recurrent.sigmoid(logits) - targets) / len(targets),
        )
        self._optimiser.step(weight_grads, pace * settings.learning_rate)
        word_grads = [
            np.bincount(inverse.ravel(), grad.ravel())
            for grad in input_grads.transpose(1, 0, 2)
        ]
        updates = pace * settings.embedding_rate * np.array(word_grads, np.float32).T
        word_updates, ngram_updates = np.hsplit(updates, 2)
        model.words.descend(word_rows, word_updates)
        model.grams.descend(
            ngram_rows, (ngram_updates * NGRAM_SCALE).repeat(ngram_counts, axis=0)
        )


def _initial_embeddings(
    features: TextFeatures, labels: np.ndarray, settings: NetworkSettings
) -> list[Embedding]:
    """Initialize embeddings for the words and n-grams that meet the minimum document frequency.

    Each vector is seeded with a score for how strongly its feature indicates a positive text, which
    helps training locate the relevant window in a long text. A positive text does not count towards
    a feature if it contains a much stronger one, so that common words in a heavily duplicated text
    are not mistaken for markers.
    """
    encoded_ngrams = pa.array(features.gram_hashes).dictionary_encode()
    ngram_codes = encoded_ngrams.indices.to_numpy()
    keys = np.concatenate([features.word_hashes, encoded_ngrams.dictionary.to_numpy()])
    ngram_offset = len(features.word_hashes)

    def get_feature_ids(text_index: int) -> np.ndarray:
        codes = features.codes[
            features.words.bounds[text_index] : features.words.bounds[text_index + 1]
        ]
        return np.concatenate(
            [codes, ngram_offset + ngram_codes[features.grams_of(codes)[0]]]
        )

    negative_counts, positive_counts, credited_counts = np.zeros(
        (3, len(keys)), np.int32
    )
    for text_index, label in enumerate(labels):
        (positive_counts if label else negative_counts)[
            get_feature_ids(text_index)
        ] += 1
    prior = (labels.sum() + 1) / (len(labels) + 2)
    scores = _log_likelihood_ratio(positive_counts, negative_counts, prior)
    for feature_ids in map(get_feature_ids, np.flatnonzero(labels)):
        text_scores = scores[feature_ids]
        credited_counts[
            feature_ids[text_scores >= _RIVAL_SHARE * text_scores.max(initial=0)]
        ] += 1
    initial_scores = np.log1p(
        np.maximum(_log_likelihood_ratio(credited_counts, negative_counts, prior), 0)
        / 4
    )

    def build_embedding(selected_ids: np.ndarray) -> Embedding:
        vectors = np.zeros((len(selected_ids) + 1, settings.width), np.float32)
        vectors[:-1, 0] = initial_scores[selected_ids]
        return Embedding(keys[selected_ids], vectors)

    vocab_ids = np.flatnonzero(
        positive_counts + negative_counts >= settings.least_texts
    )
    return [
        build_embedding(vocab_ids[vocab_ids < ngram_offset]),
        build_embedding(vocab_ids[vocab_ids >= ngram_offset]),
    ]


def _log_likelihood_ratio(
    positive_counts: np.ndarray, negative_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the text counts for a marker versus the class prior."""
    positive_weight = np.log(_MARKER_PURITY / prior)
    negative_weight = np.log((1 - prior) / (1 - _MARKER_PURITY))
    return positive_counts * positive_weight - negative_counts * negative_weight
