"""A text classifier that scores overlapping word windows and max-pools the scores per text.

Each word's input to the recurrent network has two parts: its word embedding, and the sum of its
character n-gram embeddings, which covers out-of-vocabulary words and misspellings.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from primaledger.llm import recurrent
from primaledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from primaledger.llm.words import Words, hash_strings

_NGRAM_SIZES = (4, 6)
NGRAM_SCALE = 0.25
_WINDOW_BATCH_SIZE = 512
_NGRAM_BATCH_SIZE = 20_000
_TABLES = "word_keys", "word_vectors", "gram_keys", "gram_vectors"


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters.

    `window` and `stride` are measured in words, and `width` is the embedding dimension. Training
    runs `passes` * `steps_per_pass` batches, regardless of dataset size. `batch` gives the number
    of positive, hard negative and random negative windows per batch. `least_texts` is the minimum
    document frequency for a word or n-gram to get an embedding.
    """

    window: int = 40
    stride: int = 32
    width: int = 8
    hidden: int = 8
    passes: int = 4
    steps_per_pass: int = 100
    batch: tuple[int, int, int] = (24, 56, 16)
    learning_rate: float = 0.02
    embedding_rate: float = 0.3
    word_dropout: float = 0.1
    least_texts: int = 3
    seed: int = 0


@dataclass(frozen=True)
class Embedding:
    """An embedding table with one row per hash in `keys` and a final zero row for unknown ones."""

    keys: np.ndarray
    vectors: np.ndarray

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        indices = pc.index_in(pa.array(hashes), value_set=pa.array(self.keys))
        return indices.fill_null(len(self.keys)).to_numpy()

    def descend(self, rows: np.ndarray, updates: np.ndarray) -> None:
        for column, update in zip(self.vectors.T, updates.T):
            np.subtract.at(column, rows, update)
        self.vectors[-1] = 0


class TextFeatures:
    """Tokenized texts with their windows and the word and n-gram hashes of their vocabulary."""

    def __init__(self, texts: pa.Array, settings: NetworkSettings) -> None:
        self.words = Words.split(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(self.words.vocabulary), punctuation
        ).dictionary_encode()
        self.codes = normalized.indices.to_numpy()[self.words.codes]
        self.word_hashes = hash_strings(normalized.dictionary)
        self.gram_hashes, self.gram_bounds = _hash_char_ngrams(normalized.dictionary)

        word_counts = self.words.counts
        max_offsets = np.maximum(word_counts - settings.window, 0)
        window_counts = np.where(
            word_counts > 0, 1 + -(-max_offsets // settings.stride), 0
        )
        self.window_text = np.repeat(np.arange(len(word_counts)), window_counts)
        offsets = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * settings.stride
        )
        offsets = np.minimum(offsets, max_offsets[self.window_text])
        self._starts = self.words.bounds[self.window_text] + offsets
        self._steps = np.arange(settings.window)[:, None]

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all windows in batches."""
        for start in range(0, len(self.window_text), _WINDOW_BATCH_SIZE):
            yield self.windows(slice(start, start + _WINDOW_BATCH_SIZE))

    def windows(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word codes and a mask (1 for words, 0 for padding), both shaped (step, window)."""
        positions = self._starts[indices] + self._steps
        ends = self.words.bounds[self.window_text[indices] + 1]
        return self.codes[np.minimum(positions, ends - 1)], (positions < ends).astype(
            np.float32
        )

    def grams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `gram_hashes` indices of these words' n-grams, and the count per word."""
        counts = self.gram_bounds[codes + 1] - self.gram_bounds[codes]
        return concat_ranges(self.gram_bounds[codes], counts), counts


@dataclass(frozen=True)
class WindowClassifier:
    settings: NetworkSettings
    words: Embedding
    grams: Embedding
    network: recurrent.Weights

    def to_bytes(self) -> bytes:
        """Serialize the learned parameters to an `.npz` archive that `from_bytes` can load."""
        archive = io.BytesIO()
        tables = (
            self.words.keys,
            self.words.vectors,
            self.grams.keys,
            self.grams.vectors,
        )
        np.savez(archive, **dict(zip(_TABLES, tables)), **self.network)
        return archive.getvalue()

    @classmethod
    def from_bytes(
        cls, content: bytes, settings: NetworkSettings
    ) -> "WindowClassifier":
        arrays = dict(np.load(io.BytesIO(content)))
        tables = [arrays.pop(name) for name in _TABLES]
        return cls(settings, Embedding(*tables[:2]), Embedding(*tables[2:]), arrays)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 if it has no words."""
        features = TextFeatures(texts, self.settings)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, features.window_text, self.window_logits(features))
        return recurrent.sigmoid(max_logits)

    def window_logits(self, features: TextFeatures) -> np.ndarray:
        vectors = self.word_inputs(features)
        batch_logits = [
            recurrent.logits(
                self.network, vectors.take(codes, axis=0).transpose(0, 2, 1), mask
            )
            for codes, mask in features
        ]
        return np.concatenate([np.empty(0), *batch_logits])

    def inputs(
        self, word_rows: np.ndarray, ngram_rows: np.ndarray, ngram_counts: np.ndarray
    ) -> np.ndarray:
        """Concatenate each word's embedding with the scaled sum of its n-gram embeddings."""
        ngram_sums = np.add.reduceat(
            self.grams.vectors.take(ngram_rows, axis=0),
            lengths_to_offsets(ngram_counts)[:-1],
        )
        return np.hstack(
            [self.words.vectors.take(word_rows, axis=0), ngram_sums * NGRAM_SCALE]
        )

    def word_inputs(self, features: TextFeatures) -> np.ndarray:
        """Return the input vector for each distinct word."""
        word_rows = self.words.rows_of(features.word_hashes)
        ngram_rows = self.grams.rows_of(features.gram_hashes)
        ngram_counts = np.diff(features.gram_bounds)
        vectors = np.empty((len(word_rows), 2 * self.settings.width), np.float32)
        for chunk in chunk_by_size(ngram_counts, _NGRAM_BATCH_SIZE):
            chunk_ngram_rows = ngram_rows[
                features.gram_bounds[chunk.start] : features.gram_bounds[chunk.stop]
            ]
            vectors[chunk] = self.inputs(
                word_rows[chunk], chunk_ngram_rows, ngram_counts[chunk]
            )
        return vectors


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the space-padded words, and each word's offsets into them."""
    separator = " " * max(_NGRAM_SIZES)
    padded = f" {separator.join(words.to_numpy(zero_copy_only=False))}{separator}"
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    counts = np.maximum(lengths + 3 - min(_NGRAM_SIZES), 1)
    starts = concat_ranges(lengths_to_offsets(lengths + len(separator))[:-1], counts)
    ngram_hashes = np.zeros((len(starts), len(_NGRAM_SIZES)), np.uint64)
    for hashes, size in zip(ngram_hashes.T, _NGRAM_SIZES):
        for offset in range(size):
            hashes *= GOLDEN_GAMMA
            hashes += code_points[offset:][starts]
    return ngram_hashes.ravel(), lengths_to_offsets(counts * len(_NGRAM_SIZES))
