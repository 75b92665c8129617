"""Dictionary-encoded words for a batch of texts, so each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from primaledger.llm.arrays import lengths_to_offsets, byte_lengths, concat_ranges


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text `i` is `vocabulary[codes[bounds[i] : bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, treating null texts as empty."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one token list per text, dropping empty strings."""
        tokens = token_lists.flatten()
        is_non_empty = byte_lengths(tokens) > 0
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        bounds = lengths_to_offsets(is_non_empty)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in order. Hashes are deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
