"""Detect repeated passages within one shard of texts and match them with Aho-Corasick automata."""

from collections.abc import Iterator

import ahocorasick
import numpy as np

from primaledger.llm.arrays import group_offsets, chunk_by_size, ngram_hashes
from primaledger.llm.words import Words

# An automaton uses about 250 bytes per passage word.
AUTOMATON_WORDS = 200_000
# Automata are freed recursively, so longer passages are split into overlapping segments.
_PASSAGE_WINDOWS = 500
# State transitions are searched linearly. Encoding each word as three characters limits the
# fan-out, and a separate alphabet for each position prevents matches from starting mid-word.
_LETTERS_PER_WORD = 3
_ALPHABET_SIZE = 32


def window_fingerprints(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and 64-bit fingerprint of every window."""
    starts = words.window_starts(window_size)
    return starts, ngram_hashes(words.hashes(), window_size)[starts]


def find_repeated_passages(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first position and the length of each passage that occurs more than once.

    A passage is a maximal run of windows that always occur together. Every repeated window
    therefore belongs to exactly one passage, and only occurs as part of that whole passage.
    """
    starts, fingerprints = window_fingerprints(words, window_size)
    order = np.argsort(fingerprints)
    offsets = group_offsets(fingerprints[order])
    counts = np.diff(offsets)
    positions = starts[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    if not len(counts):
        return positions, positions

    group_ids = np.full(len(words.codes) + 1, -1)
    group_ids[positions] = np.repeat(np.arange(len(counts)), counts)
    group_starts = np.cumsum(counts) - counts
    next_groups = group_ids[positions + 1]
    successor = np.minimum.reduceat(next_groups, group_starts)
    has_unique_successor = (successor >= 0) & (
        successor == np.maximum.reduceat(next_groups, group_starts)
    )
    first_positions = np.minimum.reduceat(positions, group_starts)
    merges_with_next = (
        has_unique_successor
        & (counts[successor] == counts)
        & (first_positions % _PASSAGE_WINDOWS > 0)
    )

    position_order = np.argsort(first_positions)
    first_positions = first_positions[position_order]
    merges_with_next = merges_with_next[position_order]
    passage_starts = first_positions[np.concatenate(([True], ~merges_with_next[:-1]))]
    return (
        passage_starts,
        first_positions[~merges_with_next] - passage_starts + window_size,
    )


def find_duplicate_occurrences(
    words: Words,
    passage_starts: np.ndarray,
    lengths: np.ndarray,
    first_text_index: int,
    max_automaton_words: int,
) -> Iterator[tuple[int, int]]:
    """Scan the texts from `first_text_index` onward for the passages using Aho-Corasick automata.

    Yields the start and end of every occurrence except a passage's first. Matches are exact, word
    for word, so fingerprint collisions never cause false positives.
    """
    encoded = _codes_to_string(words.codes)
    text_spans = list(
        zip(
            words.bounds[first_text_index:-1].tolist(),
            words.bounds[first_text_index + 1 :].tolist(),
        )
    )

    def get_encoded_span(start: int, end: int) -> str:
        return encoded[start * _LETTERS_PER_WORD : end * _LETTERS_PER_WORD]

    for chunk in chunk_by_size(lengths, max_automaton_words):
        automaton = ahocorasick.Automaton()
        for first_position, length in zip(
            passage_starts[chunk].tolist(), lengths[chunk].tolist()
        ):
            automaton.add_word(
                get_encoded_span(first_position, first_position + length),
                (first_position, length),
            )
        automaton.make_automaton()
        for text_start, text_end in text_spans:
            for last_char_index, (first_position, length) in automaton.iter(
                get_encoded_span(text_start, text_end)
            ):
                end = text_start + last_char_index // _LETTERS_PER_WORD + 1
                if end - length > first_position:
                    yield end - length, end


def _codes_to_string(codes: np.ndarray) -> str:
    quotient, low = np.divmod(codes, _ALPHABET_SIZE)
    high, middle = np.divmod(quotient, _ALPHABET_SIZE)
    code_points = 1 + np.stack(
        [low, _ALPHABET_SIZE + middle, 2 * _ALPHABET_SIZE + high], axis=1
    )
    return code_points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
