"""Weighted word shingles, ProbMinHash signatures, and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (IEEE TKDE 2022), and for the measure, Moulton and Jiang, "Maximally
consistent sampling and the Jaccard index of probability distributions" (ICDM 2018). When all
weights are equal, it reduces to the standard Jaccard similarity.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from primaledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    group_offsets,
    concat_ranges,
    ngram_hashes,
    mix_bits,
)
from primaledger.llm.words import Words, hash_strings


@dataclass(frozen=True)
class Shingles:
    """The sorted, distinct shingles of each text in a batch. Text `i` starts at `bounds[i]`."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Shingles":
        """Build lowercase shingles of `shingle_size` words. A shorter or empty text is one shingle.

        A shingle that occurs n times in a text has weight 1 + ln n, so that a single heavily
        repeated line cannot dominate the similarity of two texts.
        """
        words = Words.split(texts)
        lengths = np.maximum(words.counts, shingle_size)
        starts = lengths_to_offsets(lengths)[:-1]
        padded = np.zeros(lengths.sum(), np.uint64)
        lowercase_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
        padded[concat_ranges(starts, words.counts)] = lowercase_hashes[words.codes]

        counts = lengths - shingle_size + 1
        hashes = ngram_hashes(padded, shingle_size)[concat_ranges(starts, counts)]
        for start, stop in pairwise(lengths_to_offsets(counts)):
            hashes[start:stop].sort()
        run_offsets = group_offsets(np.repeat(np.arange(len(texts)), counts), hashes)
        bounds = np.searchsorted(run_offsets, lengths_to_offsets(counts))
        return cls(hashes[run_offsets[:-1]], 1 + np.log(np.diff(run_offsets)), bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def total_weights(self) -> np.ndarray:
        """Return the sum of the shingle weights for each text."""
        return np.add.reduceat(self.weights, self.bounds[:-1])

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute each text's signature: the hash of the earliest-arriving shingle in each slot.

        Each shingle generates Poisson arrivals at a rate equal to its weight, each in a random
        slot, seeded by its hash. It stops once its arrival time exceeds the minimum in every slot
        of its text. Two texts match in a slot with probability equal to their probability Jaccard.
        """
        min_times = np.full((len(self.bounds) - 1, num_slots), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        hashes = self.hashes
        rates = self.weights
        text_indices = self.owners
        elapsed, num_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            # Short texts need many arrivals per shingle, so draw more on each iteration.
            counters = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
            )
            random_bits = mix_bits(counters[:, None] * GOLDEN_GAMMA + hashes)
            uniform = ((random_bits >> 24).astype(np.int64) + 1) / 2**40
            arrivals = elapsed - np.log(uniform).cumsum(axis=0)
            times = arrivals / rates
            flat_indices = text_indices * num_slots + (
                (random_bits & 0xFFFFFF).astype(np.int64) * num_slots >> 24
            )
            np.minimum.at(min_times.ravel(), flat_indices.ravel(), times.ravel())
            arrival, shingle = np.nonzero(times == min_times.ravel()[flat_indices])
            signatures.ravel()[flat_indices[arrival, shingle]] = hashes[shingle]

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_indices])
            hashes = hashes[active]
            rates = rates[active]
            text_indices = text_indices[active]
            elapsed = arrivals[-1, active]
            num_draws = num_draws + len(counters)
        return signatures

    def similarity(self, x_index: int, y_index: int, threshold: float = 0.0) -> float:
        """Return two texts' exact probability Jaccard, or 0 if its upper bound < `threshold`."""
        x_slice, y_slice = (
            slice(*self.bounds[index : index + 2]) for index in (x_index, y_index)
        )
        y_hashes = self.hashes[y_slice]
        positions = np.searchsorted(y_hashes[:-1], self.hashes[x_slice])
        is_shared = y_hashes[positions] == self.hashes[x_slice]
        x = self.weights[x_slice][is_shared]
        y = self.weights[y_slice][positions[is_shared]]
        x_total = self.weights[x_slice].sum()
        y_total = self.weights[y_slice].sum()
        if (
            not len(x)
            or similarity_upper_bound(x.sum() / x_total, y.sum() / y_total) < threshold
        ):
            return 0.0
        # A shared shingle i contributes 1 / sum_j max(x_j / x_i, y_j / y_i). When sorted by x / y,
        # the second ratio is larger up to i, and the first is larger after it.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_sums = x_total - x.cumsum()
        y_sums = y_total - y.sum() + y.cumsum()
        return float((1 / (x_sums / x + y_sums / y)).sum())


def similarity_upper_bound(first_share, second_share):
    """Return the maximum similarity of two texts, given the shared fraction of each one's weight.

    The shares may be numbers or Spark columns.
    """
    return 1 / (1 / first_share + 1 / second_share - 1)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute each text's LSH bucket keys by hashing each signature band with its band index."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix_bits(keys * GOLDEN_GAMMA + row)
    return keys
