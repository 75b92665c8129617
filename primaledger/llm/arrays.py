"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SLICE_BYTES = 2 * 2**20


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of uint64 values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(items: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram, indexed by start position."""
    count = max(len(items) - ngram_size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += items[offset : offset + count]
    return mix_bits(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size, excluding the last item, is below `limit`."""
    for start, stop in pairwise(group_offsets(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(stop))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_text_chunks(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about `limit` bytes to bound memory at any batch size."""
    for texts in batches:
        for chunk in chunk_by_size(byte_lengths(texts), limit):
            yield texts[chunk]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_arrow_group_func(
    function: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind leading arguments like `partial`, with the type hints that `applyInArrow` inspects."""

    def apply(group: pa.Table) -> pa.Table:
        return function(*args, group)

    return apply
