"""Passage-level deduplication of a corpus, using sharded Aho-Corasick automata.

A global automaton of all repeated passages would grow with the corpus, as would the number of its
partitions that each document must be matched against. Instead, documents are sharded by id range,
and each shard's automata contain only the passages that recur in that shard:

1. Each shard lists the fingerprints of its distinct windows.
2. Shards that share a fingerprint are chained in order, and each sends the window's words to the
   next. No shard sends or receives a window twice, however common the passage is.
3. Each shard verifies which passages repeat across the received excerpts and its own documents,
   compiles them into automata, and streams all of its documents through them.

Texts are shuffled once, plus eight bytes per window. If ids are skewed, or one id has more text
than fits in a shard, the texts are also materialized and joined to their shard numbers.
"""

from bisect import bisect_left
from functools import cache, partial
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
)

from primaledger.llm.arrays import (
    lengths_to_offsets,
    make_arrow_group_func,
    group_offsets,
    list_array,
    concat_ranges,
)
from primaledger.llm.passage_automata import (
    AUTOMATON_WORDS,
    find_duplicate_occurrences,
    find_repeated_passages,
    window_fingerprints,
)
from primaledger.llm.words import Words
from primaledger.operators.running import with_running_totals
from primaledger.workspace import materialize

WINDOW = 20
SHARD_BYTES = 4 * 2**20
_MAX_ID = 2**63 - 1
# Id ranges with a lower mean fill ratio would produce too many tiny shards.
_MIN_MEAN_FILL_RATIO = 1 / 16
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start:bigint,end:bigint>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    Earlier means a smaller `doc_id`, or an earlier position in the same text. Words are split on
    ASCII whitespace and compared exactly, and matching uses the original input. Each output row has
    `doc_id`, `text` (the remaining words, joined by spaces), `n_words`, `n_removed`, and the
    `removed` ranges of word indices (zero-based, end exclusive).

    A null text has no words. Null ids sort last, and rows that share an id are ordered by the
    SHA-256 of their text, so one of any identical rows counts as the first occurrence. Other columns
    are ignored, and empty input gives empty output. Regardless of the id distribution, a task holds
    at most `shard_bytes` of text plus one document.

    Removal always requires an exact match. A duplicate is missed only if a different window with
    the same 64-bit fingerprint lies between its two occurrences.
    """
    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    sharded, buckets = _assign_ordered_shards(texts, shard_bytes)

    def group_by_shard():
        # Re-alias the key to avoid ambiguous columns when both sides of a cogroup share lineage.
        return sharded.select(col("shard").alias("shard"), "doc_id", "text").groupBy(
            "shard"
        )

    fingerprints = group_by_shard().applyInArrow(
        make_arrow_group_func(_list_fingerprints, window, buckets),
        "bucket bigint, holder bigint, fingerprints array<bigint>",
    )
    requests = fingerprints.groupBy("bucket").applyInArrow(
        _build_window_requests,
        "sender bigint, receivers array<bigint>, fingerprints array<bigint>",
    )
    excerpts = (
        group_by_shard()
        .cogroup(requests.groupBy("sender"))
        .applyInArrow(
            partial(_extract_excerpts, window), "receiver bigint, excerpt string"
        )
    )
    return (
        group_by_shard()
        .cogroup(excerpts.groupBy("receiver"))
        .applyInArrow(partial(_remove_repeats, window, automaton_words), _RESULT_SCHEMA)
    )


def _assign_ordered_shards(texts: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Add a `shard` column that increases in corpus order, and also return the target shard count.

    If ids are evenly distributed, their high bits are used as the shard, which avoids a join.
    """
    sort_key = coalesce("doc_id", lit(_MAX_ID))
    sizes = materialize(
        texts.select(sort_key.alias("id"), octet_length("text").alias("bytes"))
    )
    total_bytes = sizes.agg(F.sum(col("bytes") + 1)).first()[0] or 1
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(num_partitions, ceil(total_bytes / shard_bytes))
    max_bytes = ceil(total_bytes / num_shards)

    @cache
    def get_range_stats(low_bits: int) -> Row:
        """Return the id range count `n`, and whether any `overflows` excluding its longest text."""
        load = F.sum(col("bytes") + 1) - F.max("bytes")
        loads = sizes.groupBy(shiftright("id", low_bits)).agg(load.alias("load"))
        overflows = count_if(col("load") > max_bytes) > 0
        return loads.agg(count("*").alias("n"), overflows.alias("overflows")).first()

    bits = bisect_left(
        range(1, 64), True, key=lambda bits: get_range_stats(bits).overflows
    )
    if (
        get_range_stats(bits).overflows
        or get_range_stats(bits).n * _MIN_MEAN_FILL_RATIO > num_shards
    ):
        return _shard_by_cumulative_size(texts, max_bytes), num_shards
    return texts.withColumn("shard", shiftright(sort_key, bits)), num_shards


def _shard_by_cumulative_size(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Start a new `shard` every `max_bytes`, even between rows that share an id or are identical."""
    numbered = materialize(texts.withColumn("row", monotonically_increasing_id()))
    size = octet_length("text") + 1
    metadata = numbered.withColumns({"digest": sha2("text", 256), "bytes": size}).drop(
        "text"
    )
    order = [asc_nulls_last("doc_id"), "digest", "row"]
    cumulative = with_running_totals(metadata, order, {"bytes": col("bytes")})
    shard = floor((col("running_bytes") - col("bytes")) / max_bytes)
    return numbered.join(
        materialize(cumulative.select("row", shard.alias("shard"))), "row"
    )


def _list_fingerprints(window: int, buckets: int, shard: pa.Table) -> pa.Table:
    """Return a shard's distinct window fingerprints, with one row per bucket."""
    _, fingerprints = window_fingerprints(
        Words.split(shard["text"].combine_chunks()), window
    )
    fingerprints.sort()
    fingerprints = fingerprints[group_offsets(fingerprints)[:-1]]
    bucket = (((fingerprints >> 32) * np.uint64(buckets)) >> 32).astype(np.int64)
    offsets = group_offsets(bucket)
    return pa.table(
        {
            "bucket": bucket[offsets[:-1]],
            "holder": pa.repeat(shard["shard"][0], len(offsets) - 1),
            "fingerprints": list_array(offsets, fingerprints.view(np.int64)),
        }
    )


def _build_window_requests(bucket: pa.Table) -> pa.Table:
    """Build requests to send each window to the next shard that has the same fingerprint."""
    bucket = bucket.sort_by("holder")
    fingerprints = _flatten_to_numpy(bucket["fingerprints"])
    counts = pc.list_value_length(bucket["fingerprints"]).to_numpy()
    order = np.argsort(fingerprints, kind="stable")
    shard_ids = np.repeat(bucket["holder"].to_numpy(), counts)[order]
    fingerprints = fingerprints[order]

    matches = np.flatnonzero(fingerprints[1:] == fingerprints[:-1])
    matches = matches[np.lexsort((shard_ids[matches + 1], shard_ids[matches]))]
    offsets = group_offsets(shard_ids[matches])
    return pa.table(
        {
            "sender": shard_ids[matches[offsets[:-1]]],
            "receivers": list_array(offsets, shard_ids[matches + 1]),
            "fingerprints": list_array(offsets, fingerprints[matches]),
        }
    )


def _extract_excerpts(window: int, shard: pa.Table, requests: pa.Table) -> pa.Table:
    """Extract the requested windows, merging consecutive ones for a receiver into one excerpt."""
    words = Words.split(shard["text"].combine_chunks())
    starts, fingerprints = window_fingerprints(words, window)
    requested = pa.array(_flatten_to_numpy(requests["fingerprints"]).view(np.uint64))
    positions = starts[
        pc.index_in(requested, value_set=pa.array(fingerprints)).to_numpy()
    ]
    receivers = _flatten_to_numpy(requests["receivers"])

    order = np.lexsort((positions, receivers))
    positions = positions[order]
    receivers = receivers[order]
    text_indices = np.searchsorted(words.bounds, positions, side="right")
    run_offsets = group_offsets(
        receivers, text_indices, positions - np.arange(len(positions))
    )
    lengths = np.diff(run_offsets) + window - 1
    excerpts = _join_words(
        words,
        concat_ranges(positions[run_offsets[:-1]], lengths),
        lengths_to_offsets(lengths),
    )
    return pa.table({"receiver": receivers[run_offsets[:-1]], "excerpt": excerpts})


def _remove_repeats(
    window: int, automaton_words: int, shard: pa.Table, earlier: pa.Table
) -> pa.Table:
    digests = pa.array(
        [sha256(text.as_buffer()).digest() for text in shard["text"]], pa.binary()
    )
    sort_keys = [("doc_id", "ascending"), ("digest", "ascending")]
    shard = shard.append_column("digest", digests).sort_by(sort_keys)
    words = Words.split(
        pa.concat_arrays([*earlier["excerpt"].chunks, *shard["text"].chunks])
    )
    passage_starts, lengths = find_repeated_passages(words, window)
    is_removed = np.zeros(len(words.codes), bool)
    for start, end in find_duplicate_occurrences(
        words, passage_starts, lengths, len(earlier), automaton_words
    ):
        is_removed[start:end] = True

    offsets = words.bounds[len(earlier) :]
    retained_positions = offsets[0] + np.flatnonzero(~is_removed[offsets[0] :])
    retained_offsets = np.searchsorted(retained_positions, offsets)
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "text": _join_words(words, retained_positions, retained_offsets),
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets) - np.diff(retained_offsets),
            "removed": _ranges_by_text(np.flatnonzero(is_removed), offsets),
        }
    )


def _ranges_by_text(positions: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    run_offsets = group_offsets(text_indices, positions - np.arange(len(positions)))
    text_indices = text_indices[run_offsets[:-1]]
    starts = positions[run_offsets[:-1]] - offsets[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_offsets)], ["start", "end"]
    )
    return list_array(np.searchsorted(text_indices, np.arange(len(offsets))), spans)


def _join_words(words: Words, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    selected = words.vocabulary.take(words.codes[positions])
    return pc.binary_join(list_array(offsets, selected), pa.scalar(" ", selected.type))


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
