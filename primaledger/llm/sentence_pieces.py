"""Encode and decode documents with a SentencePiece model, using the `tokenizers` library.

Documents are independent, so no shuffle is needed. Each task splits its texts at boundaries that no
piece can span, encodes and verifies each distinct segment once, and reassembles the documents.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from primaledger.llm.arrays import (
    lengths_to_offsets,
    list_array,
    chunk_by_size,
    iter_text_chunks,
)
from primaledger.llm.piece_model import (
    SegmentModel,
    build_tokenizer,
    control_ids,
    build_segment_model,
)
from primaledger.llm.words import Words

THREADS = 2
_ENCODED_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "ids": pa.list_(pa.int32()),
        "parity": pa.bool_(),
        "lossless": pa.bool_(),
    }
)
_CACHE_BYTES = 48 * 2**20
# The backend uses about 100 bytes of memory per token in a batch.
_BATCH_SIZE = 200_000


def load_model(path: str | os.PathLike) -> bytes:
    """Read a model file. Its bytes ship with the tasks, so executors need no access to the file."""
    return Path(path).read_bytes()


def encode_documents(
    documents: DataFrame, model: bytes, num_threads: int = THREADS
) -> DataFrame:
    """Add the `token_ids` of each full `text`, without BOS or EOS tokens, and two validation flags.

    `parity` is true if the SentencePiece library produces the same ids. `lossless` is true if
    decoding reproduces the text, which fails if it contains the marker ▁ or the model normalises it.
    Each task encodes its batches on `num_threads` threads.

    All rows are preserved. Null and empty texts have no ids. Existing columns with any of the three
    output names are replaced, and all others pass through.
    """
    segment_model = build_segment_model(model)

    @arrow_udf("token_ids array<int>, parity boolean, lossless boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _set_thread_count(num_threads)
        yield from map(_Encoder(segment_model).encode, iter_text_chunks(batches))

    encoded = documents.withColumn("token_ids", encode(col("text").cast("string")))
    fields = "token_ids", "parity", "lossless"
    return encoded.withColumns({name: col("token_ids")[name] for name in fields})


def decode_documents(
    documents: DataFrame, model: bytes, num_threads: int = THREADS
) -> DataFrame:
    """Decode each row's `token_ids` into `text`, replacing any existing column of that name.

    Control ids, null ids and out-of-vocabulary ids are skipped, and a null or empty list decodes to
    an empty string. A run of byte pieces that is not valid UTF-8 decodes to one U+FFFD per byte.
    """
    skipped_ids = control_ids(model)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _set_thread_count(num_threads)
        tokenizer = build_tokenizer(model)
        for id_lists in batches:
            for chunk in chunk_by_size(
                id_lists.value_lengths().to_numpy(), _BATCH_SIZE
            ):
                yield pa.array(
                    tokenizer.decode_batch(id_lists[chunk].to_pylist()), pa.string()
                )

    ids = F.filter("token_ids", lambda token: (token >= 0) & ~token.isin(skipped_ids))
    return documents.withColumn(
        "text", decode(coalesce(ids, array()).cast("array<int>"))
    )


def _set_thread_count(num_threads: int) -> None:
    """Set the environment variables that size the backend's thread pool on first use in a process."""
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()


def _split_into_segments(texts: pa.Array, model: SegmentModel) -> Words:
    text_bytes = [
        (model.prefix + text).encode() if text else b"" for text in texts.to_pylist()
    ]
    text_offsets = lengths_to_offsets(list(map(len, text_bytes)))
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = model.cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


class _Encoder:
    """Encodes texts by segment (usually a word) and caches recently encoded segments."""

    def __init__(self, model: SegmentModel) -> None:
        self._model = model
        self._tokenizer = build_tokenizer(model.content)
        self._original = SentencePieceProcessor(model_proto=model.content)
        self._known = _ENCODED_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> pa.StructArray:
        segments = _split_into_segments(texts, self._model)
        encodings = self._look_up(segments.vocabulary)
        ids = encodings["ids"].combine_chunks().take(segments.codes)
        token_ids = list_array(ids.offsets.to_numpy()[segments.bounds], ids.values)

        def all_segments_pass(check: str) -> np.ndarray:
            cumulative_failures = lengths_to_offsets(
                ~encodings[check].to_numpy()[segments.codes]
            )
            return np.diff(cumulative_failures[segments.bounds]) == 0

        checks = "parity", "lossless"
        columns = [token_ids, *map(all_segments_pass, checks)]
        return pa.StructArray.from_arrays(columns, ["token_ids", *checks])

    def _look_up(self, segments: pa.Array) -> pa.Table:
        if self._known.nbytes > _CACHE_BYTES:
            self._known = _ENCODED_SCHEMA.empty_table()
        # Hash this chunk's segments rather than the cached ones to keep the hash table small.
        positions = (
            pc.index_in(self._known["word"], value_set=segments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_rows = np.full(len(segments), -1)
        cache_rows[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._known) + np.arange(len(misses))
        batches = map(
            self._encode_anew, iter_text_chunks([segments.take(misses)], _BATCH_SIZE)
        )
        self._known = pa.concat_tables([self._known, *batches]).combine_chunks()
        return self._known.take(cache_rows)

    def _encode_anew(self, segments: pa.Array) -> pa.Table:
        texts = segments.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        parity = [
            a == b for a, b in zip(ids, self._original.encode(texts, num_threads=1))
        ]
        lossless = [a == b for a, b in zip(texts, self._tokenizer.decode_batch(ids))]
        return pa.table([segments, ids, parity, lossless], schema=_ENCODED_SCHEMA)
