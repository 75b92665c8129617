"""Parse multiline CSV files into a header and records in parallel.

Spark's CSV source applies one header to all files and reads each multiline file in a single task.
This reader keeps each file's own header and distributes large files across tasks.

The unit of work is a *split*: a byte range of complete records from one file. A small file is a
single split. A large file is divided at record boundaries, found by summarising the quote state of
each chunk; only those summaries are shuffled. All splits are then parsed with the same regex, so
the resulting rows do not depend on file size.

An unterminated quoted cell ends at the end of its line instead of consuming the rest of the file.
"""

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    desc,
    explode,
    get,
    lag,
    last,
    lead,
    lit,
    nth_value,
    regexp_extract_all,
    regexp_substr,
    replace,
    sequence,
    split,
    substr,
    transform,
    when,
)

from primaledger.functions.text import file_name
from primaledger.sources.raw_files import can_read_ranges, read_bytes, read_lines

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 * 2**20

# An opening quote is only valid at the start of a cell. Possessive groups keep matching linear.
_WITHIN_QUOTES = r'(?:[^"]+|"")*+'
_QUOTED = rf'(?<![^,\r\n])"{_WITHIN_QUOTES}'
_CLOSED_OR_LITERAL = rf'{_QUOTED}"|(?<=[^,\r\n])"'
_RECORD = rf'(?:[^"\r\n]+|{_QUOTED}"|")++'
# Captures the cell after a comma; for a quoted cell, the opening quote is kept but not the closing.
_CELL = rf",({_QUOTED}|[^,]*)[^,]*"

_TO_CLOSING_QUOTE = re.compile(f'{_WITHIN_QUOTES}"'.encode())
_TO_RECORD_END = re.compile(rf'(?:[^"\r\n]+|{_CLOSED_OR_LITERAL})*+[\r\n]'.encode())
_ALL_CLOSED = re.compile(rf'(?:[^"]+|{_CLOSED_OR_LITERAL})*+'.encode())
_CHUNK_SUMMARY_SCHEMA = pa.schema(
    {
        "closes": pa.bool_(),
        "from_outside": pa.int32(),
        "cut_outside": pa.int64(),
        "from_inside": pa.int32(),
        "cut_inside": pa.int64(),
    }
)


def split_cells(record: Column) -> Column:
    """Split a record into cell values, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(cell: Column) -> Column:
        unquoted = replace(substr(cell, lit(2)), lit('""'), lit('"'))
        return when(cell.startswith('"'), unquoted).otherwise(cell)

    cells = regexp_extract_all(concat(lit(","), record), lit(_CELL), 1)
    return when(record.contains('"'), transform(cells, unquote)).otherwise(
        split(record, ",")
    )


def read_splits(
    spark: SparkSession, path: str, encoding: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per split with `source_file`, the file's `header` and the split's `records`.

    `records` excludes empty lines and the header. A file with no records has a null header, and a
    zero-byte file produces no row. On storage that only Spark can access, each file is read as a
    single split.
    """
    files = spark.read.format("binaryFile").load(path)
    uri = col("_metadata.file_path").alias("uri")
    size = col("_metadata.file_size")
    null_head = lit(None).cast("binary").alias("head")
    large_files = files.filter(size > chunk_bytes).select(uri, size.alias("size"))
    large_bytes, sample_uri = large_files.agg(F.sum("size"), F.min("uri")).first()
    if large_bytes and can_read_ranges(spark, sample_uri):
        small_files = files.filter(size <= chunk_bytes).select(
            uri, null_head, "content"
        )
        splits = small_files.union(_split_files(large_files, large_bytes, chunk_bytes))
    else:
        splits = files.select(uri, null_head, "content")

    records = col("records")
    is_first_split = col("head").isNull()
    header_record = regexp_substr(decode("head", encoding), lit(_RECORD))
    header = when(is_first_split, get(records, 0)).otherwise(header_record)
    data_records = when(is_first_split, F.slice(records, 2, F.size(records))).otherwise(
        records
    )
    parsed_records = regexp_extract_all(decode("content", encoding), lit(_RECORD), 0)
    return splits.withColumn("records", parsed_records).select(
        file_name(col("uri")).alias("source_file"),
        split_cells(header).alias("header"),
        data_records.alias("records"),
    )


def _split_files(files: DataFrame, total_bytes: int, chunk_bytes: int) -> DataFrame:
    """Return each split's `content`; later splits also carry the file's first split as `head`."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, total_bytes // (32 * CHUNK_BYTES))
    chunk_offsets = explode(sequence(lit(0), col("size") - 1, lit(chunk_bytes)))
    summaries = (
        files.withColumn("start", chunk_offsets)
        .repartition(num_partitions)
        .mapInArrow(
            lambda batches: _summarise_chunks(batches, chunk_bytes),
            "uri string, size bigint, start bigint, closes boolean, "
            "from_outside int, cut_outside bigint, from_inside int, cut_inside bigint",
        )
    )
    split_bounds = _compute_split_bounds(summaries).repartition(num_partitions)
    return split_bounds.mapInArrow(
        _read_contents, "uri string, head binary, content binary"
    )


def _summarise_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Summarise each chunk for both possible start states: outside and inside quotes.

    For each start state, emit the end state (1 inside quotes, 0 outside) and the offset of the
    first record boundary, if any. `closes` flags chunks that would close an already open quote.
    """

    def summarise_chunk(uri: str, start: int) -> dict:
        offset, text = read_lines(uri, start, start + chunk_bytes)

        def scan_from(unquoted_pos: int) -> tuple[int, int | None]:
            record_match = _TO_RECORD_END.match(text, unquoted_pos)
            ends_in_quotes = _ALL_CLOSED.match(text, unquoted_pos).end() < len(text)
            return int(ends_in_quotes), record_match and offset + record_match.end()

        closing_quote = _TO_CLOSING_QUOTE.match(text)
        from_outside = scan_from(len(text) - len(text.lstrip(b"\r\n")))
        from_inside = scan_from(closing_quote.end()) if closing_quote else (1, None)
        return dict(
            zip(
                _CHUNK_SUMMARY_SCHEMA.names,
                (bool(closing_quote), *from_outside, *from_inside),
            )
        )

    for batch in batches:
        rows = [
            chunk | summarise_chunk(chunk["uri"], chunk["start"])
            for chunk in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(
            rows, pa.unify_schemas([batch.schema, _CHUNK_SUMMARY_SCHEMA])
        )


def _compute_split_bounds(summaries: DataFrame) -> DataFrame:
    # Each chunk preserves the quote state, toggles it, or resets it to a fixed value. A chunk's
    # start state is therefore the last reset value plus the number of toggles since, modulo 2.
    file_window = Window.partitionBy("uri").orderBy("start")
    toggle_count = count_if(col("from_outside") > col("from_inside")).over(file_window)
    resets_state = col("from_outside") == col("from_inside")
    last_reset = last(
        when(resets_state, col("from_outside") + col("flips")), True
    ).over(file_window)
    ends_in_quotes = (coalesce(last_reset, lit(0)) + col("flips")) % 2 == 1
    has_closing_quote = bool_or("closes").over(
        Window.partitionBy("uri").orderBy(desc("start"))
    )
    starts_in_quotes = (
        lag("ends_inside", default=False).over(file_window) & has_closing_quote
    )
    boundary = when(starts_in_quotes, col("cut_inside")).otherwise(col("cut_outside"))
    split_starts = array_compact(array(when(col("start") == 0, col("start")), "cut"))
    first_split_end = when(col("start") > 0, nth_value("start", 2).over(file_window))
    return (
        summaries.withColumn("flips", toggle_count)
        .withColumn("ends_inside", ends_in_quotes)
        .withColumn("cut", boundary)
        .select("uri", "size", explode(split_starts).alias("start"))
        .select(
            "uri",
            "start",
            coalesce(lead("start").over(file_window), "size").alias("stop"),
            first_split_end.alias("head_stop"),
        )
    )


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start, stop, head_stop in zip(*batch.to_pydict().values()):
            head = pa.array([head_stop and read_bytes(uri, 0, head_stop)], pa.binary())
            content = [read_bytes(uri, start, stop)]
            yield pa.record_batch({"uri": [uri], "head": head, "content": content})
