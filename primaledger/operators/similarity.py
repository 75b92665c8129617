"""Find all pairs of strings at edit distance 1 without a cross join.

Two distinct strings differ by one substitution if and only if deleting the same position from both
makes them equal, and by one insertion if a deletion from the longer gives the shorter. Each string
is therefore indexed by the hashes of its deletion variants, and an equi-join on the hash finds the
pairs. The number of strings per hash is bounded by the alphabet size, not the data size.

Most variants have no match and are dropped before the shuffle. A single edit leaves either the
first or the last half of a string unchanged, so the halves serve as blocking keys: strings that
share a half go to one task, which generates variants of their other halves and keeps the matches.

To keep long strings cheap, variants are generated per segment: the prefix and suffix around a
segment are hashed once for all its positions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from primaledger.workspace import materialize

SEGMENT_LENGTH = 64
# Sentinel position for a variant with no character deleted.
_NO_DELETION = -1
# A blocking key is skewed if its rows would fill this fraction of an average partition.
_SKEW_THRESHOLD = 0.25
# The minimum support that `freqItems` accepts.
_MIN_SUPPORT = 1e-4


def find_one_edit_pairs(
    df: DataFrame, column: str, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Return row pairs, as structs `a` and `b`, whose `column` values are exactly one edit apart.

    The values of `column` must be distinct. In each pair, `a` sorts first in code point order.
    """
    rows_with_id = materialize(
        df.select(monotonically_increasing_id().alias("id"), struct("*").alias("row"))
    )
    texts = rows_with_id.select("id", col("row")[column].alias("text"))
    deletion_index = materialize(_find_matching_deletions(texts, segment_length))

    deletions = deletion_index.filter(col("at") != _NO_DELETION)
    left = deletions.toDF("left_id", "at", "key")
    right = deletions.toDF("right_id", "at", "key")
    originals = deletion_index.filter(col("at") == _NO_DELETION).select(
        col("id").alias("left_id"), "key"
    )
    substitutions = left.join(right.hint("merge"), ["key", "at"]).filter(
        "left_id < right_id"
    )
    candidates = (
        substitutions.unionByName(originals.join(right.hint("merge"), "key"))
        .groupBy("left_id", "right_id")
        .agg(F.min("at").alias("at"))
        .join(rows_with_id.toDF("left_id", "left"), "left_id")
        .join(rows_with_id.toDF("right_id", "right"), "right_id")
    )

    left_text = col("left")[column]
    right_text = col("right")[column]
    is_ordered = left_text < right_text
    return candidates.filter(
        _is_one_edit_apart(left_text, right_text, col("at"))
    ).select(
        when(is_ordered, col("left")).otherwise(col("right")).alias("a"),
        when(is_ordered, col("right")).otherwise(col("left")).alias("b"),
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return overlay(text, lit(""), position + 1, lit(1))


def _is_one_edit_apart(left: Column, right: Column, position: Column) -> Column:
    """Verify a candidate pair to rule out hash collisions.

    Spark's `levenshtein` takes quadratic time even with a threshold, so it is evaluated only if the
    edit is not at the `position` indicated by the hashes.
    """
    right_variant = _delete_char_at(right, position)
    matches_at_position = (left == right_variant) | (
        _delete_char_at(left, position) == right_variant
    )
    return matches_at_position | (levenshtein(left, right, 1) == 1)


def _find_matching_deletions(texts: DataFrame, segment_length: int) -> DataFrame:
    """Return the index entries (`id`, `at`, `key`) whose key is shared with another string."""
    # Each string explodes into dozens of rows, so use all cores even if the input table is small.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    halves = _split_into_halves(texts)
    support = max(_SKEW_THRESHOLD / num_partitions, _MIN_SUPPORT)
    is_skewed = col("half").isin(halves.freqItems(["half"], support).first()[0])
    colocated_df = halves.filter(~is_skewed).repartition(num_partitions, "half")
    # Rows with a skewed blocking key stay spread across partitions; their variants are shuffled.
    skewed_df = halves.filter(is_skewed).repartition(num_partitions, "id")
    local_matches, shuffled_matches = (
        _filter_shared_keys(_build_deletion_index(df, segment_length), "key", "half")
        for df in (colocated_df, skewed_df)
    )
    return local_matches.union(shuffled_matches).drop("half")


def _filter_shared_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows whose keys also occur with another `id`."""
    key_window = Window.partitionBy(*keys)
    is_shared = F.min("id").over(key_window) < F.max("id").over(key_window)
    return df.withColumn("is_shared", is_shared).filter("is_shared").drop("is_shared")


def _split_into_halves(texts: DataFrame) -> DataFrame:
    """Emit three splits per string: the hash of one `half`, and the other as `text` at `offset`.

    Split n hashes n // 2 characters: the prefix if n is even, otherwise the suffix. For a string of
    length n, any single edit therefore leaves the hashed half of split n - 1 or n unchanged. Split
    n + 1 is used only to match longer strings and is flagged `is_shorter`.
    """
    text = col("text")
    length = F.length("text")
    split_id = col("cut")
    half_length = (split_id / 2).cast("int")
    is_prefix = split_id % 2 == 0
    half = when(is_prefix, F.left(text, half_length)).otherwise(
        F.right(text, half_length)
    )
    offset = when(is_prefix, half_length).otherwise(0)
    return texts.withColumn("cut", explode(sequence(length - 1, length + 1))).select(
        "id",
        xxhash64(split_id, half).alias("half"),
        substr(text, offset + 1, length - half_length).alias("text"),
        offset.alias("offset"),
        (split_id > length).alias("is_shorter"),
    )


def _build_deletion_index(halves: DataFrame, segment_length: int) -> DataFrame:
    """Return each variant's `id`, `half`, zero-based deletion position `at` and hash `key`.

    A segment with no deletion is one character shorter, so that it matches a longer string's
    segment after a deletion.
    """
    text = col("text")
    start = col("start")
    segment = col("inside")
    position = col("at")
    segment_starts = sequence(lit(0), F.length(text), lit(segment_length))
    prefix = F.left(text, start)
    segments = halves.withColumn("start", explode(segment_starts)).select(
        "id",
        "half",
        "is_shorter",
        (col("offset") + start).alias("start"),
        substring(text, start + 1, segment_length).alias("inside"),
        xxhash64("half", prefix, substr(text, start + segment_length + 1)).alias(
            "around"
        ),
        xxhash64("half", prefix, substr(text, start + segment_length)).alias(
            "around_intact"
        ),
    )
    original_hash = xxhash64("around_intact", F.left(segment, lit(segment_length - 1)))
    deletion_hash = xxhash64("around", _delete_char_at(segment, position))
    last_position = when(col("is_shorter"), _NO_DELETION).otherwise(
        F.length(segment) - 1
    )
    return segments.withColumn(
        "at", explode(sequence(lit(_NO_DELETION), last_position))
    ).select(
        "id",
        "half",
        when(position == _NO_DELETION, position)
        .otherwise(start + position)
        .alias("at"),
        when(position == _NO_DELETION, original_hash)
        .otherwise(deletion_hash)
        .alias("key"),
    )
