"""Tests comparing distributed operators with brute force on their small- and large-input paths."""

import random
import re
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit, repeat, spark_partition_id

from primaledger.operators.components import connected_components
from primaledger.operators.joins import lookup
from primaledger.operators.percentiles import exact_percentiles
from primaledger.operators.ranking import order_by_measure_desc, top_k, with_place
from primaledger.operators.running import with_preceding_max, with_running_totals
from primaledger.operators.similarity import (
    SEGMENT_LENGTH,
    _find_matching_deletions,
    find_one_edit_pairs,
)
from tests.comparison import assert_same_rows, get_query_plan, rows_of
from tests.plain import group_by

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_running_totals_span_blocks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "b", None]), i, rng.randint(-5, 9))
        for i in range(400)
    ]
    expected = [
        (*row, running_total, sum(member[2] for member in group))
        for group in group_by(rows, lambda row: row[0]).values()
        for row, running_total in zip(group, accumulate(member[2] for member in group))
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, step int, x bigint"
    )
    assert_same_rows(
        with_running_totals(df, ["step"], {"x": col("x")}, ["key"]), expected
    )


@pytest.mark.parametrize("block_size", [7, None])
def test_preceding_max_spans_blocks(spark, block_size):
    rng = random.Random(2)
    values = [None, *range(50)]
    positions = range(-20, 99)
    rows = [
        (key, pos, rng.choice(values))
        for key in (0, 1)
        for pos in rng.sample(positions, 60)
    ]

    def get_preceding_values(key: int, pos: int) -> list[int]:
        return [x for k, p, x in rows if k == key and p < pos and x is not None]

    expected = [
        (key, pos, x, max(get_preceding_values(key, pos), default=None))
        for key, pos, x in rows
    ]
    df = spark.createDataFrame(rows, "key int, at bigint, x int")
    assert_same_rows(with_preceding_max(df, "x", "at", ["key"], block_size), expected)


def test_ranking_breaks_ties_by_code_point_with_nulls_first(spark):
    ranked = [
        ("z", 3),
        (None, 2),
        ("", 2),
        ("B", 2),
        ("a", 2),
        ("ﬁ", 2),
        ("😀", 2),
        ("A", None),
    ]
    df = spark.createDataFrame(ranked[::-1], "name string, n int")
    expected = [(*row, rank) for rank, row in enumerate(ranked, 1)]
    assert_same_rows(with_place(df, order_by_measure_desc("n", "name")), expected)
    assert_same_rows(
        with_place(df, order_by_measure_desc("n", "name"), rows_per_task=2), expected
    )
    assert rows_of(top_k(df, order_by_measure_desc("n", "name"), 3)) == expected[:3]


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(501)],
        "ties": [float(rng.randint(0, 3)) for _ in range(200)],
        "pair": [1.0, 2.0],
        "one band": [1e6 + rng.random() for _ in range(300)],
        "full bands": [rng.lognormvariate(10, 0.05) for _ in range(2000)],
        "around zero": [0.0, -0.0, *(rng.gauss(0, 0.01) for _ in range(300))],
        None: [5.0],
    }
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    rows = [(key, x) for key, values in groups.items() for x in [*values, None]] + [
        ("none", None)
    ]
    expected = [
        (key, *map(float, np.quantile(values, list(quantiles.values()))))
        for key, values in groups.items()
    ]
    df = spark.createDataFrame(rows, "key string, x double")
    actual_df = exact_percentiles(df, "x", quantiles, ["key"])
    assert_same_rows(actual_df, [*expected, ("none", *[None] * 5)])


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "rows_per_lane": 10}])
def test_lookup_preserves_all_left_rows(spark, limits):
    values = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    keys = ["hot"] * 200 + [None] * 50 + ["cold", "unknown"] + ["hot and unknown"] * 30
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    lookup_df = spark.createDataFrame(values.items(), "key string, value int")
    assert_same_rows(
        lookup(df, lookup_df, ["key"], **limits), [(k, values.get(k)) for k in keys]
    )


def test_lookup_spreads_identical_hot_key_rows_across_partitions(spark):
    df = spark.range(0, 3200, 1, 32).select(lit("hot").alias("key"))
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, value int")
    joined_df = lookup(df, lookup_df, ["key"], broadcast_bytes=0, rows_per_lane=100)
    partition_counts = (
        joined_df.groupBy(spark_partition_id(), "value").count().collect()
    )
    assert max(row["count"] for row in partition_counts) <= 3200 / 3


def test_lookup_broadcast_threshold_uses_uncompressed_size(spark):
    lookup_df = spark.range(2000).withColumn("value", repeat(lit("x"), 1000))
    for threshold, is_broadcast in ((1_000_000, False), (3_000_000, True)):
        plan = get_query_plan(
            lookup(spark.range(10), lookup_df, ["id"], broadcast_bytes=threshold)
        )
        assert ("SortMergeJoin" not in plan) == is_broadcast


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize("small_graph_links", [0, 40, 10_000])
def test_connected_components_match_brute_force(spark, small_graph_links):
    rng = random.Random(4)
    chain = [(node, node + 1) for node in range(120)]
    star = [(1000, node) for node in range(1001, 1060)]
    random_edges = [
        (rng.randint(2000, 2200), rng.randint(2000, 2200)) for _ in range(90)
    ]
    edges = [
        (str(a), str(b)) for a, b in [*chain, *star, *random_edges, *star, (5000, 5000)]
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), small_graph_links
    )
    actual = group_by(labels_df.collect(), lambda row: row.component)
    expected = find_connected_components(edges)
    assert {frozenset(row.node for row in rows) for rows in actual.values()} == expected
    assert sum(map(len, actual.values())) == sum(map(len, expected))


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


@pytest.mark.parametrize("stretch", [1, 2, 3, 64])
def test_one_edit_pairs_match_brute_force(spark, stretch):
    short_texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("añ😀", repeat=size)
    ]
    long_text = "UNIÓN " * 22
    boundaries = (0, 62, 63, 64, 65, 127, 128, len(long_text) - 1, len(long_text))
    edits = (("x", 0), ("x", 1), ("", 1))
    variants = [
        long_text[:pos] + new + long_text[pos + n_deleted :]
        for pos in boundaries
        for new, n_deleted in edits
    ]
    texts = sorted({*short_texts, long_text, *variants})
    df = spark.createDataFrame([(text,) for text in texts], "name string")
    actual_df = find_one_edit_pairs(df, "name", stretch).select("a.name", "b.name")
    assert_same_rows(
        actual_df, [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    )


def test_one_edit_pairs_handle_null_empty_and_duplicate_strings(spark):
    df = spark.createDataFrame(
        zip([None, None, "", "", "A", "BC", "BC"]), "name string"
    )
    actual_df = find_one_edit_pairs(df, "name").select("a.name", "b.name")
    assert_same_rows(actual_df, [("", "A"), ("", "A"), ("BC", "BC")])
    for no_names_df in (df.filter("name IS NULL"), df.limit(0)):
        assert find_one_edit_pairs(no_names_df, "name").isEmpty()


def generate_random_names(count: int, length: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices("ABCDEFGHIJÑ ", k=length)) for _ in range(count)]


@pytest.mark.parametrize(
    "form", ["{}", "CONJUNTO RESIDENCIAL {}", "{} Y ASOCIADOS LIMITADA"]
)
def test_one_edit_pairs_are_found_on_both_sides_of_every_split_point(spark, form):
    names = [
        form.format(name)
        for length in (9, 10)
        for name in generate_random_names(4, length)
    ]
    edits = list(product(range(32), (("x", 0), ("x", 1), ("", 1))))
    texts = sorted(
        {
            name[:pos] + new + name[pos + n_deleted :]
            for name in names
            for pos, (new, n_deleted) in edits
        }
    )
    df = spark.createDataFrame(zip(texts), "name string")
    actual_df = find_one_edit_pairs(df, "name").select("a.name", "b.name")
    assert_same_rows(
        actual_df, [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    )


def test_unmatched_deletion_variants_are_not_shuffled(spark):
    names = [*generate_random_names(2000, 30), "MORENO", "MORENA"]
    pairs_df = find_one_edit_pairs(
        spark.createDataFrame(zip(names), "name string"), "name"
    )
    assert len(pairs_df.collect()) == 1
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_query_plan(pairs_df)
    )
    assert max(map(float, shuffle_row_counts)) <= len(names)

    texts_df = spark.createDataFrame(enumerate(names), "id bigint, text string")
    deletions_df = _find_matching_deletions(texts_df, SEGMENT_LENGTH)
    assert {row.id for row in deletions_df.collect()} == {2000, 2001}
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_query_plan(deletions_df)
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 4 * len(names)


def test_common_prefix_does_not_cause_partition_skew(spark):
    texts_df = spark.range(4000).withColumn(
        "text", format_string("CONJUNTO TORRE %04d", "id")
    )
    deletions_df = _find_matching_deletions(texts_df, SEGMENT_LENGTH)
    partition_sizes = [
        row[1] for row in deletions_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)
