import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

from primaledger.llm.queries import document_shards
from primaledger.llm.sharding import assign_shards, build_duplicate_edges, write_shards
from tests.llm.made_up import documents, read_texts, table, with_conflicting_columns

SIZE_EXPR = "coalesce(octet_length(text), 0) + 1"


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    texts = read_texts(sample_dir)
    rows = document_shards(spark, str(sample_dir)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert_contiguous_slots(rows)
    shard_sizes = Counter()
    shards_by_content = defaultdict(set)
    for row in rows:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        shard_sizes[row.shard] += row.size
        shards_by_content[content].add(row.shard)
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) <= 1.05 * min(shard_sizes.values())
    assert all(len(shards) == 1 for shards in shards_by_content.values())


def test_multiple_passes_colocate_graph_communities(spark):
    rng = random.Random(2)
    edges = [
        (a, b) for a in range(400) for b in range(a // 8 * 8, a) if rng.random() < 0.7
    ]
    edges_df = table(spark, [*edges, (1, 999), (None, 2), (3, 3)], "a bigint, b bigint")
    nodes_df = spark.range(600).toDF("doc_id")
    rows = assign_shards(nodes_df, lit(1), edges_df, shards=4, max_passes=6).collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    # Random assignment to four shards would cut about 75% of the edges.
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges) < 0.1 * len(
        edges
    )
    assert all(
        148 <= size <= 152 for size in Counter(shard_by_doc_id.values()).values()
    )


def test_oversized_duplicate_group_fills_shard_without_exceeding_capacity(
    spark, many_tasks
):
    texts = [
        "hot" if i % 3 == 0 else f"{i // 3 if i < 300 else i:03x}" for i in range(3000)
    ]
    corpus_df = documents(spark, enumerate(texts))
    rows = assign_shards(
        corpus_df, expr(SIZE_EXPR), build_duplicate_edges(corpus_df), shards=10
    ).collect()
    assert all(
        295 <= size <= 303 for size in Counter(row.shard for row in rows).values()
    )
    assert max(Counter(row.shard for row in rows if row.text == "hot").values()) > 250
    other_assignments = {(row.text, row.shard) for row in rows if row.text != "hot"}
    assert len(other_assignments) == len(set(texts)) - 1


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "a"),
        (4, "a"),
        (None, "a"),
        (None, "é" * 10**6),
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, rows), "size", "node", "slot", "_block"
    )
    sharded_df = assign_shards(
        corpus_df, expr(SIZE_EXPR), build_duplicate_edges(corpus_df), shards=3
    )
    sharded_rows = sharded_df.collect()
    assert sharded_df.columns == [*corpus_df.columns, "shard"]
    assert Counter(row[:3] for row in sharded_rows) == Counter(
        (*row, "size") for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 5
    assert len({row.shard for row in sharded_rows if row.text is None}) == 1
    assert_contiguous_slots(sharded_rows)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))

    empty_df = corpus_df.limit(0)
    assert assign_shards(
        empty_df, expr(SIZE_EXPR), build_duplicate_edges(empty_df), shards=3
    ).isEmpty()
