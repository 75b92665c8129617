import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from primaledger.llm.repeated_passages import (
    _assign_ordered_shards,
    remove_repeated_passages,
)
from tests.llm.made_up import (
    documents,
    replace_random_words,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def corpus_order(row) -> tuple:
    doc_id, text = row
    return doc_id is None, doc_id or 0, sha256((text or "").encode()).digest()


def remove_passages_brute_force(rows, window_size: int) -> Counter:
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows, key=corpus_order):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window_size + 1):
            ngram = " ".join(words[start : start + window_size])
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        cleaned_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[
            doc_id, cleaned_text, len(words), len(removed), tuple(sorted(removed))
        ] += 1
    return results


def collect_results(cleaned_df) -> Counter:
    return Counter(
        (*row[:4], tuple(position for span in row.removed for position in range(*span)))
        for row in cleaned_df.collect()
    )


@pytest.mark.parametrize(
    ("shard_bytes", "automaton_words"), [(10**7, 10**6), (3000, 60)]
)
def test_removes_duplicate_texts_and_shared_passages(
    spark, many_tasks, shard_bytes, automaton_words
):
    rng = random.Random(3)
    shared_passage = generate_text(55, rng)
    texts = [generate_text(1500, rng)]
    while len(texts) < 200:
        source_text = rng.choice(texts)
        texts += [
            generate_text(rng.randrange(1, 120), rng),
            f"{generate_text(9, rng)}\n{shared_passage}\t{generate_text(9, rng)}",
            rng.choice(
                [
                    source_text,
                    replace_random_words(source_text, 1, rng),
                    source_text[len(source_text) // 3 :],
                ]
            ),
        ]
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), 20, shard_bytes, automaton_words
    )
    assert collect_results(cleaned_df) == remove_passages_brute_force(rows, 20)


@pytest.mark.parametrize("window", [1, 9])
def test_matches_brute_force_on_two_word_vocabulary(spark, window):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(25)))) for i in range(90)]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes=150
    )
    assert collect_results(cleaned_df) == remove_passages_brute_force(rows, window)


@pytest.mark.parametrize(
    "id_of",
    [
        pytest.param(lambda n: n if n % 3 else None, id="a-third-without-id"),
        pytest.param(lambda n: n if n % 3 else 150, id="a-third-with-one-id"),
        pytest.param(lambda n: n << 40 if n % 3 else n, id="a-third-bunched"),
    ],
)
def test_shards_are_balanced_with_skewed_ids(spark, many_tasks, id_of):
    rng = random.Random(17)
    shared_passage = generate_text(25, rng)
    rows = [
        (id_of(n), f"{shared_passage} {generate_text(n % 2 * 9, rng)}")
        for n in range(600)
    ]
    corpus_df = documents(spark, rows)
    sharded_df, num_shards = _assign_ordered_shards(corpus_df, shard_bytes=10_000)
    shard_sizes = Counter()
    for row in sharded_df.collect():
        shard_sizes[row.shard] += len(row.text.encode())
    assert len(shard_sizes) == num_shards and max(shard_sizes.values()) < 10_300
    cleaned_df = remove_repeated_passages(corpus_df, shard_bytes=10_000)
    assert collect_results(cleaned_df) == remove_passages_brute_force(rows, 20)


def test_avoids_join_for_evenly_distributed_ids(spark, sample_dir):
    corpus_df = spark.read.parquet(str(sample_dir / "documents.parquet"))
    assert "Join" not in get_executed_plan(remove_repeated_passages(corpus_df))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(5)
    long_text = generate_text(150_000, rng)
    short_text = generate_text(19, rng)
    duplicate_text = generate_text(20, rng)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \n\x0b\x0c\r ",
                short_text,
                short_text,
                "a " * 500,
                "a\xa0b\x1c😀 " * 30,
            ]
        ),
        *[
            (9, duplicate_text),
            (9, duplicate_text),
            (9, f"{duplicate_text} more"),
            (None, duplicate_text),
            (None, None),
        ],
        *[(-(2**63), long_text), (2**62, long_text)],
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, rows), "shard", "n_words", "id"
    )
    assert collect_results(
        remove_repeated_passages(corpus_df)
    ) == remove_passages_brute_force(rows, 20)
    assert remove_repeated_passages(corpus_df.limit(0)).isEmpty()
