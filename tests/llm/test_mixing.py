import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from primaledger.llm.mixing import (
    MixLevel,
    MixConfig,
    allocate_leaf_budgets,
    sample_mixture,
)
from tests.llm.made_up import get_executed_plan, table, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string"
MIXING_LEVELS = MixLevel("lang", {"en": 3, "de": 1, "xx": 0}), MixLevel("source")


@pytest.mark.parametrize(
    ("supplies", "total", "budgets"),
    [
        pytest.param([900, 900, 900, 900], 800, [300, 300, 200, 0], id="by-weight"),
        pytest.param(
            [50, 900, 900, 900], 800, [100, 500, 200, 0], id="a-sibling-makes-up"
        ),
        pytest.param(
            [50, 100, 900, 900], 800, [100, 200, 500, 0], id="then-another-branch"
        ),
        pytest.param([50, 100, 10, 900], 800, [100, 200, 20, 0], id="all-run-dry"),
        pytest.param([900, 900, 900, 900], 7, [3, 2, 2, 0], id="whole-tokens"),
    ],
)
def test_allocates_leaf_budgets(spark, supplies, total, budgets):
    paths = [["en", "a"], ["en", "b"], ["de", "a"], ["xx", "a"]]
    leaves_df = table(spark, zip(paths, supplies), "leaf array<string>, supply bigint")
    actual = allocate_leaf_budgets(
        leaves_df, MixConfig(MIXING_LEVELS, total, max_epochs=2)
    ).collect()
    assert sorted((row.leaf, row.budget) for row in actual) == sorted(
        zip(paths, budgets)
    )


def test_samples_each_leaf_in_epoch_and_hash_order_until_budget_is_met(
    spark, many_tasks
):
    # The sources are skewed: one has most of the rows, so the other must be upsampled.
    rows = [
        (
            i,
            "w " * (1 + i % 17),
            "de" if i % 5 == 0 else "en",
            "rare" if i % 7 == 0 else "hot",
        )
        for i in range(20_000)
    ]
    corpus_df = table(spark, rows, SCHEMA)
    config = MixConfig(MIXING_LEVELS, total_tokens=80_000, max_epochs=3, seed=7)
    budgets = {"en": 30_000, "de": 10_000}

    row_hash = xxhash64("doc_id", "text")
    epoch_hashes = [
        xxhash64(lit(7), lit(epoch).cast("bigint"), row_hash) for epoch in range(3)
    ]
    sort_keys = dict(corpus_df.select("doc_id", array(*epoch_hashes)).collect())
    expected, sampled_tokens = set(), Counter()
    for epoch in range(3):
        for doc_id, text, lang, source in sorted(
            rows, key=lambda row: sort_keys[row[0]][epoch]
        ):
            if sampled_tokens[lang, source] < budgets[lang]:
                sampled_tokens[lang, source] += len(text.split())
                expected.add((doc_id, epoch))

    sampled_df = sample_mixture(corpus_df.repartition(5), config)
    assert sorted(sampled_df["doc_id", "epoch"].collect()) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1}
    assert not re.search("EvalPython|InArrow|InPandas", get_executed_plan(sampled_df))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, "two words", "en", "a"),
        (3, "two words", "en", "a"),
        (None, "w " * 200_000, None, None),
        (5, " ", "de", "only blank texts"),
        (6, "left out", "xx", "a"),
    ]
    corpus_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "leaf", "tokens", "epoch", "_key"
    )
    sampled_df = sample_mixture(
        corpus_df, MixConfig(MIXING_LEVELS, total_tokens=10**9, max_epochs=2)
    )
    assert sampled_df.columns == [*corpus_df.columns, "n_tokens"]
    assert Counter(sampled_df["doc_id", "n_tokens", "leaf"].collect()) == {
        (1, 0, "leaf"): 2,
        (2, 0, "leaf"): 2,
        (3, 2, "leaf"): 4,
        (None, 200_000, "leaf"): 2,
    }
    assert sample_mixture(corpus_df.limit(0), MixConfig(MIXING_LEVELS)).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixLevel("lang", {"en": -1})
