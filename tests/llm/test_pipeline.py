import random
from collections import Counter

import pytest

import corpus_pipeline
from primaledger.llm.corpus import piece_model, read_documents
from primaledger.llm.sentence_pieces import decode_documents
from primaledger.workspace import materialize
from tests.llm.made_up import (
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
# The toxic word and the credential are fake test values.
TOXIC_WORD = "grubnik"
CREDENTIAL = "token=made-up-for-the-test"


def write_input_tables(spark, data_dir, documents, labels) -> str:
    table(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, labels, LABELS_SCHEMA).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    rng = random.Random(15)
    injected_words = [TOXIC_WORD if i % 10 == 0 else "" for i in range(400)]
    texts = [
        f"{generate_text(60, rng)} {word} {generate_text(40, rng)}"
        for word in injected_words
    ]
    texts += [
        texts[1],
        replace_random_words(texts[2], 1, rng),
        f"{generate_text(30, rng)} {CREDENTIAL} end",
        "",
    ]
    rows = [
        (i, t, "en", "src1" if i % 20 == 2 else "src0", len(t))
        for i, t in enumerate(texts)
    ]
    rows += [
        rows[3],
        (404, None, None, None, None),
        (None, generate_text(9, rng), None, None, None),
    ]
    labels = [(i, 1, int(i % 10 == 0)) for i in range(300)]
    data_dir = write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels
    )

    conflicting_columns = (
        "toxicity",
        "class_id",
        "credentials",
        "domain",
        "epoch",
        "n_tokens",
    )
    docs_df = with_conflicting_columns(
        read_documents(spark, data_dir), *conflicting_columns
    )
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = materialize(stage(spark, docs_df, data_dir))
    return stage_outputs


def count_doc_ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(results):
    *stage_dfs, _ = results.values()
    assert all(df.dtypes == results["input"].dtypes for df in stage_dfs)
    assert results["mixing"]["domain", "epoch"].distinct().collect() == [
        ("domain", "epoch")
    ]


def test_drops_toxic_documents(results):
    assert count_doc_ids(results["input"]) - count_doc_ids(
        results["toxicity"]
    ) == Counter(range(0, 400, 10))


def test_keeps_one_document_per_duplicate_cluster(results):
    dropped_ids = count_doc_ids(results["toxicity"]) - count_doc_ids(
        results["near_duplicates"]
    )
    assert dropped_ids == Counter([3, 400, 401, 404])


def test_credentials_are_masked(results):
    assert count_doc_ids(results["secrets"]) == count_doc_ids(
        results["near_duplicates"]
    )
    [masked_row] = results["secrets"].exceptAll(results["near_duplicates"]).collect()
    assert masked_row.text.endswith(" [REDACTED] end") and masked_row.n_chars == len(
        masked_row.text
    )


def test_upsamples_small_source_and_downsamples_large_source(results):
    counts = [
        results[stage].groupBy("source").count().collect()
        for stage in ("secrets", "mixing")
    ]
    before, after = map(dict, counts)
    assert after["src1"] == 2 * before["src1"] and after["src0"] < before["src0"]


def test_tokens_decode_to_the_mixed_texts(results):
    decoded = decode_documents(results["tokens"], piece_model())[
        "doc_id", "text"
    ].collect()
    assert Counter(decoded) == Counter(results["mixing"]["doc_id", "text"].collect())


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], []))
    assert "token_ids" in tokens_df.columns and tokens_df.isEmpty()
