import random

import pytest
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from primaledger.llm.corpus import piece_model
from primaledger.llm.piece_model import build_tokenizer, normalises_text
from primaledger.llm.queries import document_tokens
from primaledger.llm.sentence_pieces import decode_documents, encode_documents
from tests.llm.made_up import (
    documents,
    get_executed_plan,
    generate_text,
    read_texts,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "a",
    "b",
    "ab",
    "the",
    "é",
    "ﬁ",
    "語",
    "🦩",
    "1",
    "\n",
    "\t",
    "\0",
    " ",
    " ",
    " " * 17,
]
TEXT_FRAGMENTS += ["<s>", "<unk>", "<0x41>", ".", ",", ")", "'", "\r", "—", "The"]


def build_unigram_model(byte_fallback: bool, normalise: bool) -> bytes:
    """Build a serialised unigram model with scores that avoid ties between segmentations."""
    model = sentencepiece_model_pb2.ModelProto()
    piece_types = model.SentencePiece
    model.trainer_spec.byte_fallback = byte_fallback
    if normalise:
        normaliser_proto = SentencePieceNormalizer(
            rule_name="nfkc"
        ).serialized_model_proto()
        model.normalizer_spec.CopyFrom(
            model.FromString(normaliser_proto).normalizer_spec
        )
    model.normalizer_spec.add_dummy_prefix = (
        model.normalizer_spec.escape_whitespaces
    ) = True
    model.normalizer_spec.remove_extra_whitespaces = normalise
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    model.pieces.add(piece="<s>", type=piece_types.CONTROL)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for rank, piece in enumerate(
        "▁ ▁the ab ▁a a b t h e é f i he bab < > s 0 x 4 1".split()
    ):
        model.pieces.add(piece=piece, score=-((rank + 2) ** 0.51))
    return model.SerializeToString()


def phrase_model() -> bytes:
    """Build a serialised model that has pieces spanning word boundaries and no dummy prefix."""
    model = sentencepiece_model_pb2.ModelProto.FromString(
        build_unigram_model(True, False)
    )
    model.normalizer_spec.add_dummy_prefix = False
    model.pieces.add(piece="a▁b", score=-1.3)
    model.pieces.add(piece="the▁", score=-1.9)
    return model.SerializeToString()


@pytest.mark.parametrize(
    "load",
    [
        pytest.param(piece_model, id="byte-pairs"),
        pytest.param(lambda: build_unigram_model(True, False), id="unigram"),
        pytest.param(
            lambda: build_unigram_model(False, False), id="unigram-without-fallback"
        ),
        pytest.param(lambda: build_unigram_model(True, True), id="normalising-unigram"),
        pytest.param(phrase_model, id="unigram-with-phrases"),
    ],
)
def test_token_ids_match_sentencepiece(spark, load):
    model, rng = load(), random.Random(13)
    reference_tokenizer = SentencePieceProcessor(model_proto=model)
    tokenizer = build_tokenizer(model)
    fragments = TEXT_FRAGMENTS + ["▁"] * (not normalises_text(model))
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    for row in encode_documents(
        documents(spark, enumerate(texts)).coalesce(2), model
    ).collect():
        assert row.token_ids == reference_tokenizer.encode(row.text), row.text
        assert row.parity
        assert row.lossless == (tokenizer.decode(row.token_ids) == row.text)


def test_edge_case_rows_round_trip(spark):
    long_text = generate_text(700_000, random.Random(14))
    rows = [
        (1, None),
        (2, ""),
        (3, " a  b "),
        (3, " a  b "),
        (None, long_text),
        (5, "🦩" * 50_000),
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, rows).coalesce(1), "token_ids", "parity", "other"
    )
    encoded_df = encode_documents(corpus_df, piece_model())
    decoded_df = decode_documents(encoded_df, piece_model())[
        "doc_id", "text", "parity", "lossless"
    ]
    assert decoded_df.collect() == [
        (doc_id, text or "", True, True) for doc_id, text in rows
    ]
    assert encoded_df.columns == [*corpus_df.columns, "lossless"]
    assert get_executed_plan(encoded_df).count("encode(") == 1
    empty_df = encode_documents(corpus_df.limit(0), piece_model())
    assert decode_documents(empty_df, piece_model()).isEmpty()


def test_decode_skips_null_control_and_out_of_range_ids(spark):
    [token_id] = SentencePieceProcessor(model_proto=piece_model()).encode("the")
    rows = [(None,), ([],), ([1, token_id, None, -5, 10**6, token_id, 2],)]
    decoded_df = decode_documents(
        table(spark, rows, "token_ids array<int>"), piece_model()
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "the the"]


def test_rejects_unsupported_models():
    model = sentencepiece_model_pb2.ModelProto.FromString(
        build_unigram_model(True, False)
    )
    model.pieces.add(piece="<mask>", type=model.SentencePiece.USER_DEFINED)
    with pytest.raises(ValueError, match="user-defined"):
        build_tokenizer(model.SerializeToString())


def test_sample_token_ids_match_sentencepiece(spark, sample_dir):
    texts = read_texts(sample_dir)
    reference_tokenizer = SentencePieceProcessor(model_proto=piece_model())
    rows = document_tokens(spark, str(sample_dir)).collect()
    assert {r.doc_id: r.token_ids for r in rows} == {
        i: reference_tokenizer.encode(texts[i]) for i in texts
    }
    assert all(
        row.parity and row.lossless and row.n_tokens == len(row.token_ids)
        for row in rows
    )
