"""Convert a SentencePiece model file to a tokenizer for the `tokenizers` library."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class SegmentModel(NamedTuple):
    """A serialized model (`content`) that tokenizes `prefix` + text one segment at a time.

    `cuts` is a lookup table of whether a segment boundary falls between two adjacent bytes.
    """

    content: bytes
    prefix: str
    cuts: np.ndarray


def parse_model(model_bytes: bytes) -> "sentencepiece_model_pb2.ModelProto":
    """Parse the model protobuf, raising ValueError for features the backend cannot reproduce."""
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("Only unigram and BPE models are supported")
    if (
        trainer.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError("Only models that mark the start of each word are supported")
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ValueError("Models with user-defined or unused pieces are not supported")
    return model


def build_tokenizer(model_bytes: bytes) -> Tokenizer:
    """Build a tokenizer that emits the model's ids. Control pieces like `<s>` never match text."""
    model = parse_model(model_bytes)
    is_unigram = model.trainer_spec.model_type == model.trainer_spec.UNIGRAM
    tokenizer = Tokenizer(
        _build_unigram_model(model) if is_unigram else _build_bpe_model(model)
    )
    tokenizer.normalizer = _build_normaliser(model)
    tokenizer.decoder = _build_decoder(model)
    return tokenizer


def normalises_text(model_bytes: bytes) -> bool:
    """Return whether the model normalises characters or whitespace before tokenizing."""
    spec = parse_model(model_bytes).normalizer_spec
    return bool(spec.precompiled_charsmap) or spec.remove_extra_whitespaces


def build_segment_model(model_bytes: bytes) -> SegmentModel:
    """Build a model for tokenizing by segment. Texts are not split if the model normalises them."""
    if normalises_text(model_bytes):
        return SegmentModel(model_bytes, "", np.zeros((256, 256), bool))
    model = parse_model(model_bytes)
    prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
    model.normalizer_spec.add_dummy_prefix = False
    return SegmentModel(model.SerializeToString(), prefix, _find_safe_splits(model))


def control_ids(model_bytes: bytes) -> list[int]:
    """Return the ids of control tokens, such as `<s>`, which represent no text."""
    pieces = parse_model(model_bytes).pieces
    return [index for index, piece in enumerate(pieces) if piece.type == piece.CONTROL]


def _find_safe_splits(model) -> np.ndarray:
    """Build a byte-pair mask allowing splits between characters never adjacent in any piece."""
    pieces = [
        p.piece.replace(SPACE_MARKER, " ") for p in model.pieces if p.type == p.NORMAL
    ]
    can_split = np.ones((256, 256), bool)
    space = ord(" ")
    marker = SPACE_MARKER.encode()
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    # A literal space marker in the text is treated as a space.
    can_split[:, marker[0]] &= can_split[:, space]
    can_split[marker[-1]] &= can_split[space]
    can_split[:, _CONTINUATION_BYTES] = False
    if not model.trainer_spec.byte_fallback:
        # Consecutive unknown characters fuse into one token, so split only before a known one.
        can_split &= (np.arange(256) == space) & (" " in pieces)
    return can_split


def _get_piece_names(model) -> list[str]:
    """Return the piece for each id. Special tokens get a space, which no normalised text has."""
    names = [f" {p.piece}" if p.type == p.CONTROL else p.piece for p in model.pieces]
    names[_unknown_id(model)] = f" {model.trainer_spec.unk_surface.strip()} "
    return names


def _unknown_id(model) -> int:
    return next(
        index for index, piece in enumerate(model.pieces) if piece.type == piece.UNKNOWN
    )


def _build_unigram_model(model) -> models.Unigram:
    # If a text contains a byte piece's literal name, any other tokenization must score higher.
    byte_score = (
        len("<0x00>") * min(p.score for p in model.pieces if p.type == p.NORMAL) - 1
    )
    scores = [
        byte_score if piece.type == piece.BYTE else piece.score
        for piece in model.pieces
    ]
    vocabulary = list(zip(_get_piece_names(model), scores))
    return models.Unigram(
        vocabulary, _unknown_id(model), model.trainer_spec.byte_fallback
    )


def _build_bpe_model(model) -> models.BPE:
    """Build a BPE model, deriving merges from the vocabulary since the file does not store them.

    Any two pieces that concatenate to a third merge with that piece's score. SentencePiece breaks
    ties by merging leftmost first, which favours the longer left part.
    """
    scores = {
        piece.piece: piece.score for piece in model.pieces if piece.type == piece.NORMAL
    }
    merges = [
        (piece[:split], piece[split:])
        for piece in scores
        for split in range(1, len(piece))
        if piece[:split] in scores and piece[split:] in scores
    ]
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    names = _get_piece_names(model)
    return models.BPE(
        {name: index for index, name in enumerate(names)},
        merges,
        unk_token=names[_unknown_id(model)],
        fuse_unk=True,
        byte_fallback=model.trainer_spec.byte_fallback,
    )


def _build_normaliser(model) -> normalizers.Sequence:
    spec, steps = model.normalizer_spec, []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), ""))
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def _build_decoder(model) -> decoders.Sequence:
    steps = [
        decoders.Metaspace(SPACE_MARKER, "never"),
        decoders.ByteFallback(),
        decoders.Fuse(),
    ]
    if model.normalizer_spec.add_dummy_prefix:
        steps.append(decoders.Strip(" ", left=1))
    return decoders.Sequence(steps)
