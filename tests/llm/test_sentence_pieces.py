"""Tests for encoding and decoding, using the ``sentencepiece`` package as the reference."""

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from caseledger.llm.sentence_pieces import (
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from caseledger.llm.tokens import get_vocabulary_path
from tests.llm.samples import (
    make_edge_case_rows,
    to_sorted_tuples,
    documents,
    needs_vocabularies,
    generate_prose,
    table,
)

pytestmark = needs_vocabularies

TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t▁aeinrst.=-é中😀") | st.characters(codec="utf-8"), max_size=60
)


@cache
def models(path=None) -> tuple[SentencePieceModel, SentencePieceProcessor]:
    path = path or get_vocabulary_path("piece_bpe_32k.model")
    return SentencePieceModel(path), SentencePieceProcessor(model_file=str(path))


def load_model_proto() -> ModelProto:
    return ModelProto.FromString(
        get_vocabulary_path("piece_bpe_32k.model").read_bytes()
    )


def test_document_encoding_matches_reference_and_round_trips(spark, rows):
    model = SentencePieceModel(get_vocabulary_path("piece_bpe_32k.model"))
    reference = models()[1]
    encoded_df = encode_documents(documents(spark, rows), model)
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    assert to_sorted_tuples(encoded_df.collect()) == to_sorted_tuples(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )
    assert to_sorted_tuples(
        decode_documents(encoded_df, model).collect()
    ) == to_sorted_tuples((doc_id, text or "") for doc_id, text in rows)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_encode_matches_reference_for_arbitrary_texts(texts):
    model, reference = models()
    assert [ids.tolist() for ids in model.encode(texts)] == [
        reference.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.just(0) | st.integers(3, 300) | st.integers(3, 31_999), max_size=12))
def test_decode_matches_reference_for_arbitrary_ids(ids):
    model, reference = models()
    assert model.decode(np.array([1, *ids, 2])) == reference.decode([1, *ids, 2])


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr("caseledger.llm.word_cache.MAX_CACHE_BYTES", 2_000)
    model, reference = models()
    for text in (generate_prose(50, seed % 3) for seed in range(6)):
        assert model.encode([text])[0].tolist() == reference.encode(text)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_selects_most_likely_segmentation(tmp_path, byte_fallback):
    # Reuse the pieces with random scores, in multiples of 1/8 so that sums are exact and ties occur.
    proto, rng = load_model_proto(), random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    proto.normalizer_spec.remove_extra_whitespaces = not byte_fallback
    if not byte_fallback:
        del proto.pieces[3:259]
    for piece in proto.pieces:
        piece.score = -rng.randint(8, 120) / 8
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    model, reference = models(tmp_path / "unigram.model")
    texts = [text or "" for _, text in make_edge_case_rows()] + ["𐀀𐀁 a𐀂\n\n"]
    assert [ids.tolist() for ids in model.encode(texts)] == reference.encode(texts)


def test_user_defined_symbols_match_reference_and_round_trip(tmp_path):
    # These synthetic symbols overlap each other and ordinary pieces.
    symbols = ["<turn>", "<turn>user", "n><t", "\n", "\n\n", "(.*)", "▁of▁the", "é中"]
    proto, rng = load_model_proto(), random.Random(0)
    for symbol in symbols:
        proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    (tmp_path / "extended.model").write_bytes(proto.SerializeToString())

    model, reference = models(tmp_path / "extended.model")
    fragments = [
        *symbols[:6],
        " of the",
        "é",
        "中",
        " ",
        "the",
        "ory",
        "<tur",
        "user",
        "😀",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(2_000)
    ]
    encoded = model.encode([*texts, "of the"])
    assert [ids.tolist() for ids in encoded] == reference.encode([*texts, "of the"])
    assert list(map(model.decode, encoded)) == [*texts, "of the"]


def test_literal_whitespace_marker_is_reported_as_lossy(spark):
    model = SentencePieceModel(get_vocabulary_path("piece_bpe_32k.model"))
    assert (
        not encode_documents(documents(spark, [(1, "a▁b")]), model).first().is_lossless
    )


def test_decode_handles_null_and_out_of_range_ids(spark):
    model = SentencePieceModel(get_vocabulary_path("piece_bpe_32k.model"))
    rows = [(1, None), (2, [None, 272]), (3, [-1, 40_000])]
    decoded_df = decode_documents(
        table(spark, rows, "doc_id int, ids array<int>"), model
    )
    assert to_sorted_tuples(decoded_df.collect()) == [
        (1, ""),
        (2, "the"),
        (3, " ⁇  ⁇ "),
    ]


def test_model_rejects_piece_that_spans_words(tmp_path):
    proto = load_model_proto()
    proto.pieces.add(piece="▁of▁the")
    (tmp_path / "spanning.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="spans words"):
        SentencePieceModel(tmp_path / "spanning.model")
