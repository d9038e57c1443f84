"""SentencePiece encoding against the library's own; all texts are made up."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from tillwave.llm import pieces

TEXTS = ["", " ", "   ", "Hello world", "  two  blanks  ", "été 中乺 🎉🎉 a\tb\nc\r\n", "▁a ▁▁b", "x\x00y", "ﬁ①  x ½ Ａ　b ﷺ",
         "ｶﾞ ¨ x¨", "ẹ́ ﻿​", "no-blank" * 3000, "<s> </s> <0x41> <unk>", "word " * 5000, "<keep> ﬁ"]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as file:
        return file.read()


def _assert_like_library(model: bytes) -> None:
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = pieces.PieceEncoder(model)
    ids, bounds = encoder.encode(TEXTS)
    assert [i.tolist() for i in ids] == library.encode(TEXTS)
    assert encoder.decode(ids) == library.decode(library.encode(TEXTS))
    for text, places in zip(TEXTS, bounds):
        spans = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(places[:-1].tolist(), places[1:].tolist())) == spans


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("prefix, collapse", [(True, False), (True, True), (False, False)])
def test_ids_and_spans_equal_the_library(model, rule, prefix, collapse):
    """Other character maps and rules for blanks are put into the same vocabulary."""
    form = model_format.ModelProto.FromString(model)
    rules = model_format.ModelProto.FromString(
        sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()).normalizer_spec
    form.normalizer_spec.CopyFrom(rules)
    form.normalizer_spec.add_dummy_prefix = prefix
    form.normalizer_spec.remove_extra_whitespaces = collapse
    form.normalizer_spec.escape_whitespaces = True
    _assert_like_library(form.SerializeToString())


def test_models_without_bytes_or_with_own_symbols(model):
    form = model_format.ModelProto.FromString(model)
    kinds = model_format.ModelProto.SentencePiece
    form.pieces.add(piece="<keep>", score=0.0, type=kinds.USER_DEFINED)
    _assert_like_library(form.SerializeToString())
    form.trainer_spec.byte_fallback = False
    for piece in form.pieces:
        if piece.type == kinds.BYTE:
            piece.type = kinds.NORMAL
    _assert_like_library(form.SerializeToString())


def test_documents_keep_their_other_columns(spark, model):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)] + [(None, None, None), (0, "", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = pieces.encode_texts(docs, model).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {
        "doc_id", "ids", "piece_ids", "piece_bounds", "decoded_text"}
    for r in found:
        text = TEXTS[r["doc_id"]] if r["doc_id"] is not None else ""
        assert r["piece_bounds"][-1] == len(text.encode()) and len(r["piece_bounds"]) == len(r["piece_ids"]) + 1
    assert pieces.encode_texts(docs.limit(0), model).isEmpty()
