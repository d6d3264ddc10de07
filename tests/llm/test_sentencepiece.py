"""Piece encoding: ids equal to the vocabulary's own encoder, and exact round trips."""

from __future__ import annotations

import os

import pytest

from halfstar.llm import sentencepiece as pieces_of

TEXTS = [
    "Hello world, hello again.", "  two  blanks   here ", "", None, "line\n\nends\r\n\ttabs", "日本語 und Größe 🎉🎉é", "<s> </s> <0x41> <unk>",
    "x" * 20_000, "the" * 300, " ", "a b", "ab " * 50_000, "//--==" * 40,
]


@pytest.fixture(scope="module")
def model_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, pieces_of.MODEL)


def test_ids_equal_those_of_the_vocabulary(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    pieces = pieces_of.read_pieces(model_file)
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 1), (None, "x", 1)]
    encoded = pieces_of.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids int"), pieces)
    own = SentencePieceProcessor(model_file=model_file)
    found = encoded.collect()
    assert len(found) == len(rows)
    for row in found:
        text = "x" if row["doc_id"] is None else TEXTS[row["doc_id"]]
        assert row["ids"] == (None if text is None else own.encode(text))
        assert row["restored"] == (None if text is None else True)
    for row in pieces_of.decode_texts(encoded, pieces).where("doc_id is not null").collect():
        assert row["text"] == TEXTS[row["doc_id"]]


def test_both_ways_to_merge_agree(model_file):
    scores = pieces_of.read_pieces(model_file).scores
    for unit in ("▁international", "▁▁▁return", "ththththat", "aaaaaaa", "▁", "ё"):
        assert pieces_of.merge_short(unit, scores) == pieces_of.merge_long(unit, scores)


def test_no_documents_are_no_rows(spark, model_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pieces_of.encode_texts(none, pieces_of.read_pieces(model_file)).count() == 0
