"""Merge rounds against the sentencepiece library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest

from epiframe.llm import piece_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return piece_bpe.load_model(file.read())


def assert_same(model, texts):
    got = piece_bpe.encode_texts(piece_bpe.KnownWords(model), texts)
    for text, ids in zip(texts, got, strict=True):
        assert ids.tolist() == model.processor.encode(text), text[:60]
        assert piece_bpe.decode_ids(model, ids) == model.processor.decode(ids.tolist())


def test_odd_texts(model):
    assert_same(model, ["", " ", "  a  b ", "\n\ta", "▁x▁▁", "a\x00b", "<s> </s> <0x41>", "🎉é İ ß"]
                + [" " * n + "x" + " " * n for n in range(40)] + ["x" * n for n in range(40)])


def test_random_texts_of_characters_and_of_pieces(model):
    draw = random.Random(5)
    pieces = [model.processor.id_to_piece(i).replace("▁", " ") for i in range(259, model.size)]
    assert_same(model, ["".join(draw.choices("ab theiner\n éñ漢字的Жи🎉01xy(){}/*=.", k=40))
                        for _ in range(5000)])
    assert_same(model, ["".join(draw.choices(pieces, k=6)) for _ in range(5000)])


@pytest.mark.parametrize("unit", [" ", "\t", "a", "the"])
def test_a_million_equal_characters(model, unit):
    assert_same(model, [unit * (1_000_000 // len(unit)) + "b"])


def test_documents_keep_their_rows(spark, model):
    texts = ["two words", None, "", "two words", "x " * 2000]
    docs = spark.createDataFrame([(i, text, [i]) for i, text in enumerate(texts)],
                                 "doc_id long, text string, ids array<int>")
    got = {row.doc_id: row for row in piece_bpe.encode_documents(docs, MODEL).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert (got[i].ids, got[i].decoded) == (model.processor.encode(text or ""), text or "")
    assert piece_bpe.encode_documents(docs.where("false"), MODEL).count() == 0


def test_digests_of_stored_documents(spark, model, tmp_path):
    spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {row.doc_id: row[1:] for row in piece_bpe.piece_bpe_job(spark, str(tmp_path)).collect()}
    ids = ",".join(map(str, model.processor.encode("some text")))
    assert got[1] == (ids.count(",") + 1, sha256(ids.encode()).hexdigest(),
                      sha256(b"some text").hexdigest())
    assert got[2] == (0, sha256(b"").hexdigest(), sha256(b"").hexdigest())
