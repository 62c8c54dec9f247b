"""Token ids of texts with very long runs, made up for the tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from epiframe.llm import packing

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("text", [
    " " * 1_000_000 + "a", "a" + "\t" * 1_000_000 + "b", "a" * 1_000_000, "=" * 1_000_000,
    "two " + " \n" * 500_000, " " * 20_000 + "<|endoftext|>" + "\n" * 20_000 + " word",
    "x" + "　" * 20_000 + " 's" + " " * 20_000 + "é"])
def test_long_runs_give_the_ids_of_the_tokenizer(text):
    with open(MODEL, encoding="utf-8") as file:
        encoder = packing.load_encoder(file.read())
    wanted = Tokenizer.from_file(MODEL).encode(text, add_special_tokens=False).ids
    assert packing.encode_text(encoder, text) == wanted


def test_a_job_survives_a_million_spaces(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "a"), (2, "b")], "doc_id long, text string")
    assert {row.doc_id for row in packing.pack(docs, MODEL).collect()} == {1, 2}
