"""The corpus pipeline over a small made-up table with repeated ids and odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from epiframe.llm import similarity_join

DOCUMENTS = "doc_id long, text string, lang string, source string, class_id string"


def made_up_text(draw):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(120)) + "."


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    texts = [made_up_text(draw) for _ in range(40)]
    near = texts[0].split(" ")
    near[50] = "changed"
    found = [(i, text) for i, text in enumerate(texts)]
    found += [(0, texts[0]), (0, " ".join(near)), (0, made_up_text(draw)), (5, made_up_text(draw)),
              (None, texts[1]), (None, made_up_text(draw)), (70, None), (71, ""), (72, "too short")]
    return [(i, text, "en", "made up", "own") for i, text in found]


def test_one_row_of_each_class_stays_whatever_the_ids(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = similarity_join.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    texts = [text for _, text, *_ in rows]
    got = kept.collect()
    # one of two equal rows and their near copy, one of two equal texts, one text without words
    assert len(got) == len(rows) - 4
    assert {row.text for row in got if row.text} == set(filter(None, texts)) - (
        {texts[0], texts[41]} - {row.text for row in got})
    assert sum(row.text == texts[1] for row in got) == 1


def test_all_stages(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    for name, table in [("full", docs), ("empty", docs.where("false"))]:
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    ends = [(p.doc_id, p.doc_tokens) for p in pieces if p.start + p.length == p.doc_tokens]
    # 40 texts of their own, and three more that share an id or have none
    assert len(ends) == 43
    assert sum(i == 0 for i, _ in ends) == 2 and sum(i is None for i, _ in ends) == 1
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
