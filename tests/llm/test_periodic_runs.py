"""Runs from repeated suffixes against trying every period. All words are made up."""

from __future__ import annotations

import random
from hashlib import sha256

from epiframe.llm import periodic_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(draw):
    words = []
    while len(words) < draw.randint(0, 150):
        unit = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randint(1, 12))
        words += (unit * draw.randint(1, 12))[:draw.randint(1, 100)]
    return words


def test_runs_equal_trying_every_period():
    draw = random.Random(3)
    lists = [made_up_words(draw) for _ in range(800)]
    lists += [[], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b", "c"] * 500]
    got = periodic_runs.runs_of_texts(lists)
    assert got == [all_runs(words) for words in lists]
    assert sum(map(len, got)) > 500


def test_a_million_words_of_one_run():
    assert periodic_runs.runs_of_texts([["x", "y"] * 500_000]) == [[(0, 1_000_000, 2)]]


def test_documents_keep_their_rows(spark):
    texts = [None, " \n", "no run here", "so " + "a b c " * 10 + "end", "x " * 30 + "y " * 90]
    texts.append(texts[3])
    docs = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)],
                                 "doc_id long, text string, runs string")
    got = {row.doc_id: row for row in periodic_runs.periodic_runs(docs).collect()}
    assert [got[i].collapsed for i in range(6)] == [
        "", "", "no run here", "so a b c end", "x y", "so a b c end"]
    assert [tuple(run) for run in got[3].runs] == [(1, 30, 3)] and got[3].runs == got[5].runs
    rows = {row.doc_id: row for row in periodic_runs.summarize_runs(docs).collect()}
    assert tuple(rows[4])[1:6] == (2, 30, 90, 1, 90_000)
    assert rows[4].runs_sha256 == sha256(b"0,30,1\n30,90,1\n").hexdigest()
    assert tuple(rows[0])[1:6] == (0, None, None, None, None)
    assert rows[0].runs_sha256 == rows[0].collapsed_sha256 == sha256(b"").hexdigest()
    assert periodic_runs.summarize_runs(docs.where("false")).count() == 0
