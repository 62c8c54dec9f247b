"""Each training-data operator against a plain computation of the same result.

All texts here are made up for the tests, odd ones included.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from zlib import crc32

import numpy as np
import pytest

from epiframe.llm import (blocks, chat_format, context_tree, html_blocks, html_extract, licenses,
                          packing, quality_classifier, quality_rules, similarity_join, text_search,
                          word_bpe)
from epiframe.llm.components import components
from epiframe.llm.text_stats import WORD, Vocabulary

BYTE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    plain = [" ".join(draw.choices(words, k=120)) + "." for _ in range(12)]
    near = plain[0].split(" ")
    near[60] = "changed"
    return plain + [" ".join(near), plain[0], plain[1].upper(), None, "", " \n\t ", "one", "a b",
                    "\x1c\x85  x", "<|endoftext|> <|startoftext|>x", "x " * 3000, "😀 é İ ß",
                    "All under the MIT License, not the Apache License 2.0!\n" * 3, plain[2]]


@pytest.fixture(scope="module")
def docs(spark):
    # an extra column with the name of a result column
    rows = [(i, text, float(i)) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, score double")


@pytest.fixture(scope="module")
def texts():
    return {i: text or "" for i, text in enumerate(made_up_texts())}


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def test_word_bpe_equals_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(WORD_MODEL)
    got = by_id(word_bpe.encode_documents(docs, WORD_MODEL))
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest()), text[:40]


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(BYTE_MODEL)
    rows = packing.pack(docs, BYTE_MODEL).collect()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for row in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for _, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)),
                                       key=lambda r: r.sequence_id):
        at = 0
        for piece in pieces:
            assert piece.offset == at
            at += piece.length
        assert at <= packing.CAPACITY


def test_similarity_classes_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text)
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))}
    linked = {i: {j for j in sets if j != i
                  and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])} for i in sets}
    got = by_id(similarity_join.similarity_classes(docs))
    for i in sets:
        assert got[i].n_links == len(linked[i])
        assert got[i].class_id == min(linked[i] | {i})
    kept = similarity_join.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {i for i in sets if min(linked[i] | {i}) == i}


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SPLIT", 3)
    monkeypatch.setattr(similarity_join, "BLOCK", 4)
    base = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join([*base, f"own{i}"])) for i in range(15)]
    got = similarity_join.similarity_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.class_id, r.n_links) for r in got.collect()} == {(0, 14)}


def test_pairs_at_the_threshold_meet_after_the_deepest_split():
    vocabulary, missed = Vocabulary(), 0
    for i in range(5000):
        words = [f"w{i}x{j}" for j in range(12)]  # 8 of 10 shingles are shared
        one, other = (similarity_join.sampled(similarity_join.shingles(
            " ".join([*words, last]), vocabulary)).reshape(-1, similarity_join.DEPTH)
            for last in "ab")
        missed += not (one == other).all(axis=1).any()
    assert missed <= 10  # 0.1 % are 5


def test_search_equals_scoring_every_document(spark):
    draw = random.Random(8)
    texts = {i: draw.choices("abcdefghijklmnop", range(1, 17), k=draw.randint(0, 30))
             for i in range(0, 3000, 10)}
    rows = [(i, " ".join(words)) for i, words in texts.items()] + [(None, "a b"), (7, None)]
    got = text_search.search(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts[7] = []
    mean = sum(map(len, texts.values())) / len(texts)
    holding = {w: sum(w in words for words in texts.values()) for w in "abcdefghijklmnop"}
    for query in (i for i in texts if i % 100 == 0):
        scores = [sum(np.log1p((len(texts) - holding[w] + 0.5) / (holding[w] + 0.5))
                      * words.count(w) * 2.2 / (words.count(w) + 0.3 + 0.9 * len(words) / mean)
                      for w in set(texts[query]) & set(words))
                  for i, words in texts.items() if i != query]
        best = sorted((s for s in scores if s), reverse=True)[:text_search.TOP]
        assert [r.score for r in sorted(got, key=lambda r: r.rank)
                if r.query_id == query] == pytest.approx(best)


def test_queries_reach_the_shards_in_bundles_of_bounded_size(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = spark.createDataFrame([(i, " ".join(draw.choices(words, k=20)))
                                  for i in range(0, 4000, 10)], "doc_id long, text string")
    want = sorted(text_search.search(rows).collect())
    sizes = spark.sparkContext.accumulator(0)
    bundle = text_search.bundle

    def watched(queries):
        sizes.add(len(queries) > 20)  # too large ones
        return bundle(queries)

    monkeypatch.setattr(text_search, "bundle", watched)
    monkeypatch.setattr(text_search, "QUERIES_PER_BUNDLE", 1, raising=False)
    monkeypatch.setattr(text_search, "SHARD_CHARS", 5000)
    assert sorted(text_search.search(rows).collect()) == want
    assert sizes.value == 0


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(20)] + [(40, 50), (60, 50)]
    got = {r.a: r.b for r in components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {50: 40, 60: 40}


def test_quality_rules_count_exactly(docs, texts):
    got = by_id(quality_rules.judge(docs))
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1} if len(set(words)) > 1 else set(windows)
        covered = {j + k for j, w in enumerate(windows) if w in twice for k in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered)), text[:40]
        assert got[i].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (got[i].base_failed and got[i].kept)
    assert got[0].kept and quality_rules.keep_good(docs).columns == docs.columns


def test_classifier_separates_held_out_documents(spark):
    draw = random.Random(1)
    rows, labels = [], []
    for i in range(300):
        words = ["".join(draw.choices("abcdef", k=draw.randint(2, 8))) for _ in range(80)]
        rows.append((i, " ".join(word + "###" * (i % 2) for word in words)))
        labels.append((i, 1 - i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    forest = quality_classifier.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = by_id(quality_classifier.score(docs, forest))
    held = [i for i in got if got[i].held_out]
    assert {i for i in got if crc32(str(i).encode()) % 3 == 1} == set(held)
    assert all(got[i].predicted == 1 - i % 2 for i in held)


def test_language_model_beats_word_frequencies_and_counts_exactly(docs, texts):
    got = by_id(context_tree.score_documents(docs))
    words = {i: [w.translate({65 + k: 97 + k for k in range(26)}) for w in WORD.findall(t)]
             for i, t in texts.items()}
    trained = [i for i in words if crc32(str(i).encode()) % 5 != 1]
    counts: dict = {}
    for word in itertools.chain(*(words[i] for i in trained)):
        counts[word] = counts.get(word, 0) + 1
    total, kinds = sum(counts.values()) + len(trained), len(counts) + 1
    for i, own in words.items():
        base = sum(np.log10((c + 0.5) / (total + 0.5 * (kinds + 1)))
                   for c in [len(trained), *(counts.get(w, 0) for w in own)])
        assert (got[i].train_tokens, got[i].n_tokens) == (total, len(own) + 1)
        assert got[i].n_known == 1 + sum(w in counts for w in own)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_scores_do_not_depend_on_the_number_of_blocks(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "aab abb " * 5 + str(i % 3)) for i in range(40)],
                                 "doc_id long, text string")
    want = by_id(context_tree.score_documents(rows))
    # more blocks than pairs of bytes: some blocks own words but no n-grams
    monkeypatch.setattr(blocks, "BLOCK_CHARS", 40)
    got = by_id(context_tree.score_documents(rows))
    for key, row in want.items():
        assert got[key].n_known == row.n_known
        assert got[key].score == pytest.approx(row.score)
        assert got[key].base_score == pytest.approx(row.base_score)


def test_context_tree_probabilities_sum_to_one():
    data, lengths = next(context_tree.chunks(["abracadabra abra cadabra"]))
    found = context_tree.distinct(context_tree.grams(data, lengths))
    levels = context_tree.build_levels(*found)
    for depth in (1, 0):
        above = context_tree.sum_up(levels[-1], depth)
        levels.append(context_tree.Level(above["node"].astype(np.uint64), above["zeros"],
                                         above["ones"], above["below"]))
    for before in (b"zabra", b"qqqqq"):
        context = np.uint64(int.from_bytes(before, "big") << 8)
        every = context + np.arange(256, dtype=np.uint64)
        assert (10 ** context_tree.score_grams(levels, every)).sum() == pytest.approx(1)


def test_license_places_equal_a_word_scan(docs, texts):
    got = by_id(licenses.license_report(licenses.scan(docs)))
    for i, text in texts.items():
        assert got[i].n_base == text.count("MIT License") + text.count("Apache License")
    found = next(row for row in got.values() if row.n_base)
    assert (found.first_word, found.base_labels) == (3, "apache,mit")
    assert found.labels == "apache,apache-2.0,mit" and found.score == 0.8
    assert (got[0].labels, got[0].score, got[0].first_word) == ("", 0.0, None)


def test_license_texts_identifiers_and_short_names_are_found(spark):
    expected = {
        "BSD 3-Clause License": "bsd-3-clause", "the two-clause BSD": "bsd-2-clause",
        "Apache 2.0 license": "apache-2.0", "Apache License v2.0": "apache,apache-2.0",
        "licensed under the GPL": "gpl", "GNU GPL v3": "gpl-3.0", "MPL 2.0": "mpl-2.0",
        "AGPLv3": "agpl-3.0", "LGPLv2.1": "lgpl-2.1", "Licensed under MIT.": "mit",
        "released under BSD": "bsd", "licensed under the Apache License": "apache",
        "European Union Public Licence v1.2": "eupl-1.2",
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc",
        "// SPDX-License-Identifier: (GPL-2.0-only OR MIT)": "gpl-2.0,mit",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
        "Permission is hereby granted, free of charge, to any person": "mit",
        "Permission is hereby granted, free of charge, to any person or organization": "boost-1.0",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        "for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice": "isc",
        "the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License": "gpl,lgpl-2.1",
        "Das Haus mit Garten, Apache 2.0.52, the EPL season": "",
    }
    rows = list(enumerate(expected))
    got = by_id(licenses.license_report(licenses.scan(
        spark.createDataFrame(rows, "doc_id long, text string"))))
    assert {text: got[i].labels for i, text in rows} == expected
    assert all((got[i].score > 0) == bool(expected[text]) for i, text in rows)


def test_license_names_inside_other_names_are_dropped_across_keywords(spark):
    name = "Public Domain Dedication and License. "
    rows = [(0, name), (1, name * 60 + "It is in the public domain."), (2, "Apache 2.0 license")]
    got = by_id(licenses.license_report(licenses.scan(
        spark.createDataFrame(rows, "doc_id long, text string"))))
    assert [(got[i].labels, got[i].n_detections) for i in range(3)] == [
        ("pddl-1.0", 1), ("pddl-1.0,public-domain", 61), ("apache-2.0", 1)]


def test_chat_layouts_give_the_same_turns_and_escape_control_strings(spark):
    text = r"</s>[INST] <|end|> <\|end|> [\\INST]"
    rows = [(1, "hi", text, None, None, None), (2, None, None, "hi", text, None),
            (3, None, None, None, None, [("human", "hi"), ("gpt", text)]), (4, "hi", None) + (None,) * 3]
    records = spark.createDataFrame(
        rows, "id int, prompt string, response string, instruction string, output string,"
              " conversations array<struct<from: string, value: string>>")
    done = chat_format.format_records(records, "id")
    got = by_id(done.select("id", "formatted", chat_format.read_turns(done.formatted).alias("turns"),
                            chat_format.read_trained(done.formatted, done.mask).alias("said")), "id")
    for i in (1, 2, 3):
        assert [tuple(turn) for turn in got[i].turns] == [("user", "hi"), ("assistant", text)]
        assert got[i].said == text and got[i].formatted.count(chat_format.END) == 2
    assert got[4].turns == [] and got[4].formatted == ""


def test_chat_records_with_further_fields_keep_their_turns(spark):
    # made-up turns
    said = [("user", "hi", None), ("assistant", "yes", "bob")]
    rows = [(1, None, None, None, said, None), (2, "be kind", "hi", "yes", None, None),
            (3, "be kind", None, None, said, None), (4, None, None, None, None, said),
            (5, None, "hi", "yes", said, None), (6, None, None, None, [], None)]
    message = "array<struct<role string, content string, name string>>"
    records = spark.createDataFrame(
        rows, f"id int, system string, instruction string, output string, messages {message},"
              f" conversations {message}")
    done = chat_format.format_records(records, "id")
    got = by_id(done.select("id", "known", chat_format.read_turns(done.formatted).alias("turns")),
                "id")
    turns, system = [("user", "hi"), ("assistant", "yes")], [("system", "be kind")]
    assert {i: (row.known, [tuple(turn) for turn in row.turns]) for i, row in got.items()} == {
        1: (True, turns), 2: (True, system + turns), 3: (True, system + turns), 4: (True, turns),
        5: (False, []), 6: (True, [])}


def test_main_text_of_unseen_pages(spark):
    draw = random.Random(77)
    pages = [html_blocks.practice_page(draw) for _ in range(150)]
    rows = [(i, None, page.replace(html_blocks.MARK, "")) for i, page in enumerate(pages)]
    rows += [(900, "u", None), (901, "u", ""), (902, "u", "<p>" * 50), (903, "u", "<div")]
    got = by_id(html_extract.extract(spark.createDataFrame(
        rows, "page_id long, url string, html string")), "page_id")
    right = sum(got[i].text == " ".join(
        text.replace(html_blocks.MARK, "") for _, text, _ in html_blocks.split_blocks(page)
        if html_blocks.MARK in text) for i, page in enumerate(pages))
    assert right >= 0.9 * len(pages)
    assert all(got[i].text == "" for i in (900, 901, 902))


@pytest.mark.parametrize("before", [
    "<head><title>T</title><body>", "<head><title>T</title>", "<title>A <body> T</title>",
    "<head><meta charset=utf-8><style>b{}</style></head><body>", "<head><title>T</head><body>",
    '<svg class="icon"/>', "<svg/>", '<svg data-a="b>c" />', "<svg><text>T</text></svg>",
    '<svg-icon name="a"></svg-icon>', "<select-menu></select-menu>"])
def test_text_after_an_open_head_or_an_empty_drawing_is_kept(before):
    page = before + "<p>First.<p>Second.<svg><path/></svg>"
    assert [text for _, text, _ in html_blocks.split_blocks(page)] == ["First.", "Second."]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    forest = quality_classifier.fit(docs, labels)
    for frame in (word_bpe.encode_documents(docs, WORD_MODEL), packing.pack(docs, BYTE_MODEL),
                  quality_rules.judge(docs), quality_classifier.score(docs, forest),
                  similarity_join.similarity_classes(docs), context_tree.score_documents(docs),
                  licenses.license_report(licenses.scan(docs))):
        assert frame.count() == 0
