"""License scans: ordered signature rules over the words of a text.

Texts are reduced to lower-case words. A keyword in the text (``license``,
``gpl``, ...) opens a short window of words around it, and only the rules that
belong to that keyword are tried there. Each rule marks its keyword with ``@``,
so a match always covers the word that opened the window. Where matches cover
each other, an interval inside one of equal or higher priority is dropped:
declarations ("licensed under ...") beat names with a version, which beat bare
names.

Besides the rules, three plain phrases are always counted and labelled.

All of it is Spark SQL expressions over one row at a time: no shuffle, no
Python on the executors, and work in proportion to the text. Missing and empty
texts have no words, no labels and a score of 0; repeated rows are scanned
alike; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.tables import read_table

#: Phrases that are always counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words looked at on either side of a keyword; no rule is longer.
REACH = 16
MARK = "\u0001"

VERSION = r"(?: version| ver| v)? v?"

# Label, name as a pattern over space-separated words with the keyword after "@".
NAMES = [
    ("mit", "(?:mit|expat) (?:style )?@license"),
    ("mit-0", "mit no attribution @license"),
    ("apache-1.1", f"apache (?:software )?@license{VERSION}1 1"),
    ("apache-2.0", f"apache (?:software )?@license{VERSION}2(?: 0)?"),
    ("apache", "apache (?:software )?@license"),
    ("gpl-1.0", f"(?:gnu )?general public @license{VERSION}1(?: 0)?"),
    ("gpl-2.0", f"(?:gnu )?general public @license{VERSION}2(?: 0)?"),
    ("gpl-3.0", f"(?:gnu )?general public @license{VERSION}3(?: 0)?"),
    ("gpl", "(?:gnu )?general public @license"),
    ("lgpl-2.1", f"(?:gnu )?(?:lesser|library) general public @license{VERSION}2(?: 1)?"),
    ("lgpl-3.0", f"(?:gnu )?lesser general public @license{VERSION}3(?: 0)?"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public @license"),
    ("agpl-3.0", f"(?:gnu )?affero general public @license{VERSION}3(?: 0)?"),
    ("agpl", "(?:gnu )?affero general public @license"),
    ("gfdl", "(?:gnu )?free documentation @license"),
    ("gpl-2.0", f"(?:gnu )?@gpl{VERSION}2(?: 0)?"),
    ("gpl-3.0", f"(?:gnu )?@gpl{VERSION}3(?: 0)?"),
    ("gpl-2.0", "(?:gnu )?@gplv2(?: 0)?"),
    ("gpl-3.0", "(?:gnu )?@gplv3(?: 0)?"),
    ("gpl-2.0", "@gpl2"),
    ("gpl-3.0", "@gpl3"),
    ("gpl", "(?:gnu )?@gpl"),
    ("lgpl-2.1", f"(?:gnu )?@lgpl{VERSION}2(?: 1)?"),
    ("lgpl-3.0", f"(?:gnu )?@lgpl{VERSION}3(?: 0)?"),
    ("lgpl-2.1", "(?:gnu )?@lgplv2(?: 1)?"),
    ("lgpl-3.0", "(?:gnu )?@lgplv3(?: 0)?"),
    ("lgpl", "(?:gnu )?@lgpl"),
    ("agpl-3.0", f"(?:gnu )?@agpl{VERSION}3(?: 0)?"),
    ("agpl-3.0", "(?:gnu )?@agplv3(?: 0)?"),
    ("agpl", "(?:gnu )?@agpl"),
    ("gfdl", "(?:gnu )?@gfdl"),
    ("apache-1.1", f"apache{VERSION}1 1 (?:software )?@license"),
    ("apache-2.0", f"apache{VERSION}2(?: 0)? (?:software )?@license"),
    ("apache-2.0", "@apache 2 0(?! [0-9])"),
    ("apache-2.0", "@asl 2 0"),
    ("bsd-2-clause", "bsd (?:2|two) clause @license"),
    ("bsd-3-clause", "bsd (?:3|three) clause @license"),
    ("bsd-4-clause", "bsd (?:4|four) clause @license"),
    ("bsd-2-clause", "@bsd (?:2|two) clause"),
    ("bsd-3-clause", "@bsd (?:3|three) clause"),
    ("bsd-4-clause", "@bsd (?:4|four) clause"),
    ("bsd-2-clause", "(?:2|two) clause @bsd"),
    ("bsd-3-clause", "(?:3|three) clause @bsd"),
    ("bsd-4-clause", "(?:4|four) clause @bsd"),
    ("0bsd", "@0bsd"),
    ("mpl-1.1", f"@mpl{VERSION}1 1"),
    ("mpl-2.0", f"@mpl{VERSION}2(?: 0)?"),
    ("mpl-2.0", "@mplv2(?: 0)?"),
    ("mpl-2.0", f"mozilla public{VERSION}2(?: 0)? @license"),
    ("epl-1.0", f"@epl{VERSION}1 0"),
    ("epl-2.0", f"@epl{VERSION}2 0"),
    ("eupl-1.2", f"@eupl{VERSION}1 2"),
    ("eupl-1.2", f"european union public @licence{VERSION}1 2"),
    ("eupl", "european union public @licence"),
    ("eupl", "@eupl"),
    ("cddl-1.0", f"@cddl{VERSION}1(?: 0)?"),
    ("cddl", "@cddl"),
    ("ofl-1.1", f"(?:sil )?@ofl{VERSION}1 1"),
    ("sspl-1.0", "@sspl"),
    ("odbl-1.0", "@odbl"),
    ("pddl-1.0", "@pddl"),
    ("mit", "mit @licensed"),
    ("bsd", "bsd (?:style )?@licensed"),
    ("apache-2.0", f"apache{VERSION}2(?: 0)? @licensed"),
    ("apache", "apache @licensed"),
    ("bsd-2-clause", "(?:2|two) clause bsd @license"),
    ("bsd-2-clause", "(?:simplified|freebsd) (?:bsd )?@license"),
    ("bsd-3-clause", "(?:3|three) clause bsd @license"),
    ("bsd-3-clause", "(?:new|modified|revised) bsd @license"),
    ("bsd-4-clause", "(?:4|four) clause bsd @license"),
    ("bsd-4-clause", "original bsd @license"),
    ("0bsd", "(?:0|zero) clause bsd @license"),
    ("bsd", "bsd (?:style )?@license"),
    ("isc", "isc @license"),
    ("mpl-1.1", f"mozilla public @license{VERSION}1 1"),
    ("mpl-2.0", f"mozilla public @license{VERSION}2(?: 0)?"),
    ("mpl", "mozilla public @license"),
    ("epl-1.0", f"eclipse public @license{VERSION}1(?: 0)?"),
    ("epl-2.0", f"eclipse public @license{VERSION}2(?: 0)?"),
    ("epl", "eclipse public @license"),
    ("eupl-1.2", f"european union public @license{VERSION}1 2"),
    ("eupl", "european union public @license"),
    ("cddl-1.0", f"common development and distribution @license{VERSION}1(?: 0)?"),
    ("cddl", "common development and distribution @license"),
    ("cpl-1.0", "common public @license"),
    ("artistic-1.0", f"artistic @license{VERSION}1(?: 0)?"),
    ("artistic-2.0", f"artistic @license{VERSION}2(?: 0)?"),
    ("artistic", "artistic @license"),
    ("boost-1.0", "boost software @license"),
    ("zlib", "zlib @license"),
    ("zlib", "zlib libpng @license"),
    ("libpng", "libpng @license"),
    ("postgresql", "postgresql @license"),
    ("python-2.0", "python (?:software foundation )?@license"),
    ("ruby", "ruby @license"),
    ("php-3.01", "php @license"),
    ("openssl", "openssl @license"),
    ("ofl-1.1", "(?:sil )?open font @license"),
    ("osl-3.0", "open software @license"),
    ("afl-3.0", "academic free @license"),
    ("ms-pl", "microsoft public @license"),
    ("ms-rl", "microsoft reciprocal @license"),
    ("ncsa", "(?:university of illinois )?ncsa (?:open source )?@license"),
    ("unicode", "unicode @license"),
    ("vim", "vim @license"),
    ("wtfpl", "@wtfpl"),
    ("beerware", "beer ?ware @license"),
    ("sspl-1.0", "server side public @license"),
    ("busl-1.1", "business source @license"),
    ("elastic-2.0", "elastic @license"),
    ("odbl-1.0", "open (?:data commons )?(?:open )?database @license"),
    ("odc-by-1.0", "open data commons attribution @license"),
    ("pddl-1.0", "public domain dedication and @license"),
    ("unlicense", "the @unlicense"),
    ("public-domain", "in(?:to)? the public @domain"),
    ("public-domain", "public @domain dedication"),
    ("cc0-1.0", "@cc0(?: 1 0)?"),
    ("cc0-1.0", "creative @commons zero"),
    ("cc-by-nc-nd", "@cc by nc nd"),
    ("cc-by-nc-sa", "@cc by nc sa"),
    ("cc-by-nc", "@cc by nc"),
    ("cc-by-nd", "@cc by nd"),
    ("cc-by-sa", "@cc by sa"),
    ("cc-by", "@cc by"),
    ("cc-by-nc-nd-4.0", "@cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "@cc by nc sa 4 0"),
    ("cc-by-nc-4.0", "@cc by nc 4 0"),
    ("cc-by-nd-4.0", "@cc by nd 4 0"),
    ("cc-by-sa-4.0", "@cc by sa 4 0"),
    ("cc-by-4.0", "@cc by 4 0"),
    ("cc-by-nc-sa-3.0", "@cc by nc sa 3 0"),
    ("cc-by-sa-3.0", "@cc by sa 3 0"),
    ("cc-by-3.0", "@cc by 3 0"),
    ("cc-by-nc-nd", "creative @commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative @commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative @commons attribution non ?commercial"),
    ("cc-by-sa", "creative @commons attribution share ?alike"),
    ("cc-by", "creative @commons attribution"),
    ("creative-commons", "creative @commons"),
    ("proprietary", "proprietary @license"),
    ("proprietary", "all rights @reserved"),
]

# Short names that mean a license only where a text says that it is under one.
DECLARED = [
    ("apache", "@apache(?! (?:software )?license)"),
    ("bsd", "@bsd"),
    ("isc", "@isc"),
    ("mpl", "@mpl"),
    ("epl", "@epl"),
    ("zlib", "@zlib"),
]

# What follows "SPDX-License-Identifier:".
IDENTIFIERS = [
    ("mit", "mit"), ("mit-0", "mit 0"), ("apache-1.1", "apache 1 1"), ("apache-2.0", "apache 2 0"),
    ("gpl-1.0", "gpl 1 0"), ("gpl-2.0", "gpl 2 0"), ("gpl-3.0", "gpl 3 0"),
    ("lgpl-2.1", "lgpl 2 [01]"), ("lgpl-3.0", "lgpl 3 0"), ("agpl-3.0", "agpl 3 0"),
    ("gfdl", "gfdl 1 [123]"), ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-4-clause", "bsd 4 clause"), ("0bsd", "0bsd"), ("isc", "isc"), ("mpl-1.1", "mpl 1 1"),
    ("mpl-2.0", "mpl 2 0"), ("epl-1.0", "epl 1 0"), ("epl-2.0", "epl 2 0"),
    ("eupl-1.2", "eupl 1 2"), ("cddl-1.0", "cddl 1 0"), ("cpl-1.0", "cpl 1 0"),
    ("artistic-1.0", "artistic 1 0"), ("artistic-2.0", "artistic 2 0"), ("boost-1.0", "bsl 1 0"),
    ("zlib", "zlib"), ("libpng", "libpng(?: 2 0)?"), ("postgresql", "postgresql"),
    ("python-2.0", "(?:python|psf) 2 0"), ("ruby", "ruby"), ("php-3.01", "php 3 01"),
    ("openssl", "openssl"), ("ofl-1.1", "ofl 1 1"), ("osl-3.0", "osl 3 0"), ("afl-3.0", "afl 3 0"),
    ("ms-pl", "ms pl"), ("ms-rl", "ms rl"), ("ncsa", "ncsa"),
    ("unicode", "unicode(?: dfs 201[56]| 3 0)"), ("vim", "vim"),
    ("wtfpl", "wtfpl"), ("beerware", "beerware"), ("sspl-1.0", "sspl 1 0"),
    ("busl-1.1", "busl 1 1"), ("elastic-2.0", "elastic 2 0"), ("odbl-1.0", "odbl 1 0"),
    ("odc-by-1.0", "odc by 1 0"), ("pddl-1.0", "pddl 1 0"), ("unlicense", "unlicense"),
    ("cc0-1.0", "cc0 1 0"), ("cc-by-4.0", "cc by 4 0"), ("cc-by-sa-4.0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0"), ("cc-by-nd-4.0", "cc by nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc by nc sa 4 0"), ("cc-by-nc-nd-4.0", "cc by nc nd 4 0"),
    ("cc-by-3.0", "cc by 3 0"), ("cc-by-sa-3.0", "cc by sa 3 0"),
    ("cc-by-nc-sa-3.0", "cc by nc sa 3 0"),
]

# Sentences of the licenses themselves and of the notices they ask for.
GRANT = "permission is @hereby granted free of charge"
PUBLISHED = ("general public license as published by the free software @foundation"
             " (?:either )?version")
BODIES = [
    ("mit", GRANT),
    ("ofl-1.1", f"{GRANT} to any person obtaining a copy of the font software"),
    ("unicode", f"{GRANT} to any person obtaining a copy of (?:the unicode )?data files"),
    ("boost-1.0", f"{GRANT} to any person or organization"),
    ("isc", "with or without fee is @hereby granted provided that the above copyright notice"),
    ("0bsd", "with or without fee is @hereby granted(?! provided)"),
    ("postgresql", "without a written agreement is @hereby granted"),
    ("bsd", "@redistribution and use in source and binary forms"),
    ("bsd-3-clause", "contributors may be used to @endorse or promote products derived from this"),
    ("bsd-4-clause", "all @advertising materials mentioning features or use of this software"),
    ("apache-2.0", "terms and conditions for use @reproduction and distribution"),
    ("apache-2.0", "required by @applicable law or agreed to in writing (?:software|licensor)"),
    ("gpl-2.0", f"gnu {PUBLISHED} 2"),
    ("gpl-3.0", f"gnu {PUBLISHED} 3"),
    ("lgpl-2.1", f"(?:gnu )?(?:lesser|library) {PUBLISHED} 2(?: 1)?"),
    ("lgpl-3.0", f"(?:gnu )?lesser {PUBLISHED} 3"),
    ("agpl-3.0", f"(?:gnu )?affero {PUBLISHED} 3"),
    ("zlib", "the origin of this software must not be @misrepresented"),
    ("unlicense", "this is free and @unencumbered software"),
    ("cc0-1.0", "@affirmer hereby overtly fully permanently irrevocably"),
    ("wtfpl", "you just do what the @fuck you want to"),
    ("beerware", "you can buy me a @beer in return"),
]

# Ways in which a text refers to a license: pattern around the name, priority, score.
FORMS = [
    (r"(?:licensed|released|distributed|published|available|provided) under (?:the )?"
     r"(?:terms of the )?{}", 1, 1.0),
    (r"(?:subject to|governed by|covered by) (?:the )?(?:terms of the )?{}", 1, 0.9),
    (r"{}", 2, 0.6),
]


def signature_rules() -> list[dict]:
    """Every rule, in the order in which ties are decided: names in every form,
    identifiers and sentences of the licenses."""
    rules = []

    def add(label: str, pattern: str, priority: int, score: float):
        keyword = re.search("@([a-z0-9]+)", pattern)[1]
        rules.append({"keyword": keyword, "label": label, "priority": priority, "score": score,
                      "pattern": f"(?<![^ ])(?:{pattern.replace('@', MARK)})(?![^ ])",
                      "rank": len(rules)})

    for form, priority, score in FORMS:
        for label, name in NAMES + (DECLARED if priority == 1 else []):
            versioned = priority == 2 and any(c.isdigit() for c in label)
            add(label, form.format(name), 2 * priority - versioned, score + 0.2 * versioned)
    # "mit" is too common a word in German to be a keyword
    add("mit", "@licensed under (?:the )?(?:terms of the )?mit", 2, 1.0)
    for label, identifier in IDENTIFIERS:
        add(label, f"spdx license @identifier {identifier}", 2, 1.0)
    # a later choice, as in "Apache-2.0 OR MIT", stands beside the first one
    add("mit", "@identifier(?= (?:[^ ]+ ){1,8}?(?:or|and) mit(?![^ ]))", 1, 1.0)
    for label, sentence in BODIES:
        add(label, sentence, 2, 0.9)
    return rules


def words_of(text: Column) -> Column:
    """The text's lower-case words, joined by one space."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.trim(F.regexp_replace(lowered, NOT_WORD, " "))


def count_words(joined: Column) -> Column:
    return F.when(joined == "", 0).otherwise(
        F.length(joined) - F.length(F.replace(joined, F.lit(" "))) + 1).cast("long")


def phrase_places(words: Column) -> Column:
    """Numbers of the words at which a phrase of ``PHRASES`` starts, with its label."""
    def label_at(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in PHRASES.items():
            here = F.lit(True)
            for shift, word in enumerate(phrase.split(" ")):
                here = here & F.get(words, i + shift).eqNullSafe(F.lit(word))
            found = F.when(here, label).otherwise(found)
        return found

    places = F.transform(F.sequence(F.lit(0), F.size(words) - 1),
                         lambda i: F.struct(i.alias("word"), label_at(i).alias("label")))
    return F.filter(places, lambda place: place["label"].isNotNull())


def detections(words: Column) -> Column:
    """Surviving rule matches as (first, last, priority, label, score)."""
    listed = signature_rules()
    keywords = sorted({rule["keyword"] for rule in listed})
    rules = F.from_json(
        F.lit(json.dumps(listed)),
        "array<struct<keyword string, pattern string, label string, priority int, score double,"
        " rank int>>")

    def around(i: Column) -> Column:
        first = F.greatest(i - REACH, F.lit(0))
        before = F.slice(words, first + 1, i - first)
        after = F.slice(words, i + 1, REACH)
        joined = F.concat(F.array_join(before, " "), F.when(i > 0, " ").otherwise(""),
                          F.lit(MARK), F.array_join(after, " "))
        return F.struct(i.alias("word"), F.get(words, i).alias("keyword"), joined.alias("near"))

    def matches(window: Column) -> Column:
        def match(rule: Column) -> Column:
            text = F.coalesce(F.regexp_substr(window["near"], rule["pattern"]), F.lit(""))
            first = window["word"] - count_words(F.trim(F.substring_index(text, MARK, 1)))
            return F.struct(first.alias("first"), (first + count_words(text) - 1).alias("last"),
                            rule["priority"].alias("priority"), (-F.length(text)).alias("size"),
                            rule["rank"].alias("rank"), rule["label"].alias("label"),
                            rule["score"].alias("score"), (text != "").alias("found"))
        own = F.filter(rules, lambda rule: rule["keyword"] == window["keyword"])
        return F.filter(F.transform(own, match), lambda hit: hit["found"])

    def order(hit: Column) -> Column:
        return F.struct(hit["priority"], hit["size"], hit["rank"])

    def outermost(hits: Column, others: Column) -> Column:
        return F.filter(hits, lambda hit: ~F.exists(others, lambda other: (
            (other["first"] <= hit["first"]) & (other["last"] >= hit["last"])
            & (order(other) < order(hit)))))

    at = F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                  lambda i: F.get(words, i).isin(keywords))
    found = F.transform(F.transform(at, around), matches)

    def across(windows: Column) -> Column:
        # a match that covers another covers its keyword, so their windows are near each other
        return F.flatten(F.transform(windows, lambda hits, i: outermost(hits, F.flatten(
            F.slice(windows, F.greatest(i - REACH, F.lit(0)) + 1, 2 * REACH + 1)))))

    # the array around all windows binds them to a name, so that they are matched only once
    return F.flatten(F.transform(F.array(found), across))


def scan(docs: DataFrame) -> DataFrame:
    """License references of every row of ``docs`` (``doc_id``, ``text``), with
    the places of the phrases and the surviving rule matches."""
    keywords = "|".join(sorted({rule["keyword"] for rule in signature_rules()}))
    joined = docs.select(F.col("doc_id").cast("long"), words_of(F.col("text")).alias("joined"))
    # only texts that hold a keyword are split into words
    return (joined
            .select("doc_id", count_words(F.col("joined")).alias("n_words"),
                    F.when(F.col("joined").rlike(f"(?<![^ ])(?:{keywords})(?![^ ])"),
                           F.split("joined", " ")).alias("words"))
            .select("doc_id", "n_words",
                    F.when(F.col("words").isNotNull(), phrase_places(F.col("words")))
                    .alias("places"),
                    F.when(F.col("words").isNotNull(), detections(F.col("words")))
                    .alias("detections")))


def license_report(scanned: DataFrame) -> DataFrame:
    """Counts, labels and a score for every scanned document."""
    places, found = F.col("places"), F.col("detections")
    nothing = F.array().cast("array<string>")

    def labels(*arrays: Column) -> Column:
        parts = [F.coalesce(array, nothing) for array in arrays]
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*parts))), ",")

    return scanned.select(
        "doc_id", "n_words",
        F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(places["word"]).cast("long").alias("first_word"),
        F.array_max(places["word"]).cast("long").alias("last_word"),
        labels(places["label"]).alias("base_labels"),
        labels(places["label"], found["label"]).alias("labels"),
        F.coalesce(F.array_max(found["score"]), F.lit(0.0)).alias("score"),
        F.coalesce(F.size(found), F.lit(0)).cast("long").alias("n_detections"))


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """License references in every stored document."""
    return license_report(scan(read_table(spark, root, "documents")))
