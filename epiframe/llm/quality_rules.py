"""Quality rules: exact repetition limits, then a hashed n-gram likelihood ratio.

A document first has to pass two fixed rules (enough words, few of them in
repeated windows). Those that do are scored by how much likelier their word
unigrams and bigrams are under a multinomial of trusted text than under one of
the raw corpus: the mean log ratio over all n-grams of the text, so long texts
get no advantage. A document is kept when its mean reaches a fixed threshold;
nothing is drawn at random.

Both multinomials cover every document. N-grams are hashed into a fixed number
of buckets, so the fitted model has the same bounded size for any corpus and
travels inside the tasks. Trusted text is any document inside strict limits on
symbols, capitals, repetition and repeated lines.

Missing, empty and blank texts have no words and are rejected. Repeated rows
are judged alike. An empty table gives an empty result. Extra columns are
ignored by ``judge`` and kept by ``keep_good``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.llm.text_stats import (WORD, Vocabulary, count_symbols, duplicate_lines,
                                     repeated_words)
from epiframe.tables import read_table

BUCKETS = 1 << 18
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Mean log ratio per n-gram below which a document is rejected.
THRESHOLD = -0.15
#: Pseudo-counts that pull the ratio of rare buckets towards zero.
PRIOR = 10.0

VERDICT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("log_ratio", T.DoubleType()),
])


def base_failed(n_words: int, n_repeated: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


def trusted(text: str, words: list[str], n_symbols: int, n_repeated: int) -> bool:
    """Strict limits that only clean running text meets."""
    n_words = len(words)
    lines, repeated_lines = duplicate_lines(text)
    capitals = sum(word.isupper() for word in words)
    return (n_words >= MIN_WORDS and 100 * n_symbols <= n_words and 10 * capitals <= n_words
            and 5 * n_repeated <= n_words and 10 * repeated_lines <= lines)


def buckets_of(hashes: np.ndarray) -> np.ndarray:
    """Buckets of all word unigrams and bigrams of one text."""
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.concatenate([hashes * np.uint64(0xD6E8FEB86659FD93), pairs])
    return (mixed >> np.uint64(40)).astype(np.int64) % BUCKETS


def fit_log_ratio(docs: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw n-gram frequency, one value per bucket.

    Every task adds up its own buckets first; the driver receives one row per
    bucket, whatever the size of the corpus.
    """
    def count(batches):
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        vocabulary = Vocabulary()
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                vocabulary.trim()
                words = WORD.findall(text)
                if not words:
                    continue
                numbers = vocabulary.numbers(words)
                buckets = buckets_of(vocabulary.hashed(numbers))
                np.add.at(raw, buckets, 1)
                if trusted(text, words, count_symbols(text), repeated_words(numbers)):
                    np.add.at(good, buckets, 1)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "raw": raw[seen], "good": good[seen]})

    totals = (docs.select("text").mapInArrow(count, "bucket long, raw long, good long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
              .toPandas())
    raw, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[totals["bucket"]], good[totals["bucket"]] = totals["raw"], totals["good"]
    if not good.sum():
        return np.zeros(BUCKETS, np.float32)
    share = good.sum() / raw.sum()
    return np.log((good + PRIOR * share) / ((raw + PRIOR) * share)).astype(np.float32)


def judge_text(text: str | None, vocabulary: Vocabulary, log_ratio: np.ndarray) -> tuple:
    """All columns of the verdict after ``doc_id``, for one text."""
    text = text or ""
    vocabulary.trim()
    words = WORD.findall(text)
    numbers = vocabulary.numbers(words)
    repeated = repeated_words(numbers)
    failed = base_failed(len(words), repeated)
    score = 0.0
    if words:
        score = float(log_ratio[buckets_of(vocabulary.hashed(numbers))].mean())
    return (len(words), sum(map(len, words)), count_symbols(text), duplicate_lines(text)[1],
            repeated, failed, not failed and score >= THRESHOLD, score)


def judge(docs: DataFrame) -> DataFrame:
    """One verdict per row of ``docs`` (``doc_id``, ``text``)."""
    log_ratio = docs.sparkSession.sparkContext.broadcast(fit_log_ratio(docs))
    names = VERDICT_SCHEMA.fieldNames()

    def score(batches):
        vocabulary = Vocabulary()
        for batch in batches:
            rows = [judge_text(text.as_py(), vocabulary, log_ratio.value)
                    for text in batch.column(1)]
            columns = [list(values) for values in zip(*rows)] or [[] for _ in names[1:]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)] + [pa.array(values) for values in columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, VERDICT_SCHEMA)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    log_ratio = docs.sparkSession.sparkContext.broadcast(fit_log_ratio(docs))
    position = docs.columns.index("text")

    def keep(batches):
        vocabulary = Vocabulary()
        for batch in batches:
            mask = [judge_text(text.as_py(), vocabulary, log_ratio.value)[6]
                    for text in batch.column(position)]
            yield batch.filter(pa.array(mask, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on every stored document."""
    return judge(read_table(spark, root, "documents"))
