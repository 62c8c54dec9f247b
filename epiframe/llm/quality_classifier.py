"""Quality classifier: histogram gradient-boosted trees over document statistics.

Every text becomes a short vector of language-independent statistics (word and
line lengths, shares of symbols, capitals, digits and repeated windows, and so
on). Trees are fitted to labelled documents on binned statistics and stored as
flat arrays, so a batch of documents walks all trees with a few NumPy
operations per level.

Fitting reads a bounded sample: the ``TRAINING_ROWS`` labelled documents with
the smallest hash of their id. Scoring covers every document. Missing texts
score as empty ones; labels that are missing are not used; with no usable
label every score is 0.5. Repeated rows score alike, an empty table gives an
empty result, extra columns are ignored by ``score`` and kept by ``keep_good``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.text_stats import (WORD, Vocabulary, count_symbols, duplicate_lines,
                                     repeated_words)
from epiframe.tables import read_table

TRAINING_ROWS = 20_000
FOLDS = 3
HELD_OUT_FOLD = 1
TREES = 60
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.2
MIN_LEAF_WEIGHT = 2.0
PENALTY = 1.0

FEATURES = ("log_words", "mean_word_chars", "symbols", "capitals", "digits", "marks", "bars",
            "exclamations", "distinct_words", "top_word", "repeated", "repeated_lines",
            "log_line_words", "beyond_ascii", "stops")


def statistics(text: str | None, vocabulary: Vocabulary) -> list[float]:
    """The feature vector of one text, in the order of ``FEATURES``."""
    text = text or ""
    vocabulary.trim()
    words = WORD.findall(text)
    if not words:
        return [0.0] * len(FEATURES)
    n, numbers = len(words), vocabulary.numbers(words)
    _, counts = np.unique(numbers, return_counts=True)
    lines, repeated_lines = duplicate_lines(text)
    letters = "".join(words)
    points = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = len(points)
    lower, upper = (points >= 97) & (points <= 122), (points >= 65) & (points <= 90)
    digits, beyond = (points >= 48) & (points <= 57), points >= 128
    marks = chars - int((lower | upper | digits | beyond).sum())
    return [np.log1p(n), chars / n, count_symbols(text) / chars, upper.sum() / chars,
            digits.sum() / chars, marks / chars, text.count("|") / n, text.count("!") / n,
            len(counts) / n ** 0.8, counts.max() / n, repeated_words(numbers) / n,
            repeated_lines / lines, np.log1p(n / lines), beyond.sum() / chars,
            text.count(".") / n]


@dataclass
class Forest:
    """Complete binary trees as flat arrays: node ``i`` has children ``2i+1``
    and ``2i+2``; a row goes right when its feature exceeds the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Second-order boosting of the logistic loss on binned features."""
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    features = np.zeros((TREES, inner), np.int64)
    thresholds = np.full((TREES, inner), np.inf)
    values = np.zeros((TREES, leaves))
    if not len(labels) or labels.min() == labels.max():
        constant = 0.0 if not len(labels) else 4.0 * (2 * float(labels[0]) - 1)
        return Forest(features, thresholds, values, constant)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1]))
             for column in rows.T]
    binned = np.stack([np.searchsorted(edge, column, "left")
                       for edge, column in zip(edges, rows.T)], axis=1)
    base = float(np.log(labels.mean() / (1 - labels.mean())))
    margin = np.full(len(labels), base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for depth in range(DEPTH):
            first, width = 2 ** depth - 1, 2 ** depth
            best = np.full(width, 1e-6)
            cut = np.full(width, BINS)
            for feature in range(rows.shape[1]):
                cell = (node - first) * BINS + binned[:, feature]
                left_s, left_w = (np.bincount(cell, x, width * BINS).reshape(width, BINS)
                                  .cumsum(axis=1) for x in (slope, weight))
                all_s, all_w = left_s[:, -1:], left_w[:, -1:]
                right_s, right_w = all_s - left_s, all_w - left_w
                gain = (left_s ** 2 / (left_w + PENALTY) + right_s ** 2 / (right_w + PENALTY)
                        - all_s ** 2 / (all_w + PENALTY))
                gain[(left_w < MIN_LEAF_WEIGHT) | (right_w < MIN_LEAF_WEIGHT)] = 0
                gain[:, len(edges[feature]):] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                for i in np.flatnonzero(top > best):
                    best[i], cut[i] = top[i], at[i]
                    features[tree, first + i] = feature
                    thresholds[tree, first + i] = edges[feature][at[i]]
            split = features[tree][node]
            node = 2 * node + 1 + (binned[np.arange(len(node)), split] > cut[node - first])
        leaf = node - inner
        values[tree] = LEARNING_RATE * np.bincount(leaf, slope, leaves) / (
            np.bincount(leaf, weight, leaves) + PENALTY)
        margin += values[tree][leaf]
    return Forest(features, thresholds, values, base)


def fold(doc_id) -> F.Column:
    """Fold of a document; a missing id lies in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS, F.lit(0))


def fit(docs: DataFrame, labels: DataFrame) -> Forest:
    """Fit to labelled documents outside the held-out fold."""
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
                           & (fold(F.col("doc_id")) != HELD_OUT_FOLD))
              .groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    def describe(batches):
        vocabulary = Vocabulary()
        for batch in batches:
            rows = [statistics(text.as_py(), vocabulary) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["row", "label"])

    # The sample is bounded, so it always fits a broadcast. An id that several rows
    # share gives one text, so what reaches the driver is bounded too.
    chosen = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
              .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
              .select("text", F.col("label").cast("double"))
              .mapInArrow(describe, "row array<double>, label double").toPandas())
    rows = np.array(chosen["row"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(rows.T)  # the same forest whatever order the rows arrive in
    return fit_forest(rows[order], chosen["label"].to_numpy(float)[order])


def score(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row."""
    names = ["doc_id", "held_out", "score"]

    def apply(batches):
        vocabulary = Vocabulary()
        for batch in batches:
            rows = np.array([statistics(text.as_py(), vocabulary) for text in batch.column(2)])
            chance = forest.probability(rows) if len(rows) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(chance)], names)

    return (docs.select(F.col("doc_id").cast("long"),
                        (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), "text")
            .mapInArrow(apply, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good(docs: DataFrame, forest: Forest) -> DataFrame:
    """The rows of ``docs`` predicted to be good, with all their columns."""
    position = docs.columns.index("text")

    def keep(batches):
        vocabulary = Vocabulary()
        for batch in batches:
            rows = np.array([statistics(text.as_py(), vocabulary)
                             for text in batch.column(position)])
            mask = forest.probability(rows) >= 0.5 if len(rows) else np.zeros(0, bool)
            yield batch.filter(pa.array(mask))

    return docs.mapInArrow(keep, docs.schema)


def quality_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of every stored document."""
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    return score(docs, fit(docs, labels))
