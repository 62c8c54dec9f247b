"""Exact top-k text search by BM25 with block-max pruning.

Every document whose id is divisible by ``QUERY_EVERY`` is a query, all its
distinct words being terms, and is searched for in all other documents.
Documents are dealt to shards, each with an inverted index. Long posting lists
are divided into blocks of ``DOCS_PER_BLOCK`` documents that store the highest
score their term reaches there. A query adds up its short lists exactly and its
long ones by these bounds, completes the ``TOP`` most promising documents, and
then completes only documents whose bound reaches the worst score of those.
Word and length statistics are those of the whole corpus, so the best of all
shards together are exactly the best of the corpus.

Queries travel to the shards in compressed bundles. A shard numbers its own words
and reads one bundle after the other, so its memory follows from its documents,
and all queries together take four bytes a term.

A term's part in a score is a multiple of ``STEP``: sums are then exact in any
order, and equal texts score the same in every shard. Ties go to the smaller
id. Documents that share no word with a query are never found. Missing and
blank texts find nothing; rows without an id aren't searched; an empty table
gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count, repeat
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.blocks import deal
from epiframe.llm.text_stats import WORD
from epiframe.tables import read_table

QUERY_EVERY = 100
TOP = 10
K1, B = 1.2, 0.75
STEP = 2.0 ** -30
DOCS_PER_BLOCK = 16
#: A posting list is long if it names more than one in this many documents.
LONG_LIST = 4
SHARD_CHARS = 30_000_000
#: Queries that meet a shard in one task, about; more of them are split.
QUERIES_AT_ONCE = 50_000
#: Queries that name their words together, about.
QUERIES_PER_BUNDLE = 1_000

BUNDLE = ("part int, queries array<long>, sizes array<int>, terms binary, words binary, "
          "weights binary")
FOUND = "query_id long, doc_id long, score double"


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``word`` and the number of documents that hold it."""
    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0):
                found.update(set(WORD.findall(text.as_py() or "")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                ["word", "docs"])
    return (docs.select("text").mapInArrow(count, "word string, docs long")
            .groupBy("word").agg(F.sum("docs").alias("docs")))


class Index:
    """Postings of the words of one shard that have a weight. Terms number the shard's
    words; one more stands for all others."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, lengths: np.ndarray,
                 weights: np.ndarray, mean_words: float):
        self.ids = ids
        size = len(ids)
        asked = weights[terms] > 0
        keys = terms[asked] * np.int64(size) + np.repeat(np.arange(size), lengths)[asked]
        keys, times = np.unique(keys, return_counts=True)
        terms, self.places = np.divmod(keys, size)
        damping = K1 * (1 - B + B * lengths / mean_words)
        scores = weights[terms] * times * (K1 + 1) / (times + damping[self.places])
        self.scores = np.rint(scores / STEP) * STEP
        self.first = np.searchsorted(terms, np.arange(len(weights) + 1))

        long = np.flatnonzero(np.diff(self.first) * LONG_LIST > size)
        self.row = np.full(len(weights), -1)
        self.row[long] = np.arange(len(long))
        blocks = -(-size // DOCS_PER_BLOCK)
        self.long = np.zeros((blocks * DOCS_PER_BLOCK, len(long)))
        of_long = self.row[terms] >= 0
        self.long[self.places[of_long], self.row[terms[of_long]]] = self.scores[of_long]
        self.highest = self.long.reshape(blocks, DOCS_PER_BLOCK, len(long)).max(axis=1)

    def search(self, query_id: int, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the shard's best documents, best first."""
        rows = self.row[terms]
        short, named = terms[rows < 0], np.zeros(self.long.shape[1])
        named[rows[rows >= 0]] = 1
        starts = self.first[short]
        sizes = self.first[short + 1] - starts
        postings = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.bincount(self.places.take(postings), self.scores.take(postings), len(self.ids))
        bounds = scores + np.repeat(self.highest @ named, DOCS_PER_BLOCK)[:len(scores)]
        bounds[self.ids == query_id] = 0

        def complete(places):
            return scores[places] + self.long[places] @ named

        least = STEP
        if np.count_nonzero(bounds) >= TOP:
            promising = np.argpartition(bounds, -TOP)[-TOP:]
            least = max(least, complete(promising).min())
        places = np.flatnonzero(bounds >= least)
        found = complete(places)
        best = np.lexsort((self.ids[places], -found))[:TOP]
        best = best[found[best] > 0]
        return self.ids[places[best]], found[best]


def number_words(texts) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """A number for every distinct word, the numbers of all words in order, and the
    number of words of each text."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    terms, lengths = [np.empty(0, np.int32)], []
    for text in texts:
        found = WORD.findall(text)
        lengths.append(len(found))
        terms.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
    return numbers, np.concatenate(terms), np.array(lengths, np.int64)


def bundle(queries: pa.Table) -> pa.Table:
    """One row for all queries of a bundle, naming each word and its weight once."""
    named = pc.list_flatten(queries["words"]).combine_chunks().dictionary_encode()
    words = named.dictionary.to_pylist()
    order = sorted(range(len(words)), key=words.__getitem__)
    place = np.empty(len(words), np.int32)
    place[order] = np.arange(len(words), dtype=np.int32)
    terms = place[named.indices.to_numpy()]
    weights = np.zeros(len(words))
    weights[terms] = pc.list_flatten(queries["weights"]).to_numpy()
    sizes = pc.list_value_length(queries["words"]).to_numpy()
    # in order, the terms of a query are close to each other and compress well
    terms = terms[np.lexsort((terms, np.repeat(np.arange(len(sizes)), sizes)))]
    return pa.table({
        "part": queries["part"][:1],
        "queries": pa.array([queries["query_id"].to_numpy()], pa.list_(pa.int64())),
        "sizes": pa.array([sizes], pa.list_(pa.int32())),
        "terms": pa.array([compress(np.diff(terms, prepend=np.int32(0)).tobytes(), 1)], pa.binary()),
        "words": pa.array([compress("\n".join(words[i] for i in order).encode(), 1)], pa.binary()),
        "weights": pa.array([compress(weights.tobytes(), 1)], pa.binary())})


def read_bundles(asked: pa.Table, numbers: dict[str, int]) -> tuple[list, np.ndarray]:
    """Each query with its terms, and the weight of every term, in a shard's numbers."""
    other = len(numbers)
    weights, queries = np.zeros(other + 1), []
    for i in range(len(asked)):
        words = decompress(asked["words"][i].as_py()).decode().split("\n")
        known = np.fromiter(map(numbers.get, words, repeat(other)), np.int32, len(words))
        weights[known] = np.frombuffer(decompress(asked["weights"][i].as_py()))
        steps = np.frombuffer(decompress(asked["terms"][i].as_py()), np.int32)
        terms = known[np.cumsum(steps, dtype=np.int32)]
        ends = np.cumsum(asked["sizes"][i].values.to_numpy())
        queries += zip(asked["queries"][i].values.to_numpy(), np.split(terms, ends[:-1]))
    weights[other] = 0
    return queries, weights


def search(docs: DataFrame) -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score`` of each query's best documents."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    text = F.coalesce("text", F.lit(""))
    total, chars, mean_words = docs.agg(
        F.count("*"), F.sum(F.length(text)),
        F.avg(F.regexp_count(text, F.lit(WORD.pattern)))).first()
    mean_words = mean_words or 1.0
    shards = 1 + (chars or 0) // SHARD_CHARS
    parts = 1 + total // QUERY_EVERY // QUERIES_AT_ONCE
    bundles = parts * (1 + total // QUERY_EVERY // parts // QUERIES_PER_BUNDLE)
    queries = docs.where(F.col("doc_id") % QUERY_EVERY == 0).select(
        F.col("doc_id").alias("query_id"),
        F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD.pattern), F.lit(0))))
        .alias("word")).distinct()
    weight = F.log1p((total - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    asked = (queries.join(document_frequencies(docs), "word")
             .groupBy("query_id").agg(F.collect_list(
                 F.struct("word", weight.alias("weight"))).alias("terms"))
             .select("query_id", F.col("terms.word").alias("words"),
                     F.col("terms.weight").alias("weights"),
                     F.pmod(F.xxhash64("query_id"), F.lit(bundles)).alias("bundle"))
             .withColumn("part", (F.col("bundle") % parts).cast("int"))
             .groupBy("bundle").applyInArrow(bundle, BUNDLE)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    searched = deal(docs, shards).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search_shard(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(own) and len(asked):
            numbers, terms, lengths = number_words(text.as_py() for text in own["text"])
            queries, weights = read_bundles(asked, numbers)
            index = Index(own["doc_id"].to_numpy(), terms, lengths, weights, mean_words)
            for query, own_terms in queries:
                ids, scores = index.search(query, own_terms)
                found.append((np.full(len(ids), query), ids, scores))
        return pa.table(dict(zip(["query_id", "doc_id", "score"],
                                 map(np.concatenate, zip(*found)))))

    found = (searched.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInArrow(search_shard, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
            .select("query_id", "rank", "doc_id", "score"))


def text_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The best matches of every hundredth stored document."""
    return search(read_table(spark, root, "documents"))
