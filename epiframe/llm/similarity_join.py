"""N-gram Jaccard join by chosen paths.

Finds all pairs of documents whose sets of five-word shingles have a Jaccard
similarity of at least 0.8, and from them each document's number of links and
its class: the smallest document id among all documents it is linked to,
directly or through others.

1. Documents with the same set are one vertex from then on, so copies are never
   compared and a class of any number of copies costs one set.
2. In each of ``RUNS`` independent runs every set follows a path: its first
   step is a shingle sampled by a hash that all sets share, so two sets take
   the same step with a probability equal to their similarity. Buckets of more
   than ``SPLIT`` sets are split again on a further sampled shingle, at most
   ``DEPTH`` times.
3. Small buckets are compared by brute force on the exact sets. Buckets that
   stay large, because their sets really are alike, are compared in blocks of
   ``BLOCK`` sets by several tasks; no bucket is capped.
4. A pair that met in an earlier run isn't counted again. Per bucket only one
   edge per set leaves the task, so output grows with the sets, not the pairs.

A pair of similarity ``s`` in a bucket split ``d`` times is found with a
probability of ``1 - (1 - s ** d) ** RUNS``. ``RUNS`` follows from the ``RECALL``
wanted at ``s = 0.8`` for the deepest split; pairs in smaller buckets and more
similar ones are missed less often still.

Texts of fewer than five words have one shingle, all their words. Texts without
words (missing, empty or blank) are copies of each other. Repeated rows are
copies. Rows without an id take part and get a class, but can't name one. An
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.components import components
from epiframe.llm.text_stats import WORD, Vocabulary
from epiframe.session import materialize
from epiframe.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Least probability with which a linked pair is found, however large its buckets.
RECALL = 0.999
DEPTH = 3
RUNS = ceil(log(1 - RECALL) / log(1 - SIMILARITY ** DEPTH))
SPLIT = 64
BLOCK = 1000
#: Elements of the largest 0/1 matrix that a bucket is compared with at a time.
MATRIX_CELLS = 8_000_000

# Two odd multipliers per sampled shingle and one per word place, from a fixed seed.
_DRAWS = np.random.default_rng(5).integers(1 << 62, size=(RUNS * DEPTH + SHINGLE_WORDS, 2),
                                           dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SAMPLERS, PLACES = _DRAWS[:RUNS * DEPTH], _DRAWS[RUNS * DEPTH:, 0]


def shingles(text: str | None, vocabulary: Vocabulary) -> np.ndarray:
    """The sorted set of a text's shingles, each as 32 bits of its hash."""
    vocabulary.trim()
    words = WORD.findall(text or "")
    if not words:
        return np.zeros(0, np.uint32)
    hashes = vocabulary.hashed(vocabulary.numbers(words))
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        part = hashes[place:place + len(mixed)] * PLACES[place]
        mixed += (part ^ (part >> np.uint64(29))) * PLACES[place - 1]
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def digest(members: np.ndarray) -> bytes:
    return blake2b(members.tobytes(), digest_size=16).digest()


def sampled(members: np.ndarray) -> np.ndarray:
    """For each run and depth the smallest hash of a shingle of the set."""
    if not len(members):
        return np.zeros(RUNS * DEPTH, np.int64)
    mixed = members.astype(np.uint64)[None, :] * SAMPLERS[:, :1]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * SAMPLERS[:, 1:]
    return (mixed >> np.uint64(1)).min(axis=1).astype(np.int64)


def mark_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the text, the digest of its set and the sampled shingles,
    per row."""
    def mark(batches):
        vocabulary = Vocabulary()
        for batch in batches:
            sets = [shingles(text.as_py(), vocabulary) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(map(digest, sets)), pa.binary()),
                 pa.array(list(map(sampled, sets)), pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "digest", "samples"])
    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text")
            .mapInArrow(mark, "doc_id long, text_hash long, digest binary, samples array<long>"))


def distinct_sets(docs: DataFrame) -> DataFrame:
    """Each set once, with its digest; a task sends each of its sets only once."""
    def build(batches):
        vocabulary, seen = Vocabulary(), set()
        for batch in batches:
            found = {}
            for text in batch.column(0):
                members = shingles(text.as_py(), vocabulary)
                key = digest(members)
                if key not in seen:
                    seen.add(key)
                    found[key] = members.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.binary())],
                ["digest", "members"])
    return (docs.select("text").mapInArrow(build, "digest binary, members binary")
            .dropDuplicates(["digest"]))


def choose_paths(vertices: DataFrame) -> DataFrame:
    """The bucket in which each set ends in each run: ``digest``, ``run``,
    ``path``, ``size``. Sets that end alone are left out."""
    at = vertices.select("digest", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(RUNS - 1)),
        lambda run: F.slice("samples", run * DEPTH + 1, DEPTH))).alias("run", "steps"))
    at = at.withColumn("path", F.xxhash64("run", F.get("steps", F.lit(0))))
    ended = []
    for depth in range(1, DEPTH + 1):
        sizes = at.groupBy("path").agg(F.count("*").alias("size")).where(F.col("size") > 1)
        shared = materialize(at.join(sizes, "path"))
        last = F.lit(depth == DEPTH)
        ended.append(shared.where(last | (F.col("size") <= SPLIT))
                     .select("digest", "run", "path", "size"))
        if depth < DEPTH:
            at = (shared.where(F.col("size") > SPLIT).drop("size")
                  .withColumn("path", F.xxhash64("path", F.get("steps", F.lit(depth)))))
    paths = ended[0]
    for more in ended[1:]:
        paths = paths.unionByName(more)
    return paths


def deal_blocks(paths: DataFrame) -> DataFrame:
    """Adds the blocks in which each set is compared: a bucket of ``n`` blocks
    has one bucket part for every two blocks (and for each block with itself)."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("digest", "run"), blocks).cast("int")
    return (paths.withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("part", F.xxhash64("path", F.least("block", "other"),
                                           F.greatest("block", "other")))
            .withColumn("alone", F.col("size") <= BLOCK))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    rows, values = rows[order], values[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else values
    often = np.bincount(column) > 1 if len(column) else np.zeros(0, bool)
    keep = often[column] if len(column) else np.zeros(0, bool)
    rows, column = rows[keep], (np.cumsum(often) - 1)[column[keep]] if len(column) else column
    total = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(often.sum())
    width = max(1, min(columns, MATRIX_CELLS // len(sets)))
    for first in range(0, columns, width):
        low, high = np.searchsorted(column, (first, first + width))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[rows[low:high], column[low:high] - first] = 1
        total += matrix @ matrix.T
    return np.rint(total).astype(np.int64)


def compare(part: dict[str, list]) -> tuple[list[int], list[bytes]]:
    """For each set of one bucket part: documents newly linked to it, and the
    smallest digest it is linked to inside the part."""
    sets = [np.frombuffer(members, np.uint32) for members in part["members"]]
    size = np.array(list(map(len, sets)))
    # |A and B| / |A or B| >= 4 / 5, in whole numbers
    linked = 9 * shared_counts(sets) >= 4 * (size[:, None] + size[None, :])
    np.fill_diagonal(linked, False)
    block = np.array(part["block"])
    if len(np.unique(block)) > 1:  # two blocks: each is compared with itself elsewhere
        linked &= block[:, None] != block[None, :]
    new = linked.copy()
    met, run = np.array(part["met"]), part["run"][0]
    for earlier in range(run):
        path = met[:, earlier]
        new &= (path[:, None] != path[None, :]) | (path == 0)[:, None]
    links = new @ np.array(part["copies"])
    root = np.argsort(np.argsort(np.array([d.hex() for d in part["digest"]])))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        if (least == root).all():
            break
        root = least
    by_rank = sorted(part["digest"])
    return links.tolist(), [by_rank[r] for r in root]


def compare_parts(batches):
    """Walks rows sorted by part; a part may continue in the next batch."""
    names = ["part", "run", "block", "digest", "copies", "met", "members"]
    held = {name: [] for name in names}

    def results(part):
        if len(part["part"]) < 2:
            return None
        links, roots = compare(part)
        return pa.RecordBatch.from_arrays(
            [pa.array(part["digest"], pa.binary()), pa.array(links, pa.int64()),
             pa.array(roots, pa.binary())], ["digest", "links", "root"])

    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in names}
        parts = np.array(held["part"][-1:] + columns["part"])
        cuts = np.flatnonzero(parts[1:] != parts[:-1]) + (0 if held["part"] else 1)
        first = 0
        done = []
        for cut in cuts.tolist():
            for name in names:
                held[name].extend(columns[name][first:cut])
            done.append(results(held))
            held, first = {name: [] for name in names}, cut
        for name in names:
            held[name].extend(columns[name][first:])
        yield from (batch for batch in done if batch is not None)
    if (last := results(held)) is not None:
        yield last


def link_sets(docs: DataFrame, vertices: DataFrame) -> DataFrame:
    """``digest``, ``links`` and ``root`` for each set and bucket part."""
    paths = choose_paths(vertices)
    # per set: its bucket in every run, 0 where it ended alone
    met = F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)),
                      lambda run: F.coalesce(F.try_element_at("ends", run), F.lit(0)))
    meetings = (paths.groupBy("digest")
                .agg(F.map_from_entries(F.collect_list(F.struct("run", "path"))).alias("ends"),
                     F.collect_list(F.struct("run", "path", "size")).alias("paths"))
                .join(vertices.select("digest", "copies"), "digest")
                .select("digest", "copies", met.alias("met"), "paths"))
    rows = deal_blocks(meetings.join(distinct_sets(docs), "digest")
                       .select("*", F.inline("paths")).drop("paths"))
    return (rows.select("part", "run", "block", "digest", "copies", "met", "members")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(compare_parts, "digest binary, links long, root binary"))


def group_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The marked rows of ``docs``, and ``root``, ``copies``, ``least_id`` and ``links``
    of every set that is copied or linked. Sets with one root are one class."""
    marked = materialize(mark_documents(docs))
    vertices = marked.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("least_id"),
        F.first("samples").alias("samples"))
    found = materialize(link_sets(docs, vertices))
    roots = components(found.select(F.col("digest").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("digest").agg(F.sum("links").alias("links"))
    return marked, (vertices.drop("samples").join(links, "digest", "left")
                    .join(roots.select(F.col("a").alias("digest"), F.col("b").alias("root")),
                          "digest", "left")
                    .where((F.col("copies") > 1) | F.col("links").isNotNull())
                    .withColumn("root", F.coalesce("root", "digest")))


def similarity_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``."""
    marked, grouped = group_sets(docs)
    names = grouped.groupBy("root").agg(F.min("least_id").alias("class_id"))
    result = grouped.join(names, "root").select(
        "digest", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return marked.join(result, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class: that with the smallest id, rows without an id
    last. Ids need not be unique; rows are told apart by id and text."""
    marked, grouped = group_sets(docs)
    rows = (marked.join(grouped.select("digest", "root"), "digest")
            .groupBy("root", F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id",
                                      "text_hash").alias("row"))
            .agg(F.count("*").alias("copies")))
    kept = rows.groupBy("root").agg(F.min("row").alias("kept"))
    # a kept row that stands in the table several times is taken out and put back once
    out = materialize(rows.join(kept, "root").where((F.col("row") != F.col("kept"))
                                                    | (F.col("copies") > 1))
                      .select("row.*", (F.col("row") == F.col("kept")).alias("back")))
    same = (docs["doc_id"].cast("long").eqNullSafe(out["doc_id"])
            & (F.xxhash64(docs["text"]) == out["text_hash"]))
    back = docs.join(out.where("back"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(out, same, "left_anti").unionByName(back)


def similarity_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all stored documents."""
    return similarity_classes(read_table(spark, root, "documents"))
