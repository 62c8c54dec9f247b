"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period q that holds at least three
periods and ``SHORTEST`` words and that no neighbouring word extends. Runs are
found from repeated suffixes: neighbours in suffix order are united by falling
length of their common beginning. Each class keeps its positions in order. When
two positions first stand next to each other in a class, and their distance is
within the common length, the words between them repeat: a run begins there,
unless it reaches further to the left. Every run is found once, at its own start.

Only common beginnings of ``SHARED`` words or more can belong to a run, so texts
without a repeated window of that length, nearly all, are left out by one sort.

Words are runs of characters other than ASCII white space. Whole texts are worked
on inside Arrow batches, some megabytes at a time, without a shuffle. Missing and
empty texts have no runs. Repeated rows give repeated results. An empty table
gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.piece_bpe import slices
from epiframe.llm.text_stats import WORD, Vocabulary

SHORTEST = 24
PERIODS = 3
#: With period q a run's start and the word q later share max(24 - q, 2 * q) words or more.
SHARED = 16

RUN = "struct<start: long, length: long, period: long>"


def has_repeated_window(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks the texts in which a window of ``SHARED`` words occurs twice. Equal
    hashes of different windows only mark a text too many."""
    marked = np.zeros(int(text[-1]) + 1 if len(text) else 0, bool)
    if len(words) <= SHARED:
        return marked
    windows, width = words.astype(np.uint64) + np.uint64(1), 1
    while width < SHARED:
        windows = (windows[:-width] * np.uint64(0x9E3779B97F4A7C15)
                   ^ windows[width:] * np.uint64(0xC2B2AE3D27D4EB4F))
        windows ^= windows >> np.uint64(29)
        width *= 2
    owner = text[:len(windows)]
    inside = owner == text[SHARED - 1:]
    windows, owner = (windows + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[inside], \
        owner[inside]
    order = np.argsort(windows)
    again = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    marked[owner[order[again]]] = True
    return marked


def shared_beginnings(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbours in suffix order, both from the same text, with the number of words
    they share, if at least ``SHARED``, greatest first.

    Suffixes are ranked by their first 1, 2, 4, ... words until all ranks differ.
    """
    end = np.searchsorted(text, text, side="right")
    ranks = [np.unique(text * (words.max() + 1) + words, return_inverse=True)[1]]
    while ranks[-1].max() + 1 < len(words):
        width = 1 << len(ranks) - 1
        ahead = np.arange(len(words)) + width
        then = np.where(ahead < end, ranks[-1][np.minimum(ahead, len(words) - 1)] + 1, 0)
        ranks.append(np.unique(ranks[-1] * (len(words) + 1) + then, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    one, other = order[:-1], order[1:]
    shared = np.zeros(len(one), np.int64)
    for level in reversed(range(len(ranks))):
        rank = np.append(ranks[level], -1)  # beyond the last word nothing is equal
        shared += (rank[one + shared] == rank[other + shared]).astype(np.int64) << level
    long = np.flatnonzero(shared >= SHARED)
    long = long[np.argsort(-shared[long], kind="stable")]
    return shared[long], one[long], other[long]


def find_runs(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs; ``text`` tells which text a word is of."""
    numbers, owner = words.tolist(), text.tolist()
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    runs = []

    def find(i: int) -> int:
        root = i
        while (above := parent.setdefault(root, root)) != root:
            root = above
        while parent[i] != root:
            parent[i], i = root, parent[i]
        return root

    def seed(one: int, other: int, shared: int) -> None:
        period = other - one
        if shared < (PERIODS - 1) * period or shared + period < SHORTEST:
            return
        if one and numbers[one - 1] == numbers[other - 1] and owner[one - 1] == owner[one]:
            return  # the run starts further to the left
        runs.append((one, shared + period, period))

    for shared, one, other in zip(*(column.tolist() for column in shared_beginnings(words, text))):
        one, other = find(one), find(other)
        large, small = members.pop(one, None) or [one], members.pop(other, None) or [other]
        if len(large) < len(small):
            one, other, large, small = other, one, small, large
        parent[other] = one
        members[one] = large
        at = 0
        for nth, position in enumerate(small):
            at = bisect_left(large, position, at)
            if at:
                seed(large[at - 1], position, shared)
            large.insert(at, position)
            at += 1
            if at < len(large) and (nth + 1 == len(small) or small[nth + 1] > large[at]):
                seed(position, large[at], shared)
    return runs


def runs_of_texts(lists: list[list[str]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each list of words, by start and then period."""
    vocabulary = Vocabulary()
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    words = np.concatenate([np.zeros(0, np.int64), *map(vocabulary.numbers, lists)])
    text = np.repeat(np.arange(len(lists)), sizes)
    found: list[list[tuple[int, int, int]]] = [[] for _ in lists]
    kept = np.flatnonzero(has_repeated_window(words, text)[text])
    if len(kept):
        words, text = words[kept], text[kept]
        for start, length, period in sorted(find_runs(words, text)):
            owner = int(text[start])
            found[owner].append((start - int(np.searchsorted(text, owner)), length, period))
    return found


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by one space, each run cut down to its first period."""
    if not runs:
        return " ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, all ``runs`` by start and then period, and the ``collapsed`` text,
    for every row of ``docs``."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def detect(batches):
        for batch in batches:
            runs, collapsed = [], []
            for texts in slices(batch.column(1).to_pylist()):
                lists = [WORD.findall(text) for text in texts]
                found = runs_of_texts(lists)
                runs += [[dict(zip(("start", "length", "period"), one)) for one in own]
                         for own in found]
                collapsed += map(collapse, lists, found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())],
                ["doc_id", "runs", "collapsed"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(detect, f"doc_id long, runs array<{RUN}>, collapsed string"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the number of runs, the run with most periods
    (of several the first, then the shortest period; without a run four nulls) and
    digests of all runs and of the collapsed text."""
    # a / b > c / d exactly, by whole numbers
    def more(best, run):
        gain = run["length"] * best["period"] - best["length"] * run["period"]
        return F.when(best.isNull() | (gain > 0), run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast(RUN), more)
    line = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"],
                                                       run["period"]))
    listed = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (periodic_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
