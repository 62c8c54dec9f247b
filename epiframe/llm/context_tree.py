"""Language-model scores by context-tree weighting over bytes.

A text is its lower-case words joined by one space and closed by an end mark.
Every byte is eight binary decisions, and each decision has a tree of contexts:
the zero to ``DEPTH`` bytes before it. A node estimates its decision by the
Krichevsky-Trofimov rule, and is weighted against the nodes below it by how well
either would have coded the training text. A byte's probability is the product
of its eight weighted decisions; below the deepest context seen in training,
that context decides.

1. Every task counts the distinct byte n-grams and words of its training texts
   and sends them to their owner, the task that holds all contexts with the same
   last two bytes. Owners keep the merged counts, which grow with the corpus.
2. The nodes above (at most 256 contexts) are summed up over all owners; they are
   the only part that the driver sees.
3. Documents are dealt to blocks. A block asks the owners once for each of its
   distinct n-grams and words and adds up the answers of each document.

Beside the model's score stands a plain word-frequency score with add-half
smoothing. Words are matched by 64-bit hashes. Documents of one fold are held
out of training; a missing id is not. Missing texts score as empty ones: an end
mark alone. Repeated rows are counted and scored each. An empty table gives an
empty result. Extra columns are ignored.
"""

from __future__ import annotations

from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.blocks import count_blocks, deal
from epiframe.session import materialize
from epiframe.tables import read_table

DEPTH = 5
FOLDS, HELD_OUT_FOLD = 5, 1
#: Bytes of text worked on at a time.
CHUNK = 2_000_000
#: Counted keys kept before equal ones are merged.
MERGE_AT = 4_000_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END, BLANK = b"\n", 32
PAD = END * DEPTH
BYTE_VALUES = np.random.default_rng(3).integers(1 << 63, size=256, dtype=np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)

Counts = tuple[np.ndarray, np.ndarray]


def chunks(texts):
    """Normalized texts, some at a time: their bytes with the length of each."""
    parts, size = [], 0
    for text in texts:
        parts.append(PAD + b" ".join((text or "").encode().translate(LOWER).split()) + END)
        size += len(parts[-1])
        if size >= CHUNK:
            yield np.frombuffer(b"".join(parts), np.uint8), np.array(list(map(len, parts)))
            parts, size = [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(list(map(len, parts)))


def grams(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` bytes before it, texts without their padding."""
    keys = np.zeros(len(data) - DEPTH, np.uint64)
    for place in range(DEPTH + 1):
        keys = (keys << np.uint64(8)) | data[place:place + len(keys)]
    real = np.ones(len(data), bool)
    starts = np.cumsum(lengths) - lengths
    for place in range(DEPTH):
        real[starts + place] = False
    return keys[real[DEPTH:]]


def word_hashes(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and the number of words of each text."""
    gap = (data == BLANK) | (data == END[0])
    first = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    bounds = np.searchsorted(first, np.cumsum(lengths))
    if not len(first):
        return np.zeros(0, np.uint64), np.diff(bounds, prepend=0)
    word = np.cumsum(np.bincount(first, minlength=len(data))) - 1
    place = np.arange(len(data)) - first[np.maximum(word, 0)]
    powers = np.cumprod(np.full(max(1, int(place.max()) + 1), STEP))
    parts = np.where(gap, np.uint64(0), BYTE_VALUES[data] * powers[np.maximum(place, 0)])
    return np.add.reduceat(parts, first), np.diff(bounds, prepend=0)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Places at which a new key begins among sorted keys."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(new)


def merged(parts: list[Counts]) -> Counts:
    """Equal keys counted together, in order."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = (np.concatenate(side) for side in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = run_starts(keys)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def distinct(keys: np.ndarray) -> Counts:
    keys = np.sort(keys)
    first = run_starts(keys)
    return keys[first], np.diff(np.append(first, len(keys)))


class Counter:
    """Counts keys of many chunks in bounded steps."""

    def __init__(self):
        self.parts: list[Counts] = []

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(distinct(keys))
        if len(self.parts) > 1 and sum(len(keys) for keys, _ in self.parts[1:]) > MERGE_AT:
            self.parts = [merged(self.parts)]

    def total(self) -> Counts:
        return merged(self.parts)


def gram_owner(keys: np.ndarray, owners: int) -> np.ndarray:
    last_two = (keys >> np.uint64(8)) & np.uint64(0xFFFF)
    return ((last_two * STEP >> np.uint64(32)) % np.uint64(owners)).astype(np.int64)


def word_owner(keys: np.ndarray, owners: int) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(owners)).astype(np.int64)


def by_owner(owner: np.ndarray, owners: int) -> list[np.ndarray]:
    """Places of the keys of each owner, in order."""
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.searchsorted(owner[order], np.arange(1, owners)))


def pack_keys(keys: np.ndarray) -> bytes:
    return compress(np.diff(keys, prepend=np.uint64(0)).tobytes(), 1)


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(decompress(data), np.uint64), dtype=np.uint64)


def pack(values: np.ndarray) -> bytes:
    return compress(values.tobytes(), 1)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, seven steps up the recurrence."""
    z = x + 7
    steps = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6)
    return ((z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z)
            - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5) - np.log(steps))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov rule gives to all decisions."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0)
            - np.log(np.pi))


def weigh(own: np.ndarray, below: np.ndarray) -> Counts:
    """Log probability of a node with all below it, and the node's own weight."""
    return (np.logaddexp(own, below) - np.log(2),
            1 / (1 + np.exp(np.clip(below - own, -700, 700))))


def decisions(keys: np.ndarray, depth: int):
    """For each of a byte's eight bits: the node at ``depth`` and the bit."""
    symbol = keys & np.uint64(255)
    context = (keys >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
    for bit in range(8):
        prefix = np.uint64(1 << bit) | (symbol >> np.uint64(8 - bit))
        yield (context << np.uint64(8)) | prefix, ((symbol >> np.uint64(7 - bit)) & np.uint64(1))


class Level:
    """All nodes of one depth: sorted keys, counts of both decisions, log
    probability and own weight."""

    def __init__(self, keys, zeros, ones, below=None):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        own = log_estimate(zeros, ones)
        self.log_all, self.weight = (own, np.ones(len(own))) if below is None else weigh(own, below)

    def mix(self, keys: np.ndarray, bits: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """Probability of the bits given that of the deeper nodes (nan: unseen)."""
        if not len(self.keys):
            return deeper
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        ones, zeros = self.ones[at], self.zeros[at]
        here = (np.where(bits == 1, ones, zeros) + 0.5) / (ones + zeros + 1.0)
        mixed = np.where(np.isnan(deeper), here,
                         self.weight[at] * here + (1 - self.weight[at]) * deeper)
        return np.where(self.keys[at] == keys, mixed, np.nan)


def parents(level: Level, depth: int) -> np.ndarray:
    """Keys of the nodes one byte of context above ``level``."""
    context = (level.keys >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
    return (context << np.uint64(8)) | (level.keys & np.uint64(255))


def build_levels(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels ``DEPTH`` to 2 of the owned contexts, deepest first."""
    levels: list[Level] = []
    for depth in range(DEPTH, 1, -1):
        nodes, bits = (np.concatenate(side) for side in zip(*decisions(keys, depth)))
        found, at = np.unique(nodes, return_inverse=True)
        weight = np.tile(counts, 8)
        ones = np.bincount(at, weight * bits, len(found))
        zeros = np.bincount(at, weight, len(found)) - ones
        below = None
        if levels:
            child = levels[-1]
            below = np.bincount(np.searchsorted(found, parents(child, depth)), child.log_all,
                                len(found))
        levels.append(Level(found, zeros, ones, below))
    return levels


def sum_up(level: Level, depth: int) -> dict[str, np.ndarray]:
    """What the nodes above a level need from it."""
    found, at = np.unique(parents(level, depth), return_inverse=True)
    # an owner of words alone has no nodes, and empty counts would be integers
    return {"node": found.astype(np.int64)} | {
        name: np.bincount(at, values, len(found)).astype(float) for name, values in
        (("zeros", level.zeros), ("ones", level.ones), ("below", level.log_all))}


def score_grams(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Log10 probability of each key's last byte after the bytes before it."""
    total = np.zeros(len(keys))
    chance = [np.full(len(keys), np.nan) for _ in range(8)]
    for depth, level in zip(range(DEPTH, -1, -1), levels):
        chance = [level.mix(nodes, bits, deeper)
                  for (nodes, bits), deeper in zip(decisions(keys, depth), chance)]
    for bit in chance:
        total += np.log10(np.where(np.isnan(bit), 0.5, bit))
    return total


def count_training(docs: DataFrame, owners: int) -> DataFrame:
    """Merged counts of training n-grams and words, one row per owner."""
    names = ["grams", "gram_counts", "words", "word_counts"]

    def count(batches):
        found, words = Counter(), Counter()
        for batch in batches:
            for data, lengths in chunks(text.as_py() for text in batch.column(0)):
                found.add(grams(data, lengths))
                words.add(word_hashes(data, lengths)[0])
        (keys, counts), (hashes, sums) = found.total(), words.total()
        places = zip(by_owner(gram_owner(keys, owners), owners),
                     by_owner(word_owner(hashes, owners), owners))
        for owner, (own, spoken) in enumerate(places):
            if len(own) or len(spoken):
                yield pa.RecordBatch.from_pydict({
                    "owner": pa.array([owner], pa.int32()),
                    "grams": [pack_keys(keys[own])], "gram_counts": [pack(counts[own])],
                    "words": [pack_keys(hashes[spoken])], "word_counts": [pack(sums[spoken])]})

    def merge(table: pa.Table) -> pa.Table:
        row = {"owner": table["owner"][:1]}
        for keys, counts in (names[:2], names[2:]):
            total = merged([(unpack_keys(a), np.frombuffer(decompress(b), np.int64))
                            for a, b in zip(table[keys].to_pylist(), table[counts].to_pylist())])
            row |= {keys: [pack_keys(total[0])], counts: [pack(total[1])]}
        return pa.table(row)

    schema = "owner int, " + ", ".join(f"{name} binary" for name in names)
    return (docs.where(~F.col("held_out")).select("text").mapInArrow(count, schema)
            .groupBy("owner").applyInArrow(merge, schema))


def read_counts(row: dict, keys: str, counts: str) -> Counts:
    return unpack_keys(row[keys]), np.frombuffer(decompress(row[counts]), np.int64)


def top_levels(model: DataFrame) -> list[Level]:
    """Levels 1 and 0, from one bounded row per context byte and bit prefix."""
    def summarize(batches):
        for batch in batches:
            for row in batch.to_pylist():
                levels = build_levels(*read_counts(row, "grams", "gram_counts"))
                yield pa.RecordBatch.from_pydict(sum_up(levels[-1], 1))

    rows = (model.select("grams", "gram_counts")
            .mapInArrow(summarize, "node long, zeros double, ones double, below double")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")])
            .orderBy("node").toPandas())
    first = Level(*(rows[c].to_numpy(kind) for c, kind in
                    (("node", np.uint64), ("zeros", float), ("ones", float), ("below", float))))
    root = sum_up(first, 0)
    return [first, Level(root["node"].astype(np.uint64), root["zeros"], root["ones"],
                         root["below"])]


def score_documents(docs: DataFrame) -> DataFrame:
    """Both scores of every row of ``docs`` (``doc_id``, ``text``)."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(0))
    blocks = count_blocks(docs)
    dealt = deal(docs, blocks, (fold == HELD_OUT_FOLD).alias("held_out"))
    model = materialize(count_training(dealt, blocks))
    top = top_levels(model)

    def vocabulary(batches):
        for batch in batches:
            for counts in batch.column(0):
                values = np.frombuffer(decompress(counts.as_py()), np.int64)
                yield pa.RecordBatch.from_pydict({"n": [int(values.sum())], "v": [len(values)]})

    spoken = (model.select("word_counts").mapInArrow(vocabulary, "n long, v long")
              .agg(F.sum("n"), F.sum("v")).first())
    ends = dealt.where(~F.col("held_out")).count()
    tokens, words = (spoken[0] or 0) + ends, (spoken[1] or 0) + (ends > 0)

    def keys_of(texts: list[str]) -> Counts:
        found, spoken = Counter(), Counter()
        for data, lengths in chunks(texts):
            found.add(grams(data, lengths))
            spoken.add(word_hashes(data, lengths)[0])
        return found.total()[0], spoken.total()[0]

    def ask(table: pa.Table) -> pa.Table:
        keys, hashes = keys_of(table["text"].to_pylist())
        own = by_owner(gram_owner(keys, blocks), blocks)
        said = by_owner(word_owner(hashes, blocks), blocks)
        asked = [i for i in range(blocks) if len(own[i]) or len(said[i])]
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(asked), pa.int32()),
                         "owner": pa.array(asked, pa.int32()),
                         "grams": [pack_keys(keys[own[i]]) for i in asked],
                         "words": [pack_keys(hashes[said[i]]) for i in asked]})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        row = known.to_pylist()[0] if len(known) else None
        keys, counts = read_counts(row, "grams", "gram_counts") if row else nothing
        hashes, sums = read_counts(row, "words", "word_counts") if row else nothing
        levels = build_levels(keys, counts) + top
        wanted = [unpack_keys(keys) for keys in asked["grams"].to_pylist()]
        every = merged([(keys, np.ones(len(keys), np.int64)) for keys in wanted])[0]
        scores = score_grams(levels, every).astype(np.float32)
        found = []
        for words in asked["words"].to_pylist():
            words = unpack_keys(words)
            at = np.minimum(np.searchsorted(hashes, words), max(len(hashes) - 1, 0))
            found.append(pack(np.where(hashes[at] == words, sums[at], 0) if len(hashes)
                              else np.zeros(len(words), np.int64)))
        return pa.table({"block": asked["block"], "owner": asked["owner"],
                         "scores": [pack(scores[np.searchsorted(every, keys)]) for keys in wanted],
                         "counts": found})

    def add_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = table["text"].to_pylist()
        keys, hashes = keys_of(texts)
        own = by_owner(gram_owner(keys, blocks), blocks)
        said = by_owner(word_owner(hashes, blocks), blocks)
        score, count = np.zeros(len(keys)), np.zeros(len(hashes), np.int64)
        for row in answers.to_pylist():
            score[own[row["owner"]]] = np.frombuffer(decompress(row["scores"]), np.float32)
            count[said[row["owner"]]] = np.frombuffer(decompress(row["counts"]), np.int64)
        smooth = np.log10(tokens + 0.5 * (words + 1))
        columns = []
        for data, lengths in chunks(texts):
            at = np.searchsorted(keys, grams(data, lengths))
            starts = np.cumsum(lengths - DEPTH) - (lengths - DEPTH)
            total = np.add.reduceat(score[at], starts)
            spoken, sizes = word_hashes(data, lengths)
            each = np.append(count[np.searchsorted(hashes, spoken)], 0)
            text = np.repeat(np.arange(len(sizes)), sizes)
            base = np.bincount(text, np.log10(each[:-1] + 0.5), len(sizes))
            known = np.bincount(text, each[:-1] > 0, len(sizes)).astype(np.int64)
            columns.append((sizes + 1, known + (ends > 0),
                            base + np.log10(ends + 0.5) - (sizes + 1) * smooth, total))
        sizes, known, base, total = (np.concatenate(side) for side in zip(*columns))
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"],
                         "n_tokens": sizes, "n_known": known,
                         "train_tokens": np.full(len(sizes), tokens), "base_score": base,
                         "score": total})

    answers = (dealt.groupBy("block")
               .applyInArrow(ask, "block int, owner int, grams binary, words binary")
               .groupBy("owner").cogroup(model.groupBy("owner"))
               .applyInArrow(answer,
                             "block int, owner int, scores binary, counts binary"))
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long,"
                          " train_tokens long, base_score double, score double"))


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every stored document."""
    return score_documents(read_table(spark, root, "documents"))
