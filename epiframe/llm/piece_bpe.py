"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

A text is cut into words in front of white space, which no piece reaches across
from the left. The symbols of many words lie in one flat array. Each round finds
the best pair of every word, merges it wherever it stands, leftmost first, and
closes the gaps; words without a pair left drop out. Merging stops early in a
word where the merged symbol makes a pair that is at least as good, because that
pair comes first. So every word passes through the states that merging one pair
at a time gives, and the ids are exactly those of the library.

The few words that are not done after ``ROUNDS`` rounds, such as a line of a
million spaces, are finished from their present state with a heap of pairs.

Texts are encoded inside Arrow batches, some megabytes at a time, without a
shuffle. Missing texts count as empty and have no tokens. Repeated rows are
encoded alike. An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from epiframe.tables import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
ROUNDS = 50
#: Characters of text that are encoded at once.
AT_ONCE = 4_000_000
#: The table of known words is emptied once it holds this many.
KNOWN_WORDS = 300_000
NEVER = np.iinfo(np.int32).max


class PieceModel:
    """Merge table and id-to-piece table of a BPE model with byte fallback and
    without user-defined symbols."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.size = size = processor.vocab_size()
        ids = range(size)
        self.bytes_from = processor.piece_to_id("<0x00>")
        if not processor.is_byte(self.bytes_from):
            raise ValueError("the model has no byte fallback")
        names = [processor.id_to_piece(i) for i in ids]
        normal = {names[i]: i for i in ids if not (
            processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)
            or processor.is_unused(i))}
        if any(SPACE in name.lstrip(SPACE) for name in normal):
            raise ValueError("the model has pieces that reach across white space")
        self.pieces = [name.replace(SPACE, " ").encode() if name in normal else b"" for name in names]
        for value in range(256):
            self.pieces[self.bytes_from + value] = bytes([value])
        # characters without a piece of their own get numbers above the ids
        self.symbol_of = np.arange(size, size + 0x110000, dtype=np.int32)
        for name, i in normal.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = i
        scores = np.array([-processor.get_score(i) for i in ids])
        rank_of = np.unique(scores, return_inverse=True)[1]
        merges = {}
        for name, i in normal.items():
            for cut in range(1, len(name)):
                parts = [int(self.symbol_of[ord(part)]) if len(part) == 1 else normal.get(part)
                         for part in (name[:cut], name[cut:])]
                if None not in parts:
                    merges[parts[0] << 32 | parts[1]] = i
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()], np.int32)
        self.ranks = rank_of[self.merged].astype(np.int32)

    @cached_property
    def table(self) -> dict[int, tuple[int, int]]:
        return {pair: (rank, symbol) for pair, rank, symbol in zip(
            self.pairs.tolist(), self.ranks.tolist(), self.merged.tolist())}

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NEVER`` if the pair cannot merge) and merged symbol of pairs."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NEVER), self.merged[at]

    def finish(self, symbols: np.ndarray) -> np.ndarray:
        """Merges one word to its end, one pair at a time from a heap."""
        word = symbols.tolist()
        after = list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        ranks, merged = (found.tolist() for found in self.look_up(symbols[:-1], symbols[1:]))
        heap = [(rank, i, word[i], word[i + 1], merged[i])
                for i, rank in enumerate(ranks) if rank != NEVER]
        heapify(heap)
        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(word):
                found = self.table.get(word[i] << 32 | word[after[i]])
                if found:
                    heappush(heap, (found[0], i, word[i], word[after[i]], found[1]))

        while heap:
            _, i, left, right, symbol = heappop(heap)
            j = after[i]
            if word[i] != left or j >= len(word) or word[j] != right:
                continue  # one of the two has been merged since
            word[i], word[j], after[i] = symbol, -1, after[j]
            if after[j] < len(word):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return np.array([symbol for symbol in word if symbol >= 0], np.int32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in one array, and how many each word has."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.symbol_of[code_points]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done = []
        if len(symbols):
            ranks, merged = self.pair_up(symbols, owner)
        for _ in range(ROUNDS):
            if not len(symbols):
                break
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            open_ = best != NEVER
            if not open_.all():
                done.append((owner[~open_], symbols[~open_]))
                symbols, owner, ranks, merged, best = (
                    column[open_] for column in (symbols, owner, ranks, merged, best))
                if not len(symbols):
                    break
            symbols, owner, ranks, merged = self.merge(symbols, owner, ranks, merged, best)
        for word in np.unique(owner):
            ids = self.finish(symbols[owner == word])
            done.append((np.full(len(ids), word), ids))
        owner, symbols = (np.concatenate(columns) for columns in zip(*done))
        order = np.argsort(owner, kind="stable")
        return self.spell_out(symbols[order], owner[order], len(words))

    def pair_up(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each symbol with the next one of its word."""
        ranks, merged = self.look_up(symbols, np.roll(symbols, -1))
        ranks[np.r_[owner[1:] != owner[:-1], True]] = NEVER
        return ranks, merged

    def merge(self, symbols, owner, ranks, merged, best):
        """One round: merges each word's best pair, leftmost first, up to the first
        place where that makes a pair at least as good."""
        hits = np.flatnonzero(ranks == best)
        # of hits that overlap in a row, every other one can merge
        row = np.r_[True, (hits[1:] != hits[:-1] + 1) | (owner[hits[1:]] != owner[hits[:-1]])]
        nth = np.arange(len(hits))
        hits = hits[(nth - np.maximum.accumulate(np.where(row, nth, 0))) % 2 == 0]
        made, mine, last = merged[hits], owner[hits], len(symbols) - 1
        touching = np.r_[False, hits[1:] == hits[:-1] + 2] & np.r_[False, mine[1:] == mine[:-1]]
        left_at, right_at = np.maximum(hits - 1, 0), np.minimum(hits + 2, last)
        left = np.where(touching, np.r_[0, made[:-1]], symbols[left_at])
        left_rank, left_made = self.look_up(left, made)
        left_rank[(hits == 0) | (owner[left_at] != mine)] = NEVER
        right_rank, right_made = self.look_up(made, symbols[right_at])
        right_rank[(hits + 2 > last) | (owner[right_at] != mine)] = NEVER
        better = np.minimum(left_rank, right_rank) <= ranks[hits]
        before = np.cumsum(better) - better
        first = np.r_[True, mine[1:] != mine[:-1]]
        kept = before == np.maximum.accumulate(np.where(first, before, 0))
        hits, made, touching, left_rank, left_made, right_rank, right_made = (
            column[kept] for column in (hits, made, touching, left_rank, left_made,
                                        right_rank, right_made))
        symbols[hits], ranks[hits], merged[hits] = made, right_rank, right_made
        beside = hits - 1 - touching
        same = (beside >= 0) & (owner[beside] == owner[hits])
        ranks[beside[same]], merged[beside[same]] = left_rank[same], left_made[same]
        stay = np.ones(len(symbols), bool)
        stay[hits + 1] = False
        return symbols[stay], owner[stay], ranks[stay], merged[stay]

    def spell_out(self, symbols, owner, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Replaces characters without a piece by the ids of their bytes."""
        code = symbols - self.size
        width = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        ids, owner = np.repeat(symbols, width), np.repeat(owner, width)
        code, wide = np.repeat(code, width), np.repeat(width, width)
        nth = np.arange(len(ids)) - np.repeat(np.cumsum(width) - width, width)
        value = code >> 6 * (wide - 1 - nth)
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[wide]
        value = np.where(nth == 0, lead | value, 0x80 | value & 0x3F)
        ids = np.where(code >= 0, self.bytes_from + value, ids)
        return ids, np.bincount(owner, minlength=words)


@lru_cache(maxsize=1)
def load_model(model: bytes) -> PieceModel:
    return PieceModel(model)


class KnownWords(dict):
    """Numbers words and keeps the ids of each, so a word is encoded once."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        ids, sizes = self.model.encode_words(words)
        self.update(zip(words, range(len(self), len(self) + len(words))))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))

    def ids_of(self, words: list[str]) -> np.ndarray:
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        first, sizes = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        return self.ids[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def slices(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``AT_ONCE`` characters together."""
    some, length = [], 0
    for text in texts:
        some.append(text)
        length += len(text)
        if length >= AT_ONCE:
            yield some
            some, length = [], 0
    if some:
        yield some


def encode_texts(known: KnownWords, texts: list[str]) -> Iterator[np.ndarray]:
    """The ids of every text, in order."""
    for some in slices(texts):
        lists = [WORD.findall(known.model.processor.normalize(text)) for text in some]
        new = list(set().union(*lists).difference(known))
        if new:
            known.learn(new)
        yield from map(known.ids_of, lists)
        if len(known) > KNOWN_WORDS:
            known.forget()


def decode_ids(model: PieceModel, ids: np.ndarray) -> str:
    """Joins the piece of every id, without the space that encoding puts in front."""
    text = b"".join(map(model.pieces.__getitem__, ids.tolist()))
    return text.decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text ``decoded`` from them, for every row of ``docs``."""
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        known = KnownWords(load_model(shared.value))
        for batch in batches:
            ids = list(encode_texts(known, batch.column(1).to_pylist()))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids])),
                 pa.array([decode_ids(known.model, own) for own in ids], pa.string())],
                ["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(encode, "doc_id long, ids array<int>, decoded string"))


def piece_bpe_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every stored
    document; the model's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_documents(read_table(spark, root, "documents"),
                               os.path.join(folder, "piece_bpe_32k.model"))
    ids_text = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids_text, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
