"""Packing: tokenized documents into fixed-length sequences by harmonic classes.

A piece of ``n`` tokens belongs to class ``k = CAPACITY // n``: exactly ``k``
such pieces fit one sequence. Every task fills the sequences of each class with
a fixed number of pieces, on its own and without any shuffle; what is left when
its rows end is joined first-fit, largest first.

Documents are cut only where that saves padding: whole sequences first, then a
remainder is cut down to the next exact class while its own class would waste
more than ``1 / MAX_WASTE`` of a sequence. Each token lies in exactly one piece.

A missing or empty text is one end token. Repeated rows are packed each on
their own. An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.tables import read_table

CAPACITY = 1024
MAX_WASTE = 24
END_TOKEN = 0

PIECE_COLUMNS = {"doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long",
                 "doc_tokens": "long", "sequence_id": "long", "offset": "long"}

#: White space this long is set apart before the split pattern sees the text, because
#: looking ahead from every place in it would exhaust the pattern's stack.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

#: Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoder(model: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer given as its JSON text.

    In such a vocabulary a merged token's id follows the order of the merges,
    so the ids serve as merge ranks and give the same tokens.
    """
    parts = json.loads(model)
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    of = byte_characters()
    ranks = {bytes(of[c] for c in token): number
             for token, number in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


def encode_text(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text. Of a long run of white space the last character belongs to
    what follows; the others, or all before a special token or the end, are one word."""
    ids, start = [], 0
    for blank in LONG_BLANK.finditer(text):
        first, end = blank.span()
        if end < len(text) and not text.startswith(tuple(encoder.special_tokens_set), end):
            end -= 1
        ids += encoder.encode(text[start:first], allowed_special="all")
        ids += encoder._encode_single_piece(text[first:end])
        start = end
    return ids + encoder.encode(text[start:], allowed_special="all")


def piece_lengths(n: int) -> list[int]:
    """Lengths of the pieces that a document of ``n`` tokens is cut into."""
    pieces = [CAPACITY] * (n // CAPACITY)
    rest = n % CAPACITY
    while rest:
        fits = CAPACITY // rest
        if (CAPACITY - fits * rest) * MAX_WASTE <= CAPACITY:
            pieces.append(rest)
            break
        pieces.append(CAPACITY // (fits + 1))
        rest -= pieces[-1]
    return pieces


def join_leftovers(pieces: list[tuple]) -> list[list[tuple]]:
    """First fit, largest first; ``pieces`` holds fewer than a sequence's worth
    of each class, so its size doesn't depend on the input."""
    filled: list[list[tuple]] = []
    room: list[int] = []
    for piece in sorted(pieces, key=lambda piece: -piece[2]):
        at = next((i for i, free in enumerate(room) if free >= piece[2]), len(room))
        if at == len(room):
            filled.append([])
            room.append(CAPACITY)
        filled[at].append(piece)
        room[at] -= piece[2]
    return filled


def pack(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per piece of the documents of ``docs`` (``doc_id``, ``text``)."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    names = list(PIECE_COLUMNS)

    def fill(batches):
        encoder = load_encoder(model.value)
        waiting: dict[int, list[tuple]] = defaultdict(list)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def close(pieces):
            nonlocal sequence
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence, offset))
                offset += piece[2]
            sequence += 1

        def flush():
            columns = zip(*rows) if rows else [[] for _ in names]
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode_text(encoder, text.as_py() or ""), END_TOKEN], "<u4")
                start = 0
                for length in piece_lengths(len(ids)):
                    digest = crc32(ids[start:start + length].tobytes())
                    fits = CAPACITY // length
                    waiting[fits].append((doc_id, start, length, digest, len(ids)))
                    if len(waiting[fits]) == fits:
                        close(waiting.pop(fits))
                    start += length
            yield flush()
        for pieces in join_leftovers([piece for group in waiting.values() for piece in group]):
            close(pieces)
        yield flush()

    schema = ", ".join(f"{name} {kind}" for name, kind in PIECE_COLUMNS.items())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(fill, schema)


def packing_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All stored documents packed; the tokenizer's folder defaults to
    ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
