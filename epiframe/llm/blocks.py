"""Blocks of documents that share one dictionary.

Looking words or n-grams up in a table that covers the whole corpus would need
a row per occurrence. Instead documents are dealt to blocks of a few megabytes;
a block asks for each of its distinct keys once, the answers come back to the
block, and its documents are then worked on with a local dictionary. Requests
are bundled by key range, so their number is at most that of distinct keys per
block and grows with the input.

The block of a document follows from its id and text alone, so a repeated task
sees the same blocks.
"""

from __future__ import annotations

from zlib import compress, decompress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 10_000_000


def count_blocks(docs: DataFrame) -> int:
    """How many blocks of about ``BLOCK_CHARS`` characters the texts fill."""
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return 1 + total // BLOCK_CHARS


def deal(docs: DataFrame, blocks: int, *columns) -> DataFrame:
    """``doc_id``, ``text`` (missing: empty) and ``columns`` of every row with its block."""
    text = F.coalesce("text", F.lit(""))
    block = F.pmod(F.xxhash64("doc_id", F.crc32(text)), F.lit(blocks)).cast("int")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *columns,
                       block.alias("block"))


def squeeze(dealt: DataFrame) -> DataFrame:
    """The rows of ``deal`` with compressed texts, for a smaller shuffle."""
    def pack(batches):
        for batch in batches:
            texts = [compress(text.as_py().encode(), 1) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()), batch.column(2)],
                ["doc_id", "text", "block"])
    return (dealt.select("doc_id", "text", "block")
            .mapInArrow(pack, "doc_id long, text binary, block int"))


def expand(text: bytes) -> str:
    return decompress(text).decode()
