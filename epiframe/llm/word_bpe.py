"""BPE encoding and decoding through a table of distinct words.

Words are runs of characters other than ASCII white space; no token reaches
across one. Documents are dealt to blocks. Each block sends its distinct words
to the task that owns their hash, which encodes every distinct word of the
corpus exactly once and returns the ids. Back in the block, the ids of a
document are those of its words by position, and its decoded text joins the
piece of every id.

Both passes over the documents read the same shuffled blocks. Missing texts
count as empty and have no tokens. Repeated rows are encoded alike. An empty
table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import os
from functools import lru_cache
from hashlib import sha256
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from epiframe.llm.blocks import count_blocks, deal, expand, squeeze
from epiframe.llm.text_stats import WORD
from epiframe.tables import read_table

ENCODE_AT_ONCE = 20_000

RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


@lru_cache(maxsize=2)
def load_tokenizer(model: str) -> Tokenizer:
    """The tokenizer of a JSON text, without truncation and padding, on one thread
    (Spark already runs a task per core)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def words_by_owner(texts: list[str], owners: int) -> list[list[str]]:
    """The distinct words of a block in order, one list per owner."""
    words: set[str] = set()
    for text in texts:
        words.update(WORD.findall(text))
    lists: list[list[str]] = [[] for _ in range(owners)]
    for word in sorted(words):
        lists[crc32(word.encode()) % owners].append(word)
    return lists


def encode_words(tokenizer: Tokenizer, words: list[str]) -> dict[str, np.ndarray]:
    found = {}
    for first in range(0, len(words), ENCODE_AT_ONCE):
        some = words[first:first + ENCODE_AT_ONCE]
        for word, code in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
            found[word] = np.array(code.ids, "<u4")
    return found


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every row of ``docs``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    blocks = count_blocks(docs)
    dealt = squeeze(deal(docs, blocks))

    def ask(table: pa.Table) -> pa.Table:
        lists = words_by_owner([expand(text.as_py()) for text in table["text"]], blocks)
        asked = [i for i, words in enumerate(lists) if words]
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(asked), pa.int32()),
            "owner": pa.array(asked, pa.int32()),
            "words": pa.array([compress("\n".join(lists[i]).encode(), 1) for i in asked],
                              pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        lists = [decompress(words.as_py()).decode().split("\n") for words in table["words"]]
        tokenizer = load_tokenizer(model.value)
        found = encode_words(tokenizer, sorted(set().union(*lists)))
        # ids and word lengths in two bytes each where they fit
        largest = max(tokenizer.get_vocab_size(), *map(len, found.values()))
        width = 2 if largest < 1 << 16 else 4
        codes = []
        for words in lists:
            ids = [found[word] for word in words]
            sizes = np.array(list(map(len, ids)), "<u4")
            codes.append(compress(np.concatenate([sizes, *ids]).astype(f"<u{width}").tobytes(), 1))
        return pa.table({"block": table["block"], "owner": table["owner"],
                         "width": pa.array([width] * len(codes), pa.int32()),
                         "codes": pa.array(codes, pa.binary())})

    def join_back(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokenizer = load_tokenizer(model.value)
        pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        ids_of, piece_of = {}, {}
        read = [expand(text.as_py()) for text in texts["text"]]
        lists = words_by_owner(read, blocks)
        for owner, width, codes in zip(*(answers[name].to_pylist()
                                         for name in ("owner", "width", "codes"))):
            words = lists[owner]
            values = np.frombuffer(decompress(codes), f"<u{width}")
            ids = values[len(words):]
            names, data = [pieces[i] for i in ids.tolist()], ids.astype("<u4").tobytes()
            first = 0
            for word, size in zip(words, values[:len(words)].tolist()):
                ids_of[word] = data[4 * first:4 * (first + size)]
                piece_of[word] = " ".join(names[first:first + size])
                first += size
        blank = "" in piece_of.values()
        rows = []
        for text in read:
            words = WORD.findall(text)
            ids = b"".join(map(ids_of.__getitem__, words))
            named = map(piece_of.__getitem__, words)
            decoded = " ".join(filter(None, named) if blank else named)
            rows.append((len(ids) // 4, sha256(ids).hexdigest(),
                         sha256(decoded.encode()).hexdigest()))
        counts, id_digests, text_digests = zip(*rows)
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                         "ids_sha256": id_digests, "decoded_sha256": text_digests})

    answers = (dealt.groupBy("block").applyInArrow(ask, "block int, owner int, words binary")
               .groupBy("owner").applyInArrow(answer, "block int, owner int, width int, codes binary"))
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(join_back, RESULT))


def word_bpe_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every stored document; the tokenizer's folder defaults
    to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_table(spark, root, "documents"),
                            os.path.join(folder, "word_bpe_49k.json"))
