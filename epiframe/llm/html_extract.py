"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of text blocks. Each block is described by hashed
vectors of its tag path and of the words that are typical of page furniture, and by
a few measures of its text. A bidirectional LSTM in NumPy reads the whole sequence
both ways, so every block is judged by what stands before and after it. Blocks
taken for main text are joined in page order; nothing is shortened.

The network is small and is trained anew from a fixed seed on made-up practice
pages, in a few seconds and independently of the input. Pages are scored in
batches of similar length inside the tasks. Missing and empty pages give an
empty text; repeated rows are treated alike; an empty table gives an empty
result; extra columns are ignored.
"""

from __future__ import annotations

import random
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.html_blocks import FURNITURE_WORDS, MARK, practice_page, split_blocks
from epiframe.tables import read_table

PATH_SIZE, WORD_SIZE, MEASURES = 256, 32, 6
INPUT = PATH_SIZE + WORD_SIZE + MEASURES
HIDDEN = 32
PRACTICE_PAGES, PASSES, BATCH = 3000, 12, 50
RATE = 0.01
#: Blocks (padding included) that are scored at a time.
CELLS = 20_000


#: Other words differ from site to site and say nothing.
TELLING = set(FURNITURE_WORDS)


@lru_cache(maxsize=100_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    for name in path:
        vector[crc32(name.encode()) % PATH_SIZE] = 1
    return vector


def describe(block: tuple[tuple[str, ...], str, int]) -> np.ndarray:
    path, text, linked = block
    words = text.split()
    telling = [crc32(word.encode()) % WORD_SIZE for word in text.lower().split()
               if word.rstrip(".,:!") in TELLING]
    hashed = np.bincount(telling, minlength=WORD_SIZE) / len(words) ** 0.5
    measures = (np.log1p(len(words)) / 4, linked / len(text), text[-1] in ".!?",
                sum(map(text.count, ",.;")) / len(words), len(telling) / len(words),
                text.startswith(("©", "Copyright")))
    return np.concatenate([path_vector(path), hashed, measures]).astype(np.float32)


def stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Padded inputs (time, page, feature) and the mask of real blocks."""
    steps = max(map(len, pages))
    inputs = np.zeros((steps, len(pages), INPUT), np.float32)
    mask = np.zeros((steps, len(pages), 1), np.float32)
    for i, page in enumerate(pages):
        inputs[:len(page), i] = page
        mask[:len(page), i] = 1
    return inputs, mask


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read_one_way(inputs, mask, weights, order, keep=None):
    """Hidden states of an LSTM that reads the steps in ``order``. ``keep``
    collects what the way back through time needs."""
    into, across, bias = weights
    steps, pages, _ = inputs.shape
    driven = inputs @ into + bias
    hidden = cell = np.zeros((pages, HIDDEN), np.float32)
    states = np.zeros((steps, pages, HIDDEN), np.float32)
    for t in order:
        gates = driven[t] + hidden @ across
        take, hold, show = np.split(sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        new = np.tanh(gates[:, 3 * HIDDEN:])
        now = hold * cell + take * new
        shown = np.tanh(now)
        if keep is not None:
            keep[t] = hidden, cell, take, hold, show, new, shown
        hidden = mask[t] * (show * shown) + (1 - mask[t]) * hidden
        cell = mask[t] * now + (1 - mask[t]) * cell
        states[t] = hidden
    return states


def learn_one_way(inputs, mask, weights, order, keep, slopes):
    """Gradients of the three weight arrays from those of the hidden states."""
    into, across, bias = (np.zeros_like(w) for w in weights)
    hidden_slope = cell_slope = np.zeros_like(slopes[0])
    for t in reversed(order):
        hidden, cell, take, hold, show, new, shown = keep[t]
        slope = slopes[t] + hidden_slope
        through = slope * mask[t]
        inner = cell_slope * mask[t] + through * show * (1 - shown ** 2)
        gates = np.concatenate([inner * new * take * (1 - take), inner * cell * hold * (1 - hold),
                                through * shown * show * (1 - show), inner * take * (1 - new ** 2)],
                               axis=1)
        into += inputs[t].T @ gates
        across += hidden.T @ gates
        bias += gates.sum(axis=0)
        hidden_slope = gates @ weights[1].T + slope * (1 - mask[t])
        cell_slope = inner * hold + cell_slope * (1 - mask[t])
    return [into, across, bias]


def label(inputs: np.ndarray, mask: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """Probability of being main text for each (step, page)."""
    steps = range(len(inputs))
    both = np.concatenate([read_one_way(inputs, mask, weights[:3], steps),
                           read_one_way(inputs, mask, weights[3:6], steps[::-1])], axis=2)
    return sigmoid(both @ weights[6] + weights[7])[:, :, 0]


def train(seed: int = 11) -> list[np.ndarray]:
    """Weights of both directions and of the output, fitted by Adam."""
    draw, shuffle = random.Random(seed), np.random.default_rng(seed)
    pages, answers = [], []
    for _ in range(PRACTICE_PAGES):
        blocks = split_blocks(practice_page(draw))
        answers.append(np.array([MARK in text for _, text, _ in blocks], np.float32))
        pages.append(np.stack([describe((path, text.replace(MARK, "") or ".", linked))
                               for path, text, linked in blocks]))
    shapes = [(INPUT, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)] * 2 + [(2 * HIDDEN, 1), (1,)]
    weights = [shuffle.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    by_length = np.argsort(list(map(len, pages)), kind="stable")
    batches = np.array_split(by_length, PRACTICE_PAGES // BATCH)
    step = 0
    for passed in range(PASSES):
        for number in shuffle.permutation(len(batches)):
            chosen = batches[number]
            inputs, mask = stack([pages[i] for i in chosen])
            target = np.zeros(mask.shape, np.float32)
            for column, i in enumerate(chosen):
                target[:len(answers[i]), column, 0] = answers[i]
            order, kept = range(len(inputs)), ({}, {})
            ahead = read_one_way(inputs, mask, weights[:3], order, kept[0])
            back = read_one_way(inputs, mask, weights[3:6], order[::-1], kept[1])
            both = np.concatenate([ahead, back], axis=2)
            error = (sigmoid(both @ weights[6] + weights[7]) - target) * mask / mask.sum()
            slopes = error @ weights[6].T
            gradients = [
                *learn_one_way(inputs, mask, weights[:3], order, kept[0], slopes[..., :HIDDEN]),
                *learn_one_way(inputs, mask, weights[3:6], order[::-1], kept[1],
                               slopes[..., HIDDEN:]),
                np.tensordot(both, error, axes=([0, 1], [0, 1])), error.sum(axis=(0, 1))]
            step += 1
            rate = RATE * (1 - passed / PASSES)
            for i, gradient in enumerate(gradients):
                mean[i] += 0.1 * (gradient - mean[i])
                square[i] += 0.01 * (gradient ** 2 - square[i])
                weights[i] -= rate * (mean[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    return weights


def main_texts(pages: list[str | None], weights: list[np.ndarray]) -> list[str]:
    """The main text of every page."""
    blocks = [split_blocks(page or "") for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        longest, group = len(blocks[order[-1]]), []
        while order and (len(group) + 1) * longest <= max(CELLS, longest):
            group.append(order.pop())
        inputs, mask = stack([np.stack([describe(block) for block in blocks[i]]) for i in group])
        chosen = label(inputs, mask, weights) >= 0.5
        for column, i in enumerate(group):
            texts[i] = " ".join(text for (_, text, _), main in zip(blocks[i], chosen[:, column])
                                if main)
    return texts


def extract(pages: DataFrame, weights: list[np.ndarray] | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``."""
    weights = weights or train()

    def read(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = main_texts(part.column(2).to_pylist(), weights)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array(list(map(len, texts)), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInArrow(read, "page_id long, url string, text string, n_chars long"))


def html_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return extract(read_table(spark, root, "pages"))
