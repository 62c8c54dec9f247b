"""Exact word, line and repetition statistics of whole texts.

Words are runs of characters other than ASCII white space. A missing text
counts as an empty one. Texts are processed one at a time inside Arrow
batches, so memory is bounded by the longest text, not by the table.
"""

from __future__ import annotations

import re
from array import array
from zlib import crc32

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"

#: A vocabulary is emptied between texts once it holds this many words.
VOCABULARY_LIMIT = 1 << 20


class Vocabulary(dict):
    """Numbers words in order of first sight and keeps a stable hash of each."""

    def __init__(self):
        super().__init__()
        self.hashes = array("Q")

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.hashes.append(crc32(word.encode("utf-8", "surrogatepass")))
        return number

    def trim(self) -> None:
        if len(self) > VOCABULARY_LIMIT:
            self.clear()
            self.hashes = array("Q")

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def hashed(self, numbers: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.hashes, np.uint64)[numbers]


def repeated_words(numbers: np.ndarray) -> int:
    """Words inside a window of three that occurs at least twice in the text."""
    if len(numbers) < 4:
        return 0
    low, high = int(numbers.min()), int(numbers.max()) + 1
    if high >= 1 << 21:  # too many different words for one 63-bit code
        pairs = (numbers[:-1] - low) * (high - low) + numbers[1:] - low
        pairs = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        windows = pairs[:-1] * (high - low) + numbers[2:] - low
    else:
        windows = (numbers[:-2] << 42) | (numbers[1:-1] << 21) | numbers[2:]
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(numbers), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= twice
    return int(covered.sum())


def duplicate_lines(text: str) -> tuple[int, int]:
    """Lines holding a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def count_symbols(text: str) -> int:
    return sum(map(text.count, SYMBOLS))
