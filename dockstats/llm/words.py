"""Turn texts into arrays of word values, one lookup per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash

#: Most distinct words whose values a task keeps; beyond it, it starts afresh.
KEPT_WORDS = 300_000

LETTERS = re.compile(r"\w+")
MARKS = re.compile(r"\w+|[^\w\s]+")


class WordValues(dict):
    """A value per distinct word, computed when the word first comes up."""

    def __init__(self, value: Callable[[str], float]):
        super().__init__()
        self.value = value

    def __missing__(self, word: str) -> float:
        self[word] = out = self.value(word)
        return out

    def of(self, texts: Sequence[list[str]], dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """The values of all words of all texts in one array, and where each
        text starts in it (with the end of the last as a further entry)."""
        starts = np.zeros(len(texts) + 1, np.int64)
        parts = []
        for i, words in enumerate(texts):
            if len(self) > KEPT_WORDS:
                self.clear()
            parts.append(np.fromiter(map(self.__getitem__, words), dtype, len(words)))
            starts[i + 1] = starts[i] + len(words)
        return np.concatenate(parts) if parts else np.zeros(0, dtype), starts


def code(word: str) -> int:
    """A 64-bit hash of a word."""
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))


def slices(texts: pd.Series, chars: int = 1_000_000) -> Iterator[pd.Series]:
    """The texts in order, some at a time, so that arrays over words stay small."""
    size = texts.str.len().fillna(0).cumsum() // chars
    yield from (part for _, part in texts.groupby(size.to_numpy()))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 for a text without words."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


_RANDOM = np.random.default_rng(20240229)
_BYTES = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
CHUNK_BYTES = 1 << 20


def spaced_words(texts: Sequence[str | None], lower: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """64-bit hashes of the words between ASCII white space, for some texts at a
    time: all their words in one array, and where each text's start (with the end
    as a further entry). ``lower`` makes A-Z equal to a-z."""
    table = _BYTES[_LOWER] if lower else _BYTES
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.encode("utf-8", "surrogatepass") if text else b"")
        size += len(chunk[-1])
        if size > CHUNK_BYTES:
            yield _hash_words(chunk, table)
            chunk, size = [], 0
    if chunk:
        yield _hash_words(chunk, table)


def _hash_words(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    inside = ~_SPACE[data]
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
    starts = np.searchsorted(first, borders)
    if not len(first):
        return np.zeros(0, np.uint64), starts
    length = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1 - first
    at = np.cumsum(length) - length
    # Each byte counts by its place in the word.
    place = np.arange(at[-1] + length[-1]) - np.repeat(at, length)
    powers = np.multiply.accumulate(np.full(length.max(), 0x9E3779B97F4A7C15, np.uint64))
    codes = np.add.reduceat(table[data[inside]] * powers[place], at)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32)), starts
