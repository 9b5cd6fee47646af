"""Hashes of words and of runs of words, a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Runs of words are ordered by how often they occur, which these counters tell
# roughly.  Their number affects speed, not results.
COUNTER_BITS = 24
_COUNTER_BLOCK = 1 << 16

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_DIVIDER = b"\xff"  # no text in UTF-8 holds this byte
_SLICE_BYTES = 1 << 21


class WordHashes:
    """64-bit hashes of all words of some texts at once.

    A word's hash is a polynomial in its bytes, taken from sums over the whole
    text, so no word is ever cut out.
    """

    def __init__(self) -> None:
        self._values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
        self._powers = self._inverses = np.ones(1, np.uint64)
        self._blank = np.zeros(256, bool)
        self._blank[list(b" \t\n\x0b\x0c\r")] = True

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words' hashes in a row, and where each text's words begin; one place divides texts."""
        data = np.frombuffer((b" " + _DIVIDER + b" ").join([b"", *texts, b""]), np.uint8)
        if len(data) > len(self._powers):
            n = max(len(data), _SLICE_BYTES + (_SLICE_BYTES >> 3))
            self._powers = np.cumprod(np.full(n, _FACTOR))
            self._inverses = np.cumprod(np.full(n, np.uint64(pow(int(_FACTOR), -1, 1 << 64))))
        edges = np.flatnonzero(np.diff(self._blank[data], prepend=True, append=True))
        begins, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self._values[data] * self._powers[:len(data)])])
        hashes = mixed((sums[ends] - sums[begins]) * self._inverses[begins])
        return hashes, np.flatnonzero(data[begins] == _DIVIDER[0]) + 1


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of bounded total size; a longer text stands alone."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > _SLICE_BYTES:
            yield start, k
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _SPREAD
    return hashes ^ (hashes >> np.uint64(31))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` words; runs across texts are the caller's to skip."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * _FACTOR + words[i:i + n]
    return mixed(total)


def counter_of(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def run_counts(texts: DataFrame, length: int, fold_case: bool) -> np.ndarray:
    """How often runs of `length` words occur in the column `text`, in a fixed number of counters."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = WordHashes(), np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in batches:
            data = [text.encode().lower() if fold_case else text.encode() for text in batch["text"]]
            for start, stop in slices(data):
                hashes, _ = known.of(data[start:stop])
                # The few runs that cross texts do not matter for an order.
                np.add.at(total, counter_of(run_hashes(hashes, length)), 1)
        blocks = np.minimum(total, 255).astype(np.uint8).reshape(-1, _COUNTER_BLOCK)
        yield pd.DataFrame({"block": range(len(blocks)), "counts": [b.tobytes() for b in blocks]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        yield pd.DataFrame({"block": list(sums), "counts": [np.minimum(s, 65535).astype(np.uint16).tobytes() for s in sums.values()]})

    schema = "block int, counts binary"
    total = np.zeros(1 << COUNTER_BITS, np.uint16).reshape(-1, _COUNTER_BLOCK)
    for r in texts.select("text").mapInPandas(count, schema).repartition("block").mapInPandas(add_up, schema).collect():
        total[r["block"]] = np.frombuffer(r["counts"], np.uint16)
    return total.ravel()
