"""Byte-level BPE: texts to token ids and back, from a public rank file.

The distinct words of a stretch of text are encoded together.  An index maps every
mergeable pair, by the rank of the token it makes, to the places where it
stands; merges are replayed in rank order, and each one touches only its two
neighbours.  Words met before come from a bounded cache.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.columns import text_or_empty

# The rank files' published way of cutting a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space of that pattern.  None of its words reaches from a visible character
# into white space, so a text may first be cut there, and each distinct chunk by
# the pattern once.
_BLANKS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f"[{_BLANKS}]*[^{_BLANKS}]+|[{_BLANKS}]+")
_BLANK_RUNS = [" " + c for c in _BLANKS]

# Bounds on what a task holds at once: text looked at, words merged, and known chunks
# with their ids; an entry costs about _ENTRY_BYTES besides its content.
_TEXT_BYTES, _WORD_BYTES, _KNOWN_BYTES, _ENTRY_BYTES = 2 << 20, 1 << 19, 32 << 20, 240
_ROWS_AT_ONCE = 1_000
_NO_PAIR = np.int64(1 << 40)


def _chunks(text: str) -> list[str]:
    """White space with the visible characters that follow it."""
    if text.endswith(" ") or "\0" in text or any(run in text for run in _BLANK_RUNS):
        return _CHUNKS.findall(text)
    return text.replace(" ", "\0 ").split("\0")  # the same, much faster, where spaces stand alone


def _stretches(texts: Sequence[str], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts of up to `most` characters together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class Vocabulary(NamedTuple):
    """Token bytes to id, and the pairs of ids that merge, sorted, with what they make."""

    ids: dict[bytes, int]
    pairs: np.ndarray
    made: np.ndarray


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Reads a file of `base64 rank` lines from a local path or any that Spark reads.

    A vocabulary has a fixed size, so it may pass through the driver.
    """
    if os.path.exists(path):
        with open(path) as f:
            lines = f.read().splitlines()
    else:
        lines = [r.value for r in spark.read.text(path).toLocalIterator()]
    ids = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}
    merges = sorted((ids[token[:k]] << 32 | ids[token[k:]], i) for token, i in ids.items()
                    for k in range(1, len(token)) if token[:k] in ids and token[k:] in ids)
    return Vocabulary(ids, *np.array(merges, dtype=np.int64).reshape(-1, 2).T.copy())


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Each word's ids as little-endian unsigned 32-bit integers.

    `rank` is the index: at each place, the rank of the pair that starts there.
    Every wave applies the lowest rank of each word, at all its places.
    """
    ids, pairs, made = vocabulary

    def ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        return np.where(pairs[at] == key, made[at], _NO_PAIR)

    sizes = np.fromiter(map(len, words), np.int64, len(words))
    single = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
    token = single[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), sizes)
    rank = np.full(len(token), _NO_PAIR)
    rank[:-1] = np.where(word[1:] == word[:-1], ranks(token[:-1], token[1:]), _NO_PAIR)
    out = [b""] * len(words)
    while len(token):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(starts, append=len(token))
        lowest = np.minimum.reduceat(rank, starts)
        ready = lowest == _NO_PAIR
        if ready.any():
            places = np.repeat(ready, sizes)
            packed = token[places].astype("<u4").tobytes()
            ends = 4 * np.cumsum(sizes[ready])
            for w, start, end in zip(word[starts[ready]].tolist(), [0, *ends.tolist()], ends.tolist()):
                out[w] = packed[start:end]
            token, word, rank = token[~places], word[~places], rank[~places]
            sizes, lowest = sizes[~ready], lowest[~ready]
        hit = np.flatnonzero(rank == np.repeat(lowest, sizes))
        if len(hit) > len(lowest):
            hit = _apart(hit, token, word, rank, ranks)
        token[hit] = rank[hit]
        left = np.ones(len(token), bool)
        left[hit + 1] = False
        token, word, rank = token[left], word[left], rank[left]
        hit -= np.arange(len(hit))
        near = np.union1d(hit, hit[hit > 0] - 1)
        rank[near] = _NO_PAIR
        near = near[near + 1 < len(token)]
        near = near[word[near] == word[near + 1]]
        rank[near] = ranks(token[near], token[near + 1])
    return out


def _apart(hit: np.ndarray, token: np.ndarray, word: np.ndarray, rank: np.ndarray,
           ranks: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Of places that share a rank, those that may merge together.

    In a run such as `aaa` every other place does.  Where a merge would make a
    pair of still lower rank, that pair comes next, so only the word's first goes.
    """
    run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, np.arange(len(hit)), 0))
    hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
    new, last = rank[hit], len(token) - 1
    before, behind = np.maximum(hit - 1, 0), np.minimum(hit + 2, last)
    lower = np.minimum(ranks(new, new), np.minimum(ranks(token[before], new), ranks(new, token[behind]))) < new
    first = np.diff(word[hit], prepend=-1) != 0
    return hit[first | ~np.isin(word[hit], word[hit[lower]])]


def _small_batches(spark: SparkSession) -> None:
    """Sends texts to Python in small batches, which Spark sets per session only."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= _ROWS_AT_ONCE:
        spark.conf.set(name, _ROWS_AT_ONCE)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """Adds the ids of each whole text, packed as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids.  Special tokens in a text are ordinary text.
    An existing column of that name is replaced.  Lowers the session's number of rows
    per Arrow batch, as texts can be long.
    """
    _small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cut, known, held = regex.compile(SPLIT_PATTERN), {}, 0
        words_of = Vocabulary(*shared.value)
        for texts in batches:
            out: list[bytes] = []
            for start, stop in _stretches(texts, _TEXT_BYTES):
                some = [_chunks(text) for text in texts.iloc[start:stop]]
                if held > _KNOWN_BYTES:
                    known, held = {}, 0
                chunks = {chunk: cut.findall(chunk) for chunk in set().union(*some).difference(known)}
                words = list(set().union(*chunks.values()))
                ids: dict[str, bytes] = {}
                for first, last in _stretches(words, _WORD_BYTES):
                    part = words[first:last]
                    ids.update(zip(part, replay_merges([w.encode() for w in part], words_of), strict=True))
                for chunk, own in chunks.items():
                    known[chunk] = b"".join(map(ids.__getitem__, own))
                    held += len(chunk) + len(known[chunk]) + _ENTRY_BYTES
                out.extend(b"".join(map(known.__getitem__, own)) for own in some)
            yield pd.Series(out, dtype=object)

    return docs.withColumn(ids_col, encode(text_or_empty(text_col)))


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids",
               bytes_col: str = "decoded") -> DataFrame:
    """Adds the bytes that packed ids stand for; null stays null.  Batches are small, as in `encode_texts`."""
    _small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {i: token for token, i in shared.value[0].items()}
        for packed in batches:
            yield pd.Series([None if ids is None else b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))
                             for ids in packed], dtype=object)

    return docs.withColumn(bytes_col, decode(F.col(ids_col)))
