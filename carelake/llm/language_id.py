"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Permuting (rotating) the vectors
by place and multiplying them binds three letters into a trigram vector; a text
is the sum of its trigrams' vectors, and a language the sum of its texts'.  The
predicted language is the one whose profile has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.columns import col, text_or_empty

DIMENSIONS = 1024
UNKNOWN = "und"
_PIECE = 1 << 20
_SHARPNESS = 20.0


class LanguageProfiles(NamedTuple):
    languages: list[str]
    vectors: np.ndarray  # one unit row per language


def _letter_vector(letter: str) -> np.ndarray:
    """The same for a letter in every task; "" stands for anything but letters."""
    seed = ord(letter) if letter else 0
    return np.random.default_rng(seed).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _text_vectors(texts: list[str], known: dict[str, np.ndarray]) -> np.ndarray:
    """One vector per text; `known` keeps letter vectors between calls."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    run: list[tuple[int, str]] = []
    size = 0
    for k, text in enumerate(texts):
        text = text.lower()
        # Long texts go in pieces that overlap by two letters, so no trigram is lost.
        for start in range(0, max(1, len(text) - 2), _PIECE):
            run.append((k, text[start:start + _PIECE + 2]))
            size += len(run[-1][1])
            if size >= _PIECE:
                _add_trigrams(out, run, known)
                run, size = [], 0
    if run:
        _add_trigrams(out, run, known)
    return out


def _add_trigrams(out: np.ndarray, run: list[tuple[int, str]], known: dict[str, np.ndarray]) -> None:
    # Blanks around each piece keep trigrams from crossing texts.
    codes = np.frombuffer("".join(f"  {piece}  " for _, piece in run).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(run)), [len(piece) + 4 for _, piece in run])
    present = np.flatnonzero(np.bincount(codes))
    letters = [chr(c) if chr(c).isalpha() else "" for c in present]
    alphabet = {"": 0}
    for letter in letters:
        alphabet.setdefault(letter, len(alphabet))
    number = np.zeros(present[-1] + 1, dtype=np.int64)
    number[present] = [alphabet[letter] for letter in letters]
    x, n = number[codes], len(alphabet)
    trigram = (x[:-2] * n + x[1:-1]) * n + x[2:]
    real = (trigram > 0) & (owner[:-2] == owner[2:])
    distinct, place = np.unique(trigram[real], return_inverse=True)
    for letter in alphabet:
        if letter not in known:
            known[letter] = _letter_vector(letter)
    vectors = np.stack([known[letter] for letter in alphabet])
    bound = (np.roll(vectors, 2, axis=1)[distinct // (n * n)] * np.roll(vectors, 1, axis=1)[distinct // n % n]
             * vectors[distinct % n])
    step = max(1, (1 << 22) // max(1, len(distinct)))  # texts at a time, to bound the table of counts
    owner = owner[:-2][real]
    for first in range(0, len(run), step):
        part = slice(*np.searchsorted(owner, [first, first + step]))
        rows = min(step, len(run) - first)
        counts = np.bincount((owner[part] - first) * len(distinct) + place[part], minlength=rows * len(distinct))
        sums = counts.reshape(rows, len(distinct)).astype(np.float32) @ bound.astype(np.float32)
        np.add.at(out, [k for k, _ in run[first:first + rows]], sums)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   max_docs: int = 20_000) -> LanguageProfiles:
    """Learns a profile per language, each from about `max_docs` different texts.

    A language with fewer texts is learnt from all of them, however many others
    have.  Copies of a picked text all take part.  Rows without a language or text
    are left out.  A hash of text and language picks the sample, so reruns agree.  Partial sums are added up per language;
    one vector per language reaches the driver.
    """
    labelled = docs.where(col(text_col).isNotNull() & col(lang_col).isNotNull()).select(
        col(text_col).cast("string").alias("text"), col(lang_col).cast("string").alias("lang"))
    n_texts = labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").agg(F.count("*").alias("n_texts"))
    share = F.lit(float(max_docs)) / F.col("n_texts")
    sample = labelled.join(F.broadcast(n_texts), "lang").where(
        F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30)) < share * (1 << 30)).select("text", "lang")

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                yield pd.DataFrame({"lang": [lang], "vector": [_text_vectors(list(texts), known).sum(axis=0).astype(float)]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": rows["lang"][:1], "vector": [np.sum(list(rows["vector"]), axis=0)]})

    schema = "lang string, vector array<double>"
    sums = sample.mapInPandas(partial_sums, schema).groupBy("lang").applyInPandas(add_up, schema)
    rows = sorted((r["lang"], r["vector"]) for r in sums.collect())
    vectors = np.array([v for _, v in rows], dtype=np.float32).reshape(-1, DIMENSIONS)
    return LanguageProfiles([lang for lang, _ in rows], _unit(vectors))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def identify_language(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text",
                      language_col: str = "language") -> DataFrame:
    """Adds a struct (lang, score) judged from each whole text alone.

    Null texts, texts without a letter and an empty set of profiles give `und`
    and 0.  The score is the share of the best language among all, 0 to 1.
    """
    languages, vectors = profiles

    @F.pandas_udf("struct<lang string, score double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, np.ndarray] = {}
        for texts in batches:
            found = _text_vectors(list(texts), known)
            lettered = found.any(axis=1)
            if not languages:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            weight = np.exp(_SHARPNESS * (_unit(found) @ vectors.T))
            best = weight.argmax(axis=1)
            score = weight.max(axis=1) / weight.sum(axis=1)
            yield pd.DataFrame({"lang": np.where(lettered, np.array(languages, dtype=object)[best], UNKNOWN),
                                "score": np.where(lettered, score, 0.0).astype(float)})

    return docs.withColumn(language_col, identify(text_or_empty(text_col)))
