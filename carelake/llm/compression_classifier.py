"""A quality classifier from compression.

Text compresses better with a dictionary of its own kind.  Two zstandard
dictionaries hold good and bad labelled text; the normalised difference of the
two compressed sizes, calibrated on labelled documents that built neither
dictionary, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.columns import col, text_or_empty
from carelake.llm.mixing import stored
from carelake.operators.lookup import bounded_broadcast

# Texts are compressed in pieces of this many bytes, so that the dictionaries
# matter all the way through a long text.
PIECE = 1024
DICTIONARY_BYTES = 1 << 17
_LEVEL = 3
_BUCKETS = 1 << 30


class CompressionClassifier(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _measures(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: size difference over size sum, and log of the compressed share."""
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if content else None
        if d:
            d.precompute_compress(level=_LEVEL)
        return zstandard.ZstdCompressor(level=_LEVEL, dict_data=d, write_content_size=False, write_dict_id=False)

    as_good, as_bad = compressor(good), compressor(bad)
    rows = []
    for text in texts:
        data = text.encode()
        a = b = 1
        for i in range(0, len(data), PIECE):
            piece = data[i:i + PIECE]
            a += len(as_good.compress(piece))
            b += len(as_bad.compress(piece))
        rows.append(((b - a) / (a + b), np.log((a + b) / (2 * len(data) + 2))))
    return np.array(rows).reshape(-1, 2)


def _features(measures: np.ndarray) -> np.ndarray:
    gap, share = measures.T
    return np.column_stack([np.ones(len(gap)), 10 * gap, share, share * share])


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull to zero.

    A full step can overshoot and diverge, so each is halved until the fit is no worse.
    """
    def fit(w: np.ndarray) -> float:
        z = x @ w
        return float(y @ z - np.logaddexp(0, z).sum() - 0.005 * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
        now = fit(w)
        while fit(w + step) < now and np.abs(step).max() >= 1e-8:
            step /= 2
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _sample(docs: DataFrame, labels: DataFrame | None, id_col: str, text_col: str, label_col: str, max_docs: int) -> DataFrame:
    """About `max_docs` different labelled texts: text, label and bucket, a number from the text's hash.

    Labels meet hashes of texts only; whole texts are read once the sample is known.
    """
    texts = docs.select(text_or_empty(text_col).alias("text")).withColumn("hash", F.xxhash64("text"))
    label = col(label_col).cast("int").alias("label")
    if labels is None:
        marks = docs.select(F.xxhash64(text_or_empty(text_col)).alias("hash"), label)
    else:
        marks = docs.select(col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("hash")).join(
            labels.select(col(id_col).alias("id"), label), "id").select("hash", "label")
    marks = stored(marks.where("label in (0, 1)").distinct(), "labels")
    bucket = F.pmod("hash", F.lit(_BUCKETS))
    below = int(min(1.0, max_docs / max(1, marks.count())) * _BUCKETS)
    picked = bounded_broadcast(marks.where(bucket < below), 2 * max_docs)
    return stored(texts.where(bucket < below).join(picked, "hash").select("text", "label", bucket.alias("bucket")).distinct(), "sample")


def learn_classifier(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "label", max_docs: int = 20_000) -> CompressionClassifier:
    """Learns from about `max_docs` different texts whose label is 1 (good) or 0 (bad).

    Labels are a column of `docs`, or of `labels`, a table with the documents' ids.
    A hash of the text picks the sample and splits it: one half fills the
    dictionaries with pieces of its texts, the other calibrates the score.  Only
    dictionary pieces of bounded size and two numbers per document reach the
    driver.  Copies with the same label count once, and so do equal pieces, as they
    would crowd others out of the dictionaries.  Rows without a label are left out;
    without any, every score is 0.5.
    """
    rows = _sample(docs, labels, id_col, text_col, label_col, max_docs)
    pieces = (rows.where("bucket % 2 = 0").select("label", F.explode(F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("piece")))
    n_pieces = 2 * DICTIONARY_BYTES // PIECE
    content = {}
    for label in (0, 1):
        picked = pieces.where(F.col("label") == label).distinct().orderBy(F.xxhash64("piece"), "piece").limit(n_pieces).collect()
        content[label] = "\n".join(r["piece"] for r in picked).encode()[:DICTIONARY_BYTES]
    good, bad = content[1], content[0]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(_measures(list(batch["text"]), good, bad), columns=["gap", "share"]).assign(label=list(batch["label"]))

    measured = rows.where("bucket % 2 = 1").select("text", "label").mapInPandas(
        measure, "gap double, share double, label int").toPandas()
    weights = _calibrate(_features(measured[["gap", "share"]].to_numpy(float)), measured["label"].to_numpy(float))
    return CompressionClassifier(good, bad, tuple(map(float, weights)))


def score_quality(docs: DataFrame, classifier: CompressionClassifier, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """Adds the chance, 0 to 1, that a whole text is good; null counts as empty."""
    good, bad, weights = classifier

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-np.clip(_features(_measures(list(texts), good, bad)) @ np.array(weights), -30, 30))))

    return docs.withColumn(score_col, score(text_or_empty(text_col)))
