"""Removal of lines that many documents share (menus, notices, licences)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.columns import SPACE, col, free_name, text_or_empty

_STRIP = SPACE.encode()


def _line_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per text, the place and 128-bit hash of each non-empty normalised line."""
    for batch in batches:
        rows = []
        for text_key, text in zip(batch["text_key"], batch["text"], strict=True):
            seen: set[bytes] = set()
            for place, line in enumerate(text.encode().split(b"\n")):
                if norm := line.strip(_STRIP).lower():  # bytes.lower touches A-Z only
                    key = hashlib.blake2b(norm, digest_size=16).digest()
                    rows.append((text_key, place, key, key not in seen))
                    seen.add(key)
        yield pd.DataFrame(rows, columns=["text_key", "place", "line_key", "is_first"])


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, text_col: str = "text",
                      counts_col: str | None = None, once_per_text: bool = False, whole_from: int | None = None) -> DataFrame:
    """Drops every line whose key stands in at least `min_docs` documents.

    A line's key is the line without ASCII white space at its ends, A-Z in lower
    case; lines with an empty key always stay.  Every row counts as one document,
    whatever its other columns hold.  Null becomes an empty text.  With
    `counts_col`, that column gets (n_lines, n_dropped).

    A text with many copies shares all its lines with them and would be lost
    whole.  Where copies are collapsed later, `once_per_text` counts equal texts as
    one document, and a text that would lose `whole_from` percent or more of its
    characters, white space around lines aside, keeps all its lines.

    Lines travel as hashes keyed by the text they come from; only documents'
    texts themselves are shuffled once, to meet the places of their lost lines.
    """
    text, text_key, lost = (free_name(n, docs) for n in ("text", "text_key", "lost"))
    keyed = docs.withColumn(text, text_or_empty(text_col)).withColumn(text_key, F.unhex(F.md5(F.col(text))))
    lines = keyed.select(F.col(text_key).alias("text_key"), F.col(text).alias("text")).mapInPandas(
        _line_keys, "text_key binary, place int, line_key binary, is_first boolean")
    counted = lines.where("is_first").select("text_key", "line_key")
    shared = ((counted.distinct() if once_per_text else counted).groupBy("line_key").count()
              .where(F.col("count") >= min_docs).select("line_key"))
    places = (lines.join(shared, "line_key").groupBy("text_key")
              .agg(F.collect_set("place").alias(lost)).withColumnRenamed("text_key", text_key))

    @F.pandas_udf("struct<text string, n_lines long, n_dropped long>")
    def without(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for body, places in zip(texts, gone, strict=True):
            lines = body.split("\n")
            drop = set() if places is None else set(places)
            if drop and whole_from is not None:
                sizes = [len(x.strip(SPACE)) for x in lines]
                if 100 * sum(sizes[i] for i in drop) >= whole_from * sum(sizes):
                    drop = set()
            rows.append(("\n".join([x for i, x in enumerate(lines) if i not in drop]), len(lines), len(drop)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    done = keyed.join(places, text_key, "left").withColumn(lost, without(F.col(text), F.col(lost)))
    out = [F.col(lost)["text"].alias(c) if c == text_col else col(c) for c in docs.columns]
    if counts_col:
        out.append(F.struct(F.col(lost)["n_lines"], F.col(lost)["n_dropped"]).alias(counts_col))
    return done.select(*out)
