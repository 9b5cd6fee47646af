"""Removal of passages that occurred before, in the same or another document.

Windows of consecutive words are compared exactly, without all of them
travelling.  Each window has a minimiser, the rarest short run of words in it,
and neighbours mostly share theirs.  Only windows whose minimiser occurs twice in
the corpus can repeat; each unbroken row of them with one minimiser goes as one
packed string to that minimiser's task, where sorting brings equal windows
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.columns import col, free_name, text_or_empty
from carelake.llm.words import WordHashes, counter_of, run_counts, run_hashes, slices

MINIMISER_WORDS = 5


def _minimisers(runs: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        runs = np.minimum(runs[:-step], runs[step:])
        done += step
    return runs


def _document_minimisers(texts: list[bytes], known: WordHashes, counts: np.ndarray,
                         window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: its short runs, as numbers that order them rarest first, and each window's smallest."""
    short = min(MINIMISER_WORDS, window)
    for start, stop in slices(texts):
        hashes, begins = known.of(texts[start:stop])
        runs = run_hashes(hashes, short)
        rare = counts[counter_of(runs)].astype(np.uint64)
        runs = ((rare << np.uint64(47)) | (runs & np.uint64((1 << 47) - 1))).view(np.int64)
        for a, b in zip(begins[:-1].tolist(), (begins[1:] - 1).tolist(), strict=True):
            own = runs[a:max(a, b - short + 1)]
            yield own, _minimisers(own, window - short + 1) if b - a >= window else own[:0]


def _packed_runs(words: list[bytes], smallest: np.ndarray, wanted: np.ndarray, window: int) -> Iterator[tuple[int, int, bytes]]:
    """(minimiser, first word, words) of each row of windows with one wanted minimiser."""
    edges = np.flatnonzero(np.diff(smallest)) + 1
    starts, stops = np.concatenate([[0], edges]), np.concatenate([edges, [len(smallest)]])
    for k in np.flatnonzero(np.isin(smallest[starts], wanted)):
        a, b = int(starts[k]), int(stops[k])
        yield int(smallest[a]), a, b" ".join(words[a:b + window - 1])


def _later_windows(rows: list[tuple], window: int) -> Iterator[tuple]:
    """(doc, id, start) of every window whose words also begin earlier, among rows of one minimiser."""
    windows = []
    for place, start, packed in rows:
        ends = [i for i, c in enumerate(packed) if c == 32] + [len(packed)]
        begins = [0] + [e + 1 for e in ends[:-1]]
        windows.extend((packed[begins[i]:ends[i + window - 1]], place, start + i) for i in range(len(ends) - window + 1))
    windows.sort()
    for before, this in zip(windows, windows[1:]):
        if this[0] == before[0] and this[1:] != before[1:]:
            yield this[1], this[2]


def _as_ranges(found: list[tuple], window: int) -> pd.DataFrame:
    """(doc, id, start, stop) of words, neighbouring windows joined."""
    rows: list[list] = []
    for place, start in sorted(found):
        if rows and rows[-1][0] == place and start <= rows[-1][2]:
            rows[-1][2] = max(rows[-1][2], start + window)
        else:
            rows.append([place, start, start + window])
    return pd.DataFrame([(p[2], p[0], p[1], a, b) for p, a, b in rows], columns=["doc", "no_id", "id", "start", "stop"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                           counts_col: str | None = None) -> DataFrame:
    """Removes each word covered by a window that also starts earlier.

    A window is `window` consecutive words.  Earlier means a smaller id (null
    comes last, equal ids go by a hash of the row), or the same document and an
    earlier word.  Exact repeats of an id and text count as one document.  All
    windows are judged on the input.  The words that stay are joined by single
    spaces; null becomes an empty text.  With `counts_col`, that column gets
    (n_words, n_removed).
    """
    doc, text, lost = (free_name(n, docs) for n in ("doc", "text", "lost"))
    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.withColumn(text, text_or_empty(text_col)).withColumn(doc, F.xxhash64(col(id_col), F.col(text)))
    texts = keyed.select(F.col(doc).alias("doc"), F.col(text).alias("text"))
    counts = docs.sparkSession.sparkContext.broadcast(run_counts(texts, min(MINIMISER_WORDS, window), fold_case=False))

    def minimisers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            found, uses, owners = [], [], []
            data = [text.encode() for text in batch["text"]]
            for key, (runs, smallest) in zip(batch["doc"], _document_minimisers(data, known, counts.value, window), strict=True):
                if len(smallest):
                    distinct, runs = np.unique(smallest), np.sort(runs)
                    found.append(distinct)
                    uses.append(np.searchsorted(runs, distinct, "right") - np.searchsorted(runs, distinct))
                    owners.append(np.full(len(distinct), key))
            if found:
                yield pd.DataFrame({"minimiser": np.concatenate(found), "uses": np.concatenate(uses), "doc": np.concatenate(owners)})

    places = texts.mapInPandas(minimisers, "minimiser long, uses long, doc long")
    repeated = places.groupBy("minimiser").agg(F.sum("uses").alias("uses")).where("uses > 1").select("minimiser")
    wanted = (places.select("minimiser", "doc").join(repeated, "minimiser").groupBy("doc")
              .agg(F.collect_set("minimiser").alias("wanted")).withColumnRenamed("doc", doc))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            data = [text.encode() for text in batch["text"]]
            first: dict[tuple[int, bytes], tuple] = {}
            repeats = []
            for key, no_id, i, text, mine, (_, smallest) in zip(
                    batch["doc"], batch["no_id"], batch["id"], data, batch["wanted"],
                    _document_minimisers(data, known, counts.value, window), strict=True):
                if not len(smallest):
                    continue
                place = (no_id, i, key)
                for minimiser, start, packed in _packed_runs(text.split(), smallest, np.asarray(mine), window):
                    # Of equal strings in a batch only the earliest travels; the others are repeats.
                    this, other = (place, start), first.get((minimiser, packed))
                    if other is None or this < other:
                        first[minimiser, packed] = this
                        this = other
                    if this is not None and this != first[minimiser, packed]:
                        n = packed.count(b" ") + 2 - window
                        repeats.append((key ^ minimiser, this[0][2], *this[0][:2], this[1], this[1] + n + window - 1, None))
            rows = [(m, p[2], *p[:2], start, None, packed) for (m, packed), (p, start) in first.items()]
            yield pd.DataFrame(rows + repeats, columns=["minimiser", "doc", "no_id", "id", "start", "stop", "packed"]).astype({"stop": "Int64"})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by minimiser; one minimiser may reach over several batches."""
        current, rows = None, []
        for batch in batches:
            known = batch["packed"].isna()
            yield batch.loc[known, ["doc", "no_id", "id", "start", "stop"]]
            found = []
            texts = batch.loc[~known, ["minimiser", "doc", "no_id", "id", "start", "packed"]]
            for minimiser, key, no_id, i, start, packed in texts.itertuples(index=False):
                if minimiser != current:
                    found.extend(_later_windows(rows, window))
                    current, rows = minimiser, []
                rows.append(((no_id, i, key), start, packed))
            yield _as_ranges(found, window)
        yield _as_ranges(list(_later_windows(rows, window)), window)

    # pandas would round large ids next to a null, so a flag stands for it.
    no_id, known_id = col(id_col).isNull(), F.coalesce(col(id_col), F.lit("0").cast(kind))

    def ranges() -> DataFrame:
        packed = keyed.join(wanted, doc).select(F.col(doc).alias("doc"), no_id.alias("no_id"), known_id.alias("id"),
                                                F.col(text).alias("text"), "wanted")
        packed = packed.mapInPandas(pack, f"minimiser long, doc long, no_id boolean, id {kind}, start int, stop int, packed binary")
        found = packed.repartition("minimiser").sortWithinPartitions("minimiser").mapInPandas(
            compare, f"doc long, no_id boolean, id {kind}, start int, stop int")
        return found.groupBy(F.col("doc").alias(doc)).agg(F.collect_set(F.struct("no_id", "id", "start", "stop")).alias(lost))

    @F.pandas_udf("struct<text string, n_words long, n_removed long>")
    def without(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for body, spans in zip(texts, gone, strict=True):
            words = body.encode().split()
            keep = np.ones(len(words), bool)
            for start, stop in [] if spans is None else spans:
                keep[start:stop] = False
            kept = words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k]
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    def own_spans(spans: Column) -> Column:
        mine = F.filter(spans, lambda s: (s["id"] == known_id) & (s["no_id"] == no_id))
        return F.transform(mine, lambda s: F.array(s["start"], s["stop"]))

    done = keyed.join(ranges(), doc, "left").withColumn(lost, without(F.col(text), own_spans(F.col(lost))))
    out = [F.col(lost)["text"].alias(c) if c == text_col else col(c) for c in docs.columns]
    if counts_col:
        out.append(F.struct(F.col(lost)["n_words"], F.col(lost)["n_removed"]).alias(counts_col))
    return done.select(*out)
