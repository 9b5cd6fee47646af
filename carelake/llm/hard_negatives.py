"""Hard negatives of embeddings, found exactly with an inverted multi-index.

A vector is cut into two halves, each with its own codebook, and a pair of codes
names a cell.  No member of a cell can score more against an anchor than the two
halves' bounds together: centre times anchor, plus the code's radius times the
anchor's length.  A heap visits cells by that bound, best first, and stops as soon
as no cell left can change the answer.

Vectors are dealt into blocks of bounded size, each with an index of its own, so no
cell, label or repeated vector lands in one task.  Anchors come in batches of bounded
size; each batch visits every block, and the best rows of all blocks are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.columns import col
from carelake.llm.mixing import stored

BLOCK_ROWS = 8_192
BATCH_ANCHORS = 2_048
SAMPLE_ROWS = 4_096
CODES = 8
_AT_ONCE = 512  # rows scored together
_EXACT = 1 << 53


def learn_codebooks(vectors: np.ndarray, codes: int = CODES, passes: int = 8) -> list[np.ndarray]:
    """The centres of each half, by k-means."""
    books = []
    for part in np.array_split(vectors.astype(float), 2, axis=1):
        centres = np.unique(part, axis=0)
        centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)]
        for _ in range(passes):
            nearest = _nearest(part, centres)
            centres = np.array([part[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        books.append(centres)
    return books


def _nearest(part: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * part @ centres.T).argmin(axis=1)


class MultiIndex:
    """Rows sorted by cell, with what bounds their scores."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        parts = np.array_split(vectors.astype(float), 2, axis=1)
        codes = [_nearest(part, centres) for part, centres in zip(parts, books)]
        order = np.lexsort((codes[1], codes[0]))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self._floats = self.vectors.astype(float)
        self._largest = np.abs(self._floats).max(initial=0)
        self.books = books
        self.radii = [np.array([np.linalg.norm(part[code == i] - c, axis=1).max(initial=0) for i, c in enumerate(centres)])
                      for part, centres, code in zip(parts, books, codes)]
        cell = codes[0][order] * len(books[1]) + codes[1][order]
        self.starts = np.searchsorted(cell, np.arange(len(books[0]) * len(books[1]) + 1))

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact integer inner products."""
        if self._largest * np.abs(anchor.astype(float)).sum() < _EXACT:
            return (self._floats[rows] @ anchor.astype(float)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows and their scores, cell by cell, and a bound on the scores of all rows left."""
        halves = []
        for part, centres, radii in zip(np.array_split(anchor.astype(float), 2), self.books, self.radii):
            length = np.linalg.norm(part)
            bound = centres @ part + radii * length
            bound += 1e-9 * ((np.linalg.norm(centres, axis=1) + radii) * length + 1)  # rounding must not cut a row off
            order = np.argsort(-bound)
            halves.append((order, bound[order]))
        (first, high), (second, low) = halves
        heap = [(-(high[0] + low[0]), 0, 0)]
        batch: list[np.ndarray] = []
        waiting = 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(low):
                heapq.heappush(heap, (-(high[i] + low[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(high):
                heapq.heappush(heap, (-(high[i + 1] + low[0]), i + 1, 0))
            cell = first[i] * len(low) + second[j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                batch.append(np.arange(start, end))
                waiting += end - start
            if batch and (waiting >= _AT_ONCE or not heap):
                rows = np.concatenate(batch)
                yield rows, self.scores(anchor, rows), -heap[0][0] if heap else -np.inf
                batch, waiting = [], 0


def best_positives(index: MultiIndex, anchor_id: int, label: int, anchor: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The `count` highest (score, id) of the anchor's label, ties by smaller id."""
    best: list[tuple[int, int]] = []
    for rows, scores, bound in index.visit(anchor):
        fits = (index.labels[rows] == label) & (index.ids[rows] != anchor_id)
        best = sorted(best + list(zip((-scores[fits]).tolist(), index.ids[rows][fits].tolist())))[:count]
        if len(best) == count and bound < -best[-1][0]:
            break
    return [(-s, i) for s, i in best]


def best_negatives(index: MultiIndex, label: int, anchor: np.ndarray, tops: list[int], percent: int, count: int) -> list[list[tuple[int, int]]]:
    """For each top score, the `count` highest rows of other labels from `percent` of it up to it."""
    best: list[list[tuple[int, int]]] = [[] for _ in tops]
    least = [-(-percent * top // 100) for top in tops]  # rounded up; a hundred times a score may not fit 64 bits
    open_windows = {k for k, top in enumerate(tops) if top >= 0}
    for rows, scores, bound in index.visit(anchor):
        other = index.labels[rows] != label
        ids, found = index.ids[rows][other], scores[other]
        for k in list(open_windows):
            fits = (found <= tops[k]) & (found >= least[k])
            best[k] = sorted(best[k] + list(zip((-found[fits]).tolist(), ids[fits].tolist())))[:count]
            # Certified: rows left are below the window or below all that were found.
            if bound < least[k] or (len(best[k]) == count and bound < -best[k][-1][0]):
                open_windows.discard(k)
        if not open_windows:
            break
    return [[(-s, i) for s, i in window] for window in best]


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(values), width), dtype=np.int64)
    for i, v in enumerate(values):
        out[i, :len(v)] = v
    return out


def _search(books: list[np.ndarray], width: int, answer: Callable[[MultiIndex, pd.DataFrame, np.ndarray], pd.DataFrame]):
    """A function of one block's anchors and rows."""
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        index = MultiIndex(rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), _matrix(rows["vector"], width), books)
        return answer(index, anchors, _matrix(anchors["vector"], width))
    return run


def mine_hard_negatives(embeddings: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For every anchor and each of its nearest rows of its own label, rows of other
    labels that score almost as high: from `percent` percent of the positive's score up to it.

    `anchors` has rows of `embeddings`.  Components are multiplied by `scale` and
    rounded down; scores are inner products of these whole numbers and must fit 64
    bits.  Higher scores come first, ties by smaller id.  Results are exact.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows without id or label, or with a vector that is null or has
    null, infinite or NaN components, take no part; a shorter vector counts as ending
    in zeros.  A positive with a negative score has no negatives.  An empty table gives
    an empty result.  Codebooks are learnt from `SAMPLE_ROWS` rows and affect speed only.
    """
    spark = embeddings.sparkSession

    def whole(df: DataFrame) -> DataFrame:
        x = F.transform(col(vector_col), lambda v: v.cast("double"))
        sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return df.where(col(id_col).isNotNull() & col(label_col).isNotNull() & sound).select(
            col(id_col).cast("long").alias("id"), col(label_col).cast("long").alias("label"),
            F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))

    rows = stored(whole(embeddings), "vectors")
    asked = stored(whole(anchors), "anchors")
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n:
        return spark.createDataFrame([], schema)
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toPandas()
    width = max(width, 2)
    books = learn_codebooks(_matrix(sample["vector"], width))
    blocks, batches = -(-n // BLOCK_ROWS), max(1, -(-asked.count() // BATCH_ANCHORS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Each row in one part of its own table, for every part of the other one."""
        # Both tables need keys of one type: an int and an equal long go to different partitions, so their groups would not meet.
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        return df.withColumn(own, part).withColumn(other, F.explode(F.lit(list(range(copies))).cast("array<int>")))

    def search(queries: DataFrame, answer: Callable, schema: str) -> DataFrame:
        a = dealt(queries, "batch", batches, "block", blocks).groupBy("batch", "block")
        b = dealt(rows, "block", blocks, "batch", batches).groupBy("batch", "block")
        return a.cogroup(b).applyInPandas(_search(books, width, answer), schema)

    def nearest(index: MultiIndex, queries: pd.DataFrame, vectors: np.ndarray) -> pd.DataFrame:
        found = [(a, i, s) for a, label, v in zip(queries["id"], queries["label"], vectors)
                 for s, i in best_positives(index, a, label, v, positives)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    near = search(asked, nearest, "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = stored(near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives).drop("place"), "positives")

    def confusable(index: MultiIndex, queries: pd.DataFrame, vectors: np.ndarray) -> pd.DataFrame:
        found = []
        for a, label, tops, v in zip(queries["id"], queries["label"], queries["tops"], vectors):
            tops = [int(t) for t in tops]
            for top, window in zip(tops, best_negatives(index, label, v, tops, percent, negatives)):
                found += [(a, top, i, s) for s, i in window]
        return pd.DataFrame(found, columns=["anchor_id", "positive_score", "negative_id", "negative_score"])

    tops = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("tops"))
    windows = search(asked.join(tops, "id"), confusable,
                     "anchor_id long, positive_score long, negative_id long, negative_score long")
    first = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    windows = windows.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    return near.join(windows, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
