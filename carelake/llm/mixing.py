"""Mixing sources to target token weights by entropy balancing.

Each document gets a rate: how often the mix repeats it, 0 to a cap.  Among all
rates whose tokens add up to each source's target, the chosen ones stay closest, in
relative entropy, to one copy of everything, while short and long documents keep
about the share of all tokens that they have in the corpus.  Newton iterations find
them through the convex dual: one unknown per source and one per length band tilt the
rates exponentially.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.columns import col
from carelake.session import shared_dir

CAP = 3
_ITERATIONS = 60
_LENGTH_BANDS = 24  # band k has the documents of 2^k - 1 to 2^(k+1) - 2 tokens
_LENGTH_SLACK = 0.05  # how far a band may leave its share, per unit of its tilt
_PASSES = 8
_BINS = 512
_SENT_SOURCES = 20_000


def share_targets(totals: dict[str | None, int], weights: dict[str | None, float], cap: float = CAP) -> dict[str | None, float]:
    """Splits all tokens among the sources by weight, none above `cap` times its own.

    What a full source cannot take is shared out again by weight.
    """
    targets: dict[str | None, float] = {}
    left, free = float(sum(totals.values())), dict(totals)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = [s for s, n in free.items() if unit * weights[s] >= cap * n]
        if not full:
            return targets | {s: unit * weights[s] for s in free}
        for s in full:
            targets[s] = float(cap * free.pop(s))
            left -= targets[s]
    return targets


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back, so that they are fixed."""
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _per_source(rows: list[tuple], schema: str, spark: SparkSession) -> DataFrame:
    """A table with one row per source, sent to every executor while it is small."""
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= _SENT_SOURCES else df


def length_band(size: Column) -> Column:
    return F.least(F.floor(F.log2(size + 1)), F.lit(_LENGTH_BANDS - 1)).cast("int")


def balance(sizes: DataFrame, targets: dict[str | None, float], cap: float = CAP) -> tuple[dict[str | None, float], list[float]]:
    """Solves the dual over rows (source, size): a level per source and a tilt per length band.

    Every source's tokens meet its target.  The bands give way where they cannot all
    keep their share, so there is always a solution.  Each iteration is one aggregate
    over (source, band) sums; a row per source reaches the driver.
    """
    spark = sizes.sparkSession
    cells = stored(sizes.groupBy("source", length_band(F.col("size")).alias("band")).agg(F.sum("size").alias("tokens")), "mixing-cells")
    levels = {s: 0.0 for s in targets}
    tilts = np.zeros(_LENGTH_BANDS)
    shares = None
    for _ in range(_ITERATIONS):
        duals = _per_source(list(levels.items()), "goal string, level double", spark)
        rate = document_rate(F.col("band"), F.col("level"), tilts, cap)
        own = F.struct("band", "tokens", (F.col("tokens") * rate).alias("taken"), (F.col("tokens") * rate * (1 - rate / cap)).alias("slope"))
        found = (cells.join(duals, F.col("source").eqNullSafe(F.col("goal"))).groupBy("source")
                 .agg(F.collect_list(own).alias("bands")).collect())
        sources = [r["source"] for r in found]
        tokens, taken, slope = np.zeros((3, len(found), _LENGTH_BANDS))
        for i, r in enumerate(found):
            for c in r["bands"]:
                tokens[i, c["band"]], taken[i, c["band"]], slope[i, c["band"]] = c["tokens"], c["taken"], c["slope"]
        wanted, total = np.array([targets[s] for s in sources]), tokens.sum()
        if shares is None:
            shares = tokens.sum(axis=0)
            # Sources without words or with a target at the end of the range need no search.
            full = wanted >= cap * tokens.sum(axis=1) * (1 - 1e-9)
            for s in np.flatnonzero(full & (wanted > 0)):
                levels[sources[s]] = 40.0
            free = ~full
            if full.any():
                continue
        gap = np.where(free, taken.sum(axis=1) - wanted, 0)
        band_gap = taken.sum(axis=0) - shares + _LENGTH_SLACK * shares * tilts
        if np.all(np.abs(gap) <= 1e-6 * wanted) and np.all(np.abs(band_gap) <= 1e-6 * total):
            break
        # Each source's own unknown is eliminated, which leaves one equation per band.
        slope_of = np.where(free, slope.sum(axis=1) + 1e-9 * tokens.sum(axis=1), 1)
        shared = np.where(free[:, None], slope, 0)
        matrix = np.diag(slope.sum(axis=0) + _LENGTH_SLACK * shares + 1e-9 * total) - (shared.T / slope_of) @ shared
        tilt_step = np.linalg.solve(matrix, shared.T @ (gap / slope_of) - band_gap)
        level_step = np.where(free, -(gap + shared @ tilt_step) / slope_of, 0)
        damping = float(min(1.0, 2.0 / max(np.abs(tilt_step).max(), np.abs(level_step).max())))  # far from the solution
        tilts = tilts + damping * tilt_step
        levels |= {s: levels[s] + damping * float(d) for s, d in zip(sources, level_step)}
    return levels, tilts.tolist()


def document_rate(band: Column, level: Column, tilts: Sequence[float], cap: float = CAP) -> Column:
    """Copies of a document, from its length band and its source's level; 1 where both are 0."""
    return cap / (1 + (cap - 1) * F.exp(-level - F.get(F.lit([float(t) for t in tilts]), band)))


def _uniform(row: Column, i: Column | int) -> Column:
    """A number in [0, 1) that depends on the row's hash and i alone."""
    return F.shiftrightunsigned(F.xxhash64(row, F.lit(i) if isinstance(i, int) else i), 11) / F.lit(float(1 << 53))


def _turn(row: Column, rate: Column, i: int) -> Column:
    """When a document's turn for one more copy comes in pass i; null for a whole rate."""
    return F.try_divide(_uniform(row, i), rate - F.floor(rate)) if i == 0 else _uniform(row, i)


def _chosen(row: Column, size: Column, rate: Column, passes: Column, upto: int) -> Column:
    """True where one of the first passes gave the document its extra copy."""
    hit = F.lit(False)
    for i in range(upto):
        p = F.get(passes, F.lit(i))
        hit = hit | F.coalesce((size <= p["limit"]) & (_turn(row, rate, i) < p["until"]), F.lit(False))
    return hit & (rate > F.floor(rate))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), size_col: str = "size",
                source_col: str = "source", cap: int = CAP, mix_col: str = "mix") -> DataFrame:
    """Adds a struct (source_size, target, copies) to every document.

    Sources in code-point order, null last, take the weights in turn and share
    as many tokens as the corpus has; `size_col` holds each document's tokens.
    Null sizes count as 0.  Rows that are equal in every column share their fate,
    and reruns agree.  An empty table stays empty.

    Rounding gives each document the whole part of its rate and some of them one
    copy more.  A hash sets their turns; the first pass fills a source up to the
    last turn that fits, later ones fill the gap with documents that fit it.  The
    outcome is a rule per source, so no document is shuffled.  One row per source
    passes through the driver.
    """
    spark = docs.sparkSession
    size = F.coalesce(col(size_col), F.lit(0)).cast("long")
    row = F.xxhash64(*[col(c) for c in docs.columns])
    compact = stored(docs.select(row.alias("row"), col(source_col).cast("string").alias("source"), size.alias("size")), "mixing")
    totals = {r["source"]: r["size"] for r in compact.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    ranked = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = share_targets(totals, {s: weights[i % len(weights)] for i, s in enumerate(ranked)}, cap)
    levels, tilts = balance(compact, targets, cap) if totals else ({}, [])
    passes: dict[str | None, list[tuple[float, float]]] = {s: [] for s in totals}

    def goals() -> DataFrame:
        return _per_source([(s, totals[s], targets[s], levels[s], passes[s]) for s in totals],
                           "goal string, source_size long, target double, level double, "
                           "passes array<struct<limit: double, until: double>>", spark)

    def with_goals(df: DataFrame, source: Column, size: Column) -> DataFrame:
        rate = document_rate(length_band(size), F.col("level"), tilts or [0.0], cap)
        # Rates a hair below a whole number are that number.
        return df.join(goals(), source.eqNullSafe(F.col("goal")), "left").withColumn(
            "rate", F.when(F.abs(rate - F.round(rate)) < 1e-9, F.round(rate)).otherwise(rate))

    taken = with_goals(compact, F.col("source"), F.col("size")).groupBy("source").agg(
        F.sum(F.col("size") * F.floor("rate")).alias("taken")).collect()
    gaps = {r["source"]: targets[r["source"]] - r["taken"] for r in taken}
    for i in range(_PASSES):
        for s in totals:
            passes[s].append((float("inf") if i == 0 else gaps[s], 0.0))
        turn = F.floor(_turn(F.col("row"), F.col("rate"), i) * (_BINS // 2 if i == 0 else _BINS))
        waiting = (with_goals(compact, F.col("source"), F.col("size"))
                   .where((F.col("rate") > F.floor("rate")) & (F.col("size") > 0)
                          & (F.col("size") <= F.get("passes", F.lit(i))["limit"])
                          & ~_chosen(F.col("row"), F.col("size"), F.col("rate"), F.col("passes"), i))
                   .withColumn("turn", turn).where(F.col("turn") < _BINS)
                   .groupBy("source", "turn").agg(F.sum("size").alias("size")))
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("turn"))
        gap = _per_source([(s, float(g)) for s, g in gaps.items()], "goal string, gap double", spark)
        filled = (waiting.withColumn("size", so_far).join(gap, F.col("source").eqNullSafe(F.col("goal")))
                  .where(F.col("size") <= F.col("gap")).groupBy("source")
                  .agg(F.max("turn").alias("turn"), F.max("size").alias("size")).collect())
        for r in filled:
            s = r["source"]
            passes[s][i] = (passes[s][i][0], (r["turn"] + 1) / (_BINS // 2 if i == 0 else _BINS))
            gaps[s] -= r["size"]
        if not filled:
            break
    packed = docs.select(F.struct(*[col(c) for c in docs.columns]).alias("doc"), row.alias("row"),
                         col(source_col).cast("string").alias("source"), size.alias("size"))
    extra = _chosen(F.col("row"), F.col("size"), F.col("rate"), F.col("passes"), _PASSES)
    mix = F.struct("source_size", "target", (F.floor("rate") + extra.cast("long")).cast("int").alias("copies"))
    return with_goals(packed, F.col("source"), F.col("size")).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c != mix_col], mix.alias(mix_col))
