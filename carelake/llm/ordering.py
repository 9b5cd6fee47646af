"""Looking at the next row of a table too large to sort in one task."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.columns import col, free_name

_ROWS_PER_BLOCK = 2_000


def with_next(df: DataFrame, order_col: str, value: Column, next_col: str) -> DataFrame:
    """Adds `value` of the next row by `order_col`; the last row gets the first's.

    Nulls come first; rows with equal keys are ordered by a hash of the value.  A
    lone row is its own successor.

    Quantiles of the key bound blocks of neighbouring rows, each sorted on its
    own.  A bound is a key of the table, so its rows open a block; they also go
    to the end of the block before, which therefore needs nothing else.
    """
    key, block, tie, guest = (free_name(n, df) for n in ("key", "block", "tie", "guest"))
    n_blocks = max(1, df.count() // _ROWS_PER_BLOCK)
    cuts = [i / n_blocks for i in range(n_blocks)]
    found = df.select(F.percentile_approx(col(order_col), cuts, 100 * n_blocks)).first()[0] or []
    bounds = sorted(set(found[1:]))
    # Two levels of bounds, so that a row is compared with few of them.
    step = isqrt(len(bounds)) + 1
    groups = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    kind = df.schema[order_col].dataType
    keyed = df.withColumn(key, col(order_col))
    if groups:
        firsts = F.lit([g[0] for g in groups]).cast(f"array<{kind.simpleString()}>")
        levels = F.array(*[F.lit(g).cast(f"array<{kind.simpleString()}>") for g in groups])
        group = F.size(F.filter(firsts, lambda b: b <= F.col(key)))
        inside = F.when(group == 0, 0).otherwise(
            (group - 1) * step + F.size(F.filter(F.get(levels, group - 1), lambda b: b <= F.col(key))))
        keyed = keyed.withColumn(block, F.when(F.col(key).isNull(), 0).otherwise(inside))
        opens = F.col(key) == F.get(F.flatten(levels), F.col(block) - 1)
    else:
        keyed, opens = keyed.withColumn(block, F.lit(0)), F.lit(False)
    # The very first row follows the last one.
    lowest = df.agg(F.min(col(order_col)).alias("low"), F.count_if(col(order_col).isNull()).alias("nulls")).first()
    is_first = F.col(key).isNull() if lowest["nulls"] else F.col(key) == F.lit(lowest["low"]).cast(kind)
    places = F.array_compact(F.array(
        F.struct(F.col(block).alias("b"), F.lit(0).alias("g")),
        F.when(opens, F.struct((F.col(block) - 1).alias("b"), F.lit(1).alias("g"))),
        F.when(is_first, F.struct(F.lit(len(bounds)).alias("b"), F.lit(2).alias("g")))))
    spread = (keyed.withColumn(tie, F.xxhash64(value)).withColumn(next_col, value)
              .withColumn(guest, F.explode(places))
              .withColumn(block, F.col(guest)["b"]).withColumn(guest, F.col(guest)["g"]))
    order = Window.partitionBy(block).orderBy(F.col(guest), F.col(key).asc_nulls_first(), F.col(tie))
    return (spread.withColumn(next_col, F.lead(next_col).over(order)).where(F.col(guest) == 0)
            .select(*[col(c) for c in df.columns if c != next_col], next_col))
