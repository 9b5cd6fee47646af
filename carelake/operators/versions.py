"""Version chains: which rows of a keyed history changed something."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.ranking import group_rank
from carelake.sources.tables import ARRIVAL

# Rows of a file that are compared in one go; splits the history of a hot key.
_ROWS_PER_STRETCH = 100_000


def version_chain(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keeps, per key and in arrival order, the rows that differ from the row before.

    Adds version (from 1), is_current (the last one) and changed_columns, the sorted
    names of the `columns` that differ from the version before; null equals null.

    A key's rows are compared within stretches of a file.  The last row of each
    stretch is handed to the next one, so no task needs the whole history of a key.
    """
    stretch = F.struct(F.col(ARRIVAL)["file"], F.col(ARRIVAL)["block"], F.floor(F.col(ARRIVAL)["pos"] / _ROWS_PER_STRETCH))
    rows = df.withColumn("_stretch", stretch).withColumn("_row", F.struct(*columns))
    within = Window.partitionBy(*keys, "_stretch").orderBy(ARRIVAL)
    between = Window.partitionBy(*keys).orderBy("_stretch")
    ends = (rows.groupBy(*keys, "_stretch").agg(F.max_by("_row", ARRIVAL).alias("_end"))
            .withColumn("_handed", F.lag("_end").over(between)).where("_handed is not null")
            .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_stretch").alias("_s"), "_handed"))
    same = F.col("_stretch") == F.col("_s")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    linked = (rows.withColumn("_before", F.lag("_row").over(within)).join(ends, same, "left")
              .withColumn("_before", F.coalesce("_before", "_handed")))
    differs = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in sorted(columns)]
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    kept = linked.withColumn("changed_columns", changed).where(F.col("_before").isNull() | (F.size("changed_columns") > 0))
    kept = kept.select(*df.columns, "_stretch", "changed_columns")
    numbered = group_rank(kept, keys, "_stretch", [F.col(ARRIVAL)], out="version")
    last = kept.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count("*").alias("_n"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return numbered.join(last, same).select(
        *df.columns, (F.col("version") + 1).cast("int").alias("version"),
        (F.col("version") + 1 == F.col("_n")).alias("is_current"), "changed_columns")
