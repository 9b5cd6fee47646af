"""Stable shards for a growing corpus, by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.columns import col, free_name

# Jumps tried before the slower path that covers every case; a key makes about
# ln(shards) jumps.
_USUAL_JUMPS = 48
_ROWS_PER_BLOCK = 1 << 14


def jump_hash(key: Column, n_shards: int) -> Column:
    """The key's shard in 0 .. n_shards - 1.

    The key jumps to ever higher shards; each landing place depends on the key
    and the jump's number alone.  With one more shard a key therefore either
    stays or moves into the new shard, and 1 / (n + 1) of the keys move.  A null
    key hashes like any other value.
    """
    def jump(state: Column, i: Column) -> Column:
        # 32 random bits in (0, 1]; the next place is (place + 1) / that number.
        r = (F.shiftrightunsigned(F.xxhash64(key, i.cast("int")), 32) + 1) / F.lit(float(1 << 32))
        landed = F.floor(F.least((state["next"] + 1) / r, F.lit(float(1 << 40)))).cast("long")
        return F.when(state["next"] >= n_shards, state).otherwise(
            F.struct(state["next"].alias("at"), landed.alias("next")))

    def jumps(start: Column, first: int, last: int) -> Column:
        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), start, jump)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    usual = jumps(start, 1, min(_USUAL_JUMPS, n_shards))
    if n_shards > _USUAL_JUMPS:
        usual = F.transform(F.array(usual), lambda s: F.when(s["next"] >= n_shards, s).otherwise(
            jumps(s, _USUAL_JUMPS + 1, n_shards)))[0]
    return usual["at"].cast("int")


def assign_shards(docs: DataFrame, key_col: str, n_shards: int, shard_col: str = "shard",
                  slot_col: str | None = None) -> DataFrame:
    """Adds each row's shard and, on request, its place in it, gapless from 0.

    Rows with equal keys, nulls among them, share a shard.  Slots follow a hash
    of the whole row, so that reruns agree; exact repeats of a row are
    interchangeable.  Numbering runs in blocks of a shard whose sizes are then
    added up, so no task orders a whole shard.
    """
    placed = docs.withColumn(shard_col, jump_hash(col(key_col), n_shards))
    if slot_col is None:
        return placed
    order, block, offset, size = (free_name(n, placed) for n in ("order", "block", "offset", "size"))
    n_blocks = max(1, docs.count() // (n_shards * _ROWS_PER_BLOCK))
    placed = (placed.withColumn(order, F.xxhash64(*[col(c) for c in docs.columns]))
              .withColumn(block, F.pmod(F.col(order), F.lit(n_blocks))))
    before = Window.partitionBy(shard_col).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(shard_col, block).agg(F.count("*").alias(size))
               .select(shard_col, block, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(offset)))
    inside = Window.partitionBy(shard_col, block).orderBy(order)
    return (placed.withColumn(slot_col, F.row_number().over(inside).cast("long") - 1)
            .join(offsets, [shard_col, block])
            .withColumn(slot_col, F.col(slot_col) + F.col(offset))
            .select(*[col(c) for c in docs.columns if c not in (shard_col, slot_col)], shard_col, slot_col))
