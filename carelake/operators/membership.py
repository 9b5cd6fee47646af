"""Which stored files may hold a key, told by a small index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each file's keys are marked in a bitmap of this many bits, stored in pages that exist
# only where a bit is set.  A key opens a file in vain once in BITS / keys of that file.
BITS = 1 << 26


def _pages(rows: DataFrame, key: str, by: list[str], name: str) -> DataFrame:
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(BITS))  # null is a key
    return rows.groupBy(*by, F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias(name))


def key_index(rows: DataFrame, key: str, by: list[str]) -> DataFrame:
    """A bitmap of the keys of each file: the columns `by`, which name the file, page and bits."""
    return _pages(rows, key, by, "bits")


def files_with(index: DataFrame, keys: DataFrame, key: str, file: str = "file") -> list[str]:
    """The files that may hold one of the keys; every other file surely holds none."""
    maps = index.join(_pages(keys, key, [], "asked"), "page").select(file, "page", F.explode(F.array("bits", "asked")).alias("map"))
    hits = maps.groupBy(file, "page").agg(F.bitmap_and_agg("map").alias("both")).where(F.bitmap_count("both") > 0)
    return [r[0] for r in hits.select(file).distinct().collect()]
