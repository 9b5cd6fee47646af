"""Keep-first deduplication by record key, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources.tables import ARRIVAL


def keep_first(df: DataFrame, key: str, order: str = ARRIVAL) -> DataFrame:
    """Keep, per value of `key` (null counting as one value), the row with the
    smallest `order` and drop the rest.

    One scan and one shuffle: Spark trims each key to its first row before the
    shuffle, so a key repeated on a large share of the rows stays small.
    """
    place = "_place"
    first = Window.partitionBy(key).orderBy(order)
    return df.withColumn(place, F.row_number().over(first)).where(F.col(place) == 1).drop(place)
