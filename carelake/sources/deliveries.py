"""Deliveries whose columns or types changed over time, as one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.tables import ARRIVAL, INTERNAL, scan_parquet

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMBERS = (*_WHOLE, T.FloatType, T.DoubleType, T.DecimalType)
_DAYS = (T.DateType, T.TimestampType, T.TimestampNTZType)


def common_type(kinds: list[T.DataType]) -> T.DataType:
    """The type that holds all values of a column: dates and times meet in a date,
    numbers in a long or double, anything else in text."""
    first = kinds[0]
    if all(k == first for k in kinds):
        return first
    if all(isinstance(k, _WHOLE) for k in kinds):
        return T.LongType()
    if all(isinstance(k, _NUMBERS) for k in kinds):
        return T.DoubleType()
    if all(isinstance(k, _DAYS) for k in kinds):
        return T.DateType()
    return T.StringType()


def _converted(column: Column, kind: T.DataType, to: T.DataType) -> Column:
    if kind == to:
        return column
    # As text, a time is the calendar day it falls on.
    return (column.cast("date") if isinstance(kind, _DAYS) else column).cast(to)


def union_deliveries(deliveries: list[DataFrame]) -> DataFrame:
    """All rows of the deliveries, which follow each other in the order given.

    Columns are matched by name.  One that a delivery lacks is null there, and types
    that differ are reconciled by `common_type`.
    """
    kinds: dict[str, list[T.DataType]] = {}
    for df in deliveries:
        for field in df.schema.fields:
            if field.name not in INTERNAL:
                kinds.setdefault(field.name, []).append(field.dataType)
    common = {name: common_type(found) for name, found in kinds.items()}
    digits = len(str(len(deliveries)))

    def aligned(number: int, df: DataFrame) -> DataFrame:
        place = F.col(ARRIVAL).withField("file", F.concat(F.lit(f"{number:0{digits}d} "), F.col(ARRIVAL)["file"]))
        own = {f.name: f.dataType for f in df.schema.fields}
        columns = [_converted(F.col(f"`{c}`"), own[c], kind).alias(c) if c in own else F.lit(None).cast(kind).alias(c)
                   for c, kind in common.items()]
        return df.select(*columns, place.alias(ARRIVAL), *[c for c in INTERNAL if c != ARRIVAL])
    return reduce(DataFrame.unionByName, [aligned(i, df) for i, df in enumerate(deliveries)])


def read_deliveries(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parquet deliveries in the order of `paths`, each with columns and types of its own."""
    return union_deliveries([scan_parquet(spark, path) for path in paths])
