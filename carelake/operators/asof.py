"""The last reading before an event and the first one after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_readings(events: DataFrame, readings: DataFrame, by: list[str], day: str, value: str, tie: str) -> DataFrame:
    """Adds `before` and `after` to every event: the values of its group's last reading
    on an earlier day and first reading on a later day, however far away.

    Events and readings share the columns `by` and `day`; readings of one day follow
    each other by `tie`, nulls last.  Readings on the event's own day are neither.
    Rows without a day take no part.

    Both tables are put in one order and passed once in each direction, so no reading
    meets an event in a join.  A day's readings are first reduced to its first and last
    one, which leaves a group at most one row per calendar day however often it is read.
    """
    order = F.struct(F.col(tie).isNull(), F.col(tie))
    daily = readings.where(F.col(day).isNotNull() & F.col(value).isNotNull()).groupBy(*by, day).agg(
        F.min_by(value, order).alias("_first"), F.max_by(value, order).alias("_last"))
    others = [c for c in events.columns if c not in (*by, day)]
    at = F.unix_date(F.col(day)).alias("_at")
    line = events.where(F.col(day).isNotNull()).select(*by, day, at, F.lit(True).alias("_event"), *others).unionByName(
        daily.select(*by, day, at, F.lit(False).alias("_event"), "_first", "_last"), allowMissingColumns=True)
    past = Window.partitionBy(*by).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(*by).orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    return line.select("*", F.last("_last", ignorenulls=True).over(past).alias("before"),
                       F.last("_first", ignorenulls=True).over(ahead).alias("after")
                       ).where("_event").select(*events.columns, "before", "after")
