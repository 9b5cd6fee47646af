"""Size-checked use of small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.config import LOOKUP_ROW_LIMIT


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when `df` has at most `limit` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a lookup proven to hold at most `limit` rows.

    Larger inputs are returned unhinted, so the planner falls back to a
    shuffled join.
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def collect_lookup(df: DataFrame, order_by, limit: int = LOOKUP_ROW_LIMIT):
    """Rows of a small lookup, in order, or None when it exceeds `limit` rows."""
    rows = df.orderBy(order_by).limit(limit + 1).collect()
    return rows if len(rows) <= limit else None
