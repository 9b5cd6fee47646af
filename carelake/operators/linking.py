"""Existence joins between fact tables and the patient dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_keys(dim: DataFrame, key: str = "patient_id") -> DataFrame:
    """Distinct non-null keys of a dimension, with a marker column."""
    return (dim.select(key).where(F.col(key).isNotNull()).distinct()
            .withColumn("_known", F.lit(True)))


def flag_orphans(facts: DataFrame, dim: DataFrame, key: str = "patient_id",
                 flag: str = "orphan_record") -> DataFrame:
    """Add `flag`: true when the fact's key is null or absent from `dim`.

    The join is against the dimension's distinct keys, so no fact row is
    dropped or repeated.  A hot key on the fact side is split by adaptive
    execution's skew handling; a small key set is broadcast at run time.
    """
    marked = facts.join(known_keys(dim, key), on=key, how="left")
    return marked.withColumn(flag, F.col("_known").isNull()).drop("_known")
