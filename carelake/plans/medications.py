"""Medication exposure and census."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.dates import as_of_lit
from carelake.plans.anomalies import active_orders


def medication_exposure_days(medications: DataFrame, as_of=None) -> DataFrame:
    """Distinct calendar days covered by active orders per patient and drug.

    An order covers start..end inclusive (an open end runs to `as_of`; an
    order ending before it starts covers nothing).  Orders are first reduced
    to one row per (patient, drug, start day) holding the latest end, so each
    group's ordered scan runs over at most one row per calendar day however
    many orders it has; each day-row then adds the days past the latest end
    seen so far.
    """
    base = active_orders(medications).where(F.col("start_date").isNotNull()).select(
        "patient_id", "medication_name", "start_date",
        F.coalesce("end_date", as_of_lit(as_of)).alias("_end"))
    covering = F.col("_end") >= F.col("start_date")
    per_day = base.groupBy("patient_id", "medication_name", "start_date").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.max(F.when(covering, F.col("_end"))).alias("_end"))
    w = Window.partitionBy("patient_id", "medication_name").orderBy("start_date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    scanned = per_day.withColumn("_prev", F.max("_end").over(w))
    first_new = F.when(F.col("_prev").isNull(), F.col("start_date")).otherwise(
        F.greatest(F.col("start_date"), F.date_add(F.col("_prev"), 1)))
    new_days = F.when(F.col("_end").isNotNull() & (F.col("_end") >= first_new),
                      F.datediff(F.col("_end"), first_new) + 1).otherwise(F.lit(0))
    return scanned.groupBy("patient_id", "medication_name").agg(
        F.sum("_orders").cast("long").alias("orders"),
        F.sum(new_days).cast("long").alias("covered_days"),
        F.min("start_date").alias("first_start"),
        F.max("_end").alias("last_end"))


def active_medication_census(medications: DataFrame, as_of=None) -> DataFrame:
    """Per drug, active orders current on `as_of` and their distinct patients."""
    d = as_of_lit(as_of)
    current = active_orders(medications).where(
        F.col("start_date").isNotNull() & (F.col("start_date") <= d)
        & (F.col("end_date").isNull() | (F.col("end_date") >= d)))
    return current.groupBy("medication_name").agg(
        F.count(F.lit(1)).alias("current_orders"),
        F.count_distinct("patient_id").alias("patients"))
