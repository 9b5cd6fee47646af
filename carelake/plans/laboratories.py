"""Results of all laboratories together: comparable units, and suspicious sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import strip_ws
from carelake.operators.lookup import bounded_broadcast
from carelake.plans import cleaning
from carelake.sources import sinks

CONVERTED, QUARANTINE = "converted", "quarantine"
HARMONISED_COLUMNS = ("source", "record_id", "patient_id", "test_name", "collection_date", "value", "unit")
_STORED = ("reported_value", "reported_unit", "outcome")


def all_lab_results(labs: DataFrame, referral_raw: DataFrame) -> DataFrame:
    """Cleaned results of the own laboratory and of the referral laboratories, with
    their source; referral results follow the same cleaning rules."""
    referral = cleaning.clean_labs(referral_raw.withColumnRenamed("referral_result_id", "lab_result_id").withColumns(
        {"lab_result_id": F.col("lab_result_id").cast("string"), "ordering_physician": F.lit(None).cast("string")}))
    return labs.select(F.lit("lab_results").alias("source"), *cleaning.LAB_COLUMNS).unionByName(
        referral.select(F.lit("referral_labs").alias("source"), *cleaning.LAB_COLUMNS))


def _spelling(unit):
    return F.lower(strip_ws(F.col(unit)))


def harmonised_labs(results: DataFrame, lab_ranges: DataFrame, conversions: DataFrame) -> DataFrame:
    """Every result in its test's reference unit.

    Units are compared without regard to case and outer white space.  A result whose
    test has no reference unit, or whose own unit is missing or unknown, has no value.
    Adds reported_value, reported_unit and outcome (converted or quarantine).
    """
    targets = bounded_broadcast(lab_ranges.select("test_name", F.col("unit").alias("target")))
    rules = bounded_broadcast(conversions.select("test_name", "from_unit", "factor", "shift"))
    v = F.col("test_value")
    value = F.when(_spelling("test_unit") == _spelling("target"), v).when(
        F.col("target").isNotNull() & (_spelling("test_unit") == _spelling("from_unit")), v * F.col("factor") + F.col("shift"))
    return (results.where(v.isNotNull()).join(targets, "test_name", "left").join(rules, "test_name", "left")
            .withColumn("value", value).select(
                "source", F.col("lab_result_id").alias("record_id"), "patient_id", "test_name", "collection_date", "value",
                F.when(F.col("value").isNotNull(), F.col("target")).alias("unit"), v.alias("reported_value"),
                F.col("test_unit").alias("reported_unit"),
                F.when(F.col("value").isNotNull(), CONVERTED).otherwise(QUARANTINE).alias("outcome")))


def write_harmonised(harmonised: DataFrame, path: str) -> DataFrame:
    """Writes both outcomes in one pass, as tables `outcome=converted` and
    `outcome=quarantine` under `path`; returns all results as stored."""
    sinks.write_table(harmonised, path, partition_by="outcome")
    return sinks.read_table(harmonised.sparkSession, path, harmonised.schema, "outcome")


def lab_critical_rates(results: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Share of results outside the critical range, per test and site.

    Values are judged as reported, so a site that reports in another unit stands out.
    Only tests with both critical bounds take part.
    """
    bounds = bounded_broadcast(lab_ranges.select("test_name", "critical_low_v", "critical_high_v").dropna())
    v = F.col("test_value")
    outside = (v < F.col("critical_low_v")) | (v > F.col("critical_high_v"))
    rates = results.where(v.isNotNull()).join(bounds, "test_name").groupBy("test_name", _spelling("site_name").alias("site")).agg(
        F.count("*").alias("results"), F.count_if(outside).alias("critical"))
    return rates.withColumn("critical_share", F.col("critical") / F.col("results"))
