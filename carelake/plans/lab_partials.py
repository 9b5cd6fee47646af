"""Lab statistics of a growing lab table, without reading all of it again.

A refined lab table consists of loads, which are never rewritten.  Each load leaves
two small tables beside it:

* how often each value of each test occurs in it, and
* the trends, as of that load, of the patients who have results in it.

Counts of different loads add up, and a patient's latest trend replaces earlier
ones.  So the statistics after a merge cost one read of the new load, plus the
trended tests of the patients it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.config import TREND_TESTS
from carelake.plans import analytics, lake
from carelake.session import new_work_path
from carelake.sources import sinks

_COUNT_SCHEMA = "test_name string, value double, n bigint"


def load_rows(spark: SparkSession, refined_path: str, load: str) -> DataFrame:
    """The lab results of one load."""
    return sinks.read_table(spark, f"{refined_path}/load={load}", lake.LAB_SCHEMA, "test_name")


def _count_values(spark: SparkSession, refined_path: str) -> str:
    """Counts the values of loads not counted yet; returns where the counts are."""
    path = f"{refined_path}/_value_counts"
    for load in sorted(lake.stored_loads(spark, refined_path) - lake.stored_loads(spark, path)):
        values = load_rows(spark, refined_path, load).where("test_name is not null and test_value is not null")
        sinks.write_table(values.groupBy("test_name", F.col("test_value").alias("value")).agg(F.count("*").alias("n")),
                          f"{path}/load={load}")
    return path


def _trend_patients(spark: SparkSession, refined_path: str) -> str:
    """Works out the trends of patients with results in loads not looked at yet.

    Loads are taken in order, each with the results stored up to it, so a run that was
    cut off can be repeated.
    """
    path = f"{refined_path}/_trends"
    for load in sorted(lake.stored_loads(spark, refined_path) - lake.stored_loads(spark, path)):
        seen = load_rows(spark, refined_path, load).where(F.col("test_name").isin(*TREND_TESTS)).select("patient_id").distinct()
        until = sinks.read_table(spark, refined_path, f"{lake.LAB_SCHEMA}, load string", "test_name").where(F.col("load") <= load)
        histories = until.where(F.col("test_name").isin(*TREND_TESTS)).join(seen, "patient_id", "left_semi")
        sinks.write_table(analytics.lab_trends(histories), f"{path}/load={load}")
    return path


def refreshed_lab_statistics(spark: SparkSession, refined_path: str, lab_ranges: DataFrame) -> DataFrame:
    """`lab_statistics` of a refined lab table that batches are merged into.

    The first call reads the whole table, later ones only what was merged since.
    """
    refined_path = refined_path.rstrip("/")
    counts = spark.read.schema(_COUNT_SCHEMA).parquet(_count_values(spark, refined_path))
    merged = new_work_path(spark, "value-counts")
    sinks.write_table(counts.groupBy("test_name", "value").agg(F.sum("n").alias("n")), merged)
    trends = spark.read.schema("patient_id string, test_name string, trend string, load string").parquet(
        _trend_patients(spark, refined_path))
    latest = trends.groupBy("patient_id", "test_name").agg(F.max_by("trend", "load").alias("trend"))
    return analytics.lab_statistics_from_counts(spark.read.schema(_COUNT_SCHEMA).parquet(merged), lab_ranges, latest)
