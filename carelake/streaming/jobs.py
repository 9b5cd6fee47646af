"""Streaming lab and medication jobs (foreachBatch merges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import strip_ws
from carelake.plans import anomalies, cleaning
from carelake.plans.anomalies import ANOMALY_COLUMNS
from carelake.plans.lake import LAB_SCHEMA
from carelake.session import new_work_path
from carelake.sources.sinks import read_table, write_table
from carelake.sources.tables import read_lab_ranges, table_path
from carelake.streaming.sources import first_arrivals, parquet_stream, rows_at

ALERT_COLUMNS = ("lab_result_id",) + ANOMALY_COLUMNS
DAILY_COLUMNS = ("test_name", "day", "results", "patients", "critical")
ALERT_SCHEMA = ("lab_result_id string, patient_id string, anomaly_type string, detail string, "
                "severity string")
DAILY_SCHEMA = "test_name string, day date, patient_id string, results bigint, critical bigint"
MEDICATION_SCHEMA = ("medication_id string, patient_id string, medication_name string, "
                     "dosage string, route string, frequency string, start_date date, "
                     "end_date date, prescribing_physician string, status string")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _stored(spark: SparkSession, path: str, schema: str, partition_by: str | None = None) -> DataFrame:
    """A table that batches were written to; empty before the first row arrives."""
    if _read_or_none(spark, path) is None:
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema, partition_by)


class LabIngest:
    """Takes in the first arrivals of each micro-batch of lab results.

    Per batch: clean with the lab rules, then write critical alerts, refined rows
    (partitioned by test name) and partial daily counts, each to the batch's own
    folder.  A batch replayed after a failure replaces its folders, and no batch
    reads what earlier ones stored.
    """

    def __init__(self, spark: SparkSession, out_dir: str, lab_ranges: DataFrame):
        self.spark = spark
        self.refined = f"{out_dir}/refined/lab_results"
        self.alerts = f"{out_dir}/alerts/critical_labs"
        self.daily = f"{out_dir}/daily/lab_counts"
        self.ranges = lab_ranges

    def __call__(self, firsts: DataFrame, batch_id: int) -> None:
        raw = rows_at(firsts, batch_id)
        if raw is None:
            return
        new = cleaning.public(cleaning.clean_labs(raw), cleaning.LAB_COLUMNS).persist()
        alerts = anomalies.critical_lab(new, self.ranges).select(*ALERT_COLUMNS)
        write_table(alerts, f"{self.alerts}/batch={batch_id}")
        write_table(new, f"{self.refined}/batch={batch_id}", partition_by="test_name")
        write_table(partial_daily_counts(new, self.ranges), f"{self.daily}/batch={batch_id}")
        new.unpersist()


def partial_daily_counts(rows: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Results and critical values per test, day and patient, which add up over batches."""
    from carelake.plans.analytics import _outside, _range_bounds
    dated = rows.where(F.col("test_name").isNotNull() & F.col("collection_date").isNotNull())
    return dated.join(_range_bounds(lab_ranges).drop("unit"), "test_name", "left").groupBy(
        "test_name", F.col("collection_date").alias("day"), "patient_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(_outside(F.col("test_value"), "critical_low", "critical_high")).alias("critical"))


def daily_counts(partial: DataFrame) -> DataFrame:
    """Results, distinct patients and critical values per test and day."""
    return partial.groupBy("test_name", "day").agg(
        F.sum("results").alias("results"), F.count_distinct("patient_id").alias("patients"),
        F.sum("critical").alias("critical"))


def run_lab_ingest(spark: SparkSession, source_path: str, ranges: DataFrame, out_dir: str,
                   checkpoint: str, files_per_batch: int | None = None) -> str:
    """Process every available file of the lab stream, then stop."""
    firsts = first_arrivals(parquet_stream(spark, source_path, files_per_batch), "lab_result_id")
    q = (firsts.writeStream.outputMode("update").foreachBatch(LabIngest(spark, out_dir, ranges))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return out_dir


class MedicationIngest:
    """Micro-batch merge of arriving medication orders with overlap alerts.

    First arrivals are written to the batch's folder of the refined table; the
    alerts of every (patient, drug) group that received an order are recomputed
    from the refined table, since a late order can change which orders are
    neighbours.  The full alert set is written as a new version folder (replaced
    if the batch is replayed); the current set is the last version that a pointer
    table lists.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.refined = f"{out_dir}/refined/medications"
        self.alerts = f"{out_dir}/alerts/medication_overlap"

    def __call__(self, firsts: DataFrame, batch_id: int) -> None:
        raw = rows_at(firsts, batch_id)
        if raw is None:
            return
        clean = cleaning.public(cleaning.clean_medications(raw), cleaning.MEDICATION_COLUMNS)
        write_table(clean, f"{self.refined}/batch={batch_id}")
        groups = ["patient_id", "medication_name"]
        refined = self.spark.read.schema(MEDICATION_SCHEMA).parquet(self.refined)
        batch_groups = clean.select(*groups).distinct()
        touched = anomalies.active_orders(refined.join(batch_groups, groups, "left_semi"))
        fresh = anomalies.overlap_pairs(touched).select(
            "patient_id", "medication_name",
            F.lit(anomalies.config.A4[0]).alias("anomaly_type"),
            F.concat(F.col("medication_name"), F.lit(": records "),
                     F.coalesce(F.col("medication_id"), F.lit("None")), F.lit(" and "),
                     F.coalesce(F.col("next_id"), F.lit("None")), F.lit(" overlap")).alias("detail"),
            F.lit(anomalies.config.A4[1]).alias("severity"))
        previous = current_alerts(self.spark, self.alerts, before=batch_id)
        if previous is not None:
            kept = previous.join(batch_groups, groups, "left_anti")
            fresh = kept.select(*fresh.columns).unionByName(fresh)
        # Each batch writes the whole current set as its own version folder
        # (replaced if the batch is replayed), then moves the pointer to it;
        # an empty set still writes a schema-only file.
        fresh.write.mode("overwrite").parquet(f"{self.alerts}/version={batch_id}")
        write_table(self.spark.createDataFrame([(batch_id,)], "version bigint"), f"{self.alerts}_versions/batch={batch_id}")


MED_ALERT_SCHEMA = ("patient_id string, medication_name string, anomaly_type string, "
                    "detail string, severity string, version bigint")


def current_alerts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The last version of a versioned alert table, or the last one before a batch."""
    versions = _read_or_none(spark, f"{path}_versions")
    if versions is None:
        return None
    latest = versions.where(F.lit(True) if before is None else F.col("version") < before).agg(F.max("version")).first()[0]
    df = spark.read.schema(MED_ALERT_SCHEMA).parquet(path)
    return df.where(F.col("version") == latest).drop("version") if latest is not None else None


def run_medication_ingest(spark: SparkSession, source_path: str, out_dir: str,
                          checkpoint: str, files_per_batch: int | None = None) -> str:
    # The id is compared as cleaned.
    firsts = first_arrivals(parquet_stream(spark, source_path, files_per_batch), "medication_id", strip_ws)
    q = (firsts.writeStream.outputMode("update").foreachBatch(MedicationIngest(spark, out_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return out_dir


def _lab_run(spark: SparkSession, source_dir: str) -> str:
    out = new_work_path(spark, "stream")
    return run_lab_ingest(spark, table_path(source_dir, "lab_results"),
                          read_lab_ranges(spark, source_dir), out, f"{out}/_checkpoint")


def stream_refined_labs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the lab table into a refined table; return the refined rows."""
    out = _lab_run(spark, source_dir)
    return _stored(spark, f"{out}/refined/lab_results", LAB_SCHEMA, "test_name").select(*cleaning.LAB_COLUMNS)


def stream_critical_lab_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the lab table; return the critical-value alerts delivered."""
    out = _lab_run(spark, source_dir)
    return _stored(spark, f"{out}/alerts/critical_labs", ALERT_SCHEMA).select(*ALERT_COLUMNS)


def stream_lab_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the lab table; return the maintained per-test daily counts."""
    out = _lab_run(spark, source_dir)
    return daily_counts(_stored(spark, f"{out}/daily/lab_counts", DAILY_SCHEMA)).select(*DAILY_COLUMNS)


def stream_medication_overlap_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the medication table; return the current overlap alert set."""
    out = new_work_path(spark, "stream")
    run_medication_ingest(spark, table_path(source_dir, "medications"), out,
                          f"{out}/_checkpoint")
    alerts = current_alerts(spark, f"{out}/alerts/medication_overlap")
    if alerts is None:
        return spark.createDataFrame([], "patient_id string, anomaly_type string, "
                                         "detail string, severity string")
    return alerts.select(*ANOMALY_COLUMNS)
