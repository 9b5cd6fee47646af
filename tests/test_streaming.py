"""Streaming jobs over a lab table split into several arriving files."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from carelake import queries as q
from carelake.plans.anomalies import ANOMALY_COLUMNS
from carelake.plans.cleaning import LAB_COLUMNS, MEDICATION_COLUMNS
from carelake.sources.tables import read_lab_ranges
from carelake.streaming import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _split(spark, src, name, parts):
    """Copy a table as `parts` files whose name order is the row order."""
    raw = spark.read.parquet(f"{src}/{name}.parquet").withColumn(
        "_i", F.monotonically_increasing_id())
    n = raw.count()
    folder = tempfile.mkdtemp(prefix="stream-src-")
    rows = raw.orderBy("_i").collect()
    step = -(-n // parts)
    for k in range(parts):
        chunk = rows[k * step:(k + 1) * step]
        spark.createDataFrame(chunk, raw.schema).drop("_i").coalesce(1) \
            .write.parquet(f"{folder}/part{k}")
    # Move each single part file up, named in arrival order.
    dest = tempfile.mkdtemp(prefix="stream-in-")
    for k in range(parts):
        f = glob.glob(f"{folder}/part{k}/*.parquet")[0]
        shutil.copy(f, f"{dest}/batch{k:03d}.parquet")
        # The file source picks files oldest first: make arrival order explicit.
        os.utime(f"{dest}/batch{k:03d}.parquet", (1_700_000_000 + k * 60,) * 2)
    return dest


def test_lab_stream_in_batches_equals_batch_cleaning(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    incoming = _split(spark, src, "lab_results", 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    ranges = read_lab_ranges(spark, src)
    jobs.run_lab_ingest(spark, incoming, ranges, out, f"{out}/_ck", files_per_batch=1)
    refined = spark.read.parquet(f"{out}/refined/lab_results").select(*LAB_COLUMNS)
    assert _rows(refined) == _rows(q.clean_labs(spark, src))
    alerts = spark.read.parquet(f"{out}/alerts/critical_labs")
    flagged = _rows(alerts.select(*ANOMALY_COLUMNS))
    assert flagged == _rows(q.anomaly_critical_lab(spark, src))
    daily = jobs.daily_counts(spark.read.parquet(f"{out}/daily/lab_counts")).select(*jobs.DAILY_COLUMNS)
    batch = jobs.daily_counts(jobs.partial_daily_counts(q.clean_labs(spark, src), ranges)).select(*jobs.DAILY_COLUMNS)
    assert _rows(daily) == _rows(batch)
    stored = _rows(refined)
    # A restart from the same checkpoint adds nothing.
    jobs.run_lab_ingest(spark, incoming, ranges, out, f"{out}/_ck", files_per_batch=1)
    assert _rows(spark.read.parquet(f"{out}/refined/lab_results").select(*LAB_COLUMNS)) == stored
    # Nor does a batch that was written but not marked as done.
    last = max((f for f in os.listdir(f"{out}/_ck/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{out}/_ck/commits/{name}"):
            os.remove(f"{out}/_ck/commits/{name}")
    jobs.run_lab_ingest(spark, incoming, ranges, out, f"{out}/_ck", files_per_batch=1)
    assert _rows(spark.read.parquet(f"{out}/refined/lab_results").select(*LAB_COLUMNS)) == stored
    assert _rows(spark.read.parquet(f"{out}/alerts/critical_labs").select(*ANOMALY_COLUMNS)) == flagged


def test_a_batch_reads_no_earlier_batch(spark, data_dir):
    """Repeats of stored ids are told by the state, even when the stored table is gone."""
    incoming = _split(spark, f"{data_dir}/sf0.001", "lab_results", 1)
    out = tempfile.mkdtemp(prefix="stream-out-")
    ranges = read_lab_ranges(spark, f"{data_dir}/sf0.001")
    jobs.run_lab_ingest(spark, incoming, ranges, out, f"{out}/_ck")
    shutil.copy(f"{incoming}/batch000.parquet", f"{incoming}/batch001.parquet")
    elsewhere = tempfile.mkdtemp(prefix="stream-out-")
    jobs.run_lab_ingest(spark, incoming, ranges, elsewhere, f"{out}/_ck")
    assert not os.path.exists(f"{elsewhere}/refined")


def test_medication_stream_alerts_equal_batch_rule(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    incoming = _split(spark, src, "medications", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    jobs.run_medication_ingest(spark, incoming, out, f"{out}/_ck", files_per_batch=1)
    refined = spark.read.parquet(f"{out}/refined/medications").select(*MEDICATION_COLUMNS)
    assert _rows(refined) == _rows(q.clean_medications(spark, src))
    alerts = jobs.current_alerts(spark, f"{out}/alerts/medication_overlap")
    assert _rows(alerts.select(*ANOMALY_COLUMNS)) == _rows(q.anomaly_medication_overlap(spark, src))
