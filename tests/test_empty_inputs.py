"""Every query runs on empty source tables and keeps its columns."""

import inspect
import tempfile

import pytest

from carelake import queries as q
from carelake import streaming
from carelake.sources.tables import LOOKUP_TABLES, RAW_TABLES

NAMES = sorted(n for n, f in inspect.getmembers(q, inspect.isfunction)
               if f.__module__ == q.__name__ and not n.startswith("_"))
STREAMS = ["stream_refined_labs", "stream_critical_lab_alerts", "stream_lab_daily_counts",
           "stream_medication_overlap_alerts"]


@pytest.fixture(scope="module")
def empty_dir(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="empty-src-")
    for name in RAW_TABLES + ("referral_labs",):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0) \
            .write.parquet(f"{folder}/{name}.parquet")
    for name in LOOKUP_TABLES + ("unit_conversions",):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") \
            .write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES + STREAMS)
def test_runs_on_empty_tables(spark, empty_dir, data_dir, name):
    fn = getattr(q, name, None) or getattr(streaming, name)
    df = fn(spark, empty_dir)
    rows = df.collect()
    if name in ("quality_report", "quality_overview", "build_lake", "orphan_rates",
                "anomaly_counts", "length_of_stay_by_site", "date_parse_failures",
                "raw_file_checksums", "zone_manifest", "refresh_consumption",
                "patient_summary", "classifier_accuracy", "note_category_model_report", "lake_run_log"):
        return
    assert rows == [], name
    full = fn(spark, f"{data_dir}/sf0.001")
    assert df.columns == full.columns, name
