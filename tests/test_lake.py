"""The batch lake job: zones, reruns, manifests and incremental merges."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carelake import queries as q
from carelake.__main__ import main
from carelake.plans import lake
from carelake.plans.cleaning import LAB_COLUMNS
from carelake.sources import sinks
from carelake.sources.tables import read_raw, scan_parquet


def _rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=str)


def test_build_lake_twice_gives_one_copy(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="lake-")
    first = _rows(lake.build_lake(spark, src, out))
    counts = {t: spark.read.parquet(f"{out}/refined/{t}").count() for t in lake.REFINED_TABLES}
    second = _rows(lake.build_lake(spark, src, out))
    assert first == second
    assert counts == {t: spark.read.parquet(f"{out}/refined/{t}").count()
                      for t in lake.REFINED_TABLES}
    assert first == _rows(q.quality_report(spark, src))
    parts = [d for d in os.listdir(f"{out}/refined/lab_results") if d.startswith("test_name=")]
    assert len(parts) > 10
    for name in lake.CONSUMPTION_TABLES:
        assert os.path.isdir(f"{out}/consumption/{name}")
    flags = spark.read.parquet(f"{out}/consumption/anomaly_flags")
    assert _rows(flags) == _rows(q.anomaly_flags(spark, src))
    manifest = spark.read.json(f"{out}/refined/_manifest")
    assert manifest.agg(F.sum("rows")).first()[0] == sum(counts.values())
    assert manifest.where(F.length("sha256") != 64).count() == 0
    doc = spark.read.json(f"{out}/quality/report.json")
    assert len(doc.first()["datasets"]) == 7


def test_refined_facts_keep_every_record(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="lake-")
    lake.build_lake(spark, src, out)
    linked = q.link_facts(spark, src)
    for table in lake.REFINED_FACTS:
        refined = spark.read.parquet(f"{out}/refined/{table}")
        assert "_source_file" in refined.columns
        want = linked.where(F.col("table") == table)
        assert refined.count() == want.count()
        assert refined.where("orphan_record").count() == want.where("orphan_record").count()


def test_refresh_consumption_from_refined(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="lake-")
    lake.build_lake(spark, src, out)
    manifest = q.refresh_consumption(spark, src, out)
    tables = {r["table"] for r in manifest.select("table").distinct().collect()}
    assert tables == set(lake.CONSUMPTION_TABLES)


def test_lab_results_for_test_reads_one_partition(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    df = q.lab_results_for_test(spark, src, "hba1c")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "hba1c" in plan
    want = q.clean_labs(spark, src).where(F.col("test_name") == "hba1c")
    assert _rows(df, LAB_COLUMNS) == _rows(want)


def test_merge_batches_equals_whole_clean(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    raw = read_raw(spark, src, "lab_results")
    n = raw.count()
    pos = F.col("_arrival.pos")
    first, second = raw.where(pos < n // 2), raw.where(pos >= n // 2)
    path = tempfile.mkdtemp(prefix="merge-") + "/labs"
    lake.initial_load(first, path)
    added = lake.merge_into_refined(spark, second, path)
    assert added > 0
    assert lake.merge_into_refined(spark, second, path) == 0
    assert _rows(lake.read_refined_labs(spark, path)) == _rows(q.clean_labs(spark, src))


def test_a_merge_opens_only_files_that_may_hold_an_id(spark, monkeypatch):
    def batch(ids):
        rows = [(i, "p", f"t{len(ids)}", "5", "mg", "2024-01-02", "dr", "alpha") for i in ids]
        df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LAB_COLUMNS)).coalesce(1)
        path = tempfile.mkdtemp(prefix="batch-") + "/labs"
        df.withColumn("test_value", F.col("test_value").cast("double")).withColumnRenamed("patient_id", "patient_ref").write.parquet(path)
        return scan_parquet(spark, path)
    path = tempfile.mkdtemp(prefix="merge-") + "/labs"
    opened = []
    read = lake.stored_ids
    monkeypatch.setattr(lake, "stored_ids", lambda spark, files: opened.append(len(files)) or read(spark, files))
    lake.initial_load(batch(["a", "b", None]), path)
    for n in range(1, 5):
        assert lake.merge_into_refined(spark, batch([f"{n}-{i}" for i in range(10 * n)]), path) == 10 * n
    assert opened == []
    assert lake.merge_into_refined(spark, batch(["2-1", "new", None]), path) == 1
    assert opened == [2]
    # A load whose merge was cut off before it was indexed still counts.
    lake._add_load(lake.cleaning.public(lake.cleaning.clean_labs(batch(["late"])), LAB_COLUMNS), path)
    assert lake.merge_into_refined(spark, batch(["late"]), path) == 0
    assert lake.read_refined_labs(spark, path).count() == 105


NAMES = ["", " ", "~", "~~", None, "vitamin d", "a/b", "50%", "007", "x=1"]


def test_partition_values_read_back_unchanged(spark):
    zone = tempfile.mkdtemp(prefix="zone-") + "/refined"
    df = spark.createDataFrame([(i, n) for i, n in enumerate(NAMES)] * 2, "id int, test_name string")
    sinks.write_table(df, f"{zone}/labs", partition_by="test_name")
    back = sinks.read_table(spark, f"{zone}/labs", df.schema, "test_name")
    assert _rows(back, df.columns) == _rows(df)
    for name in ("", "007", "a/b"):
        assert back.where(F.col("test_name") == name).count() == 2
    files = sinks.zone_manifest(spark, zone, ["labs"]).collect()
    assert sum(f["rows"] for f in files) == 2 * len(NAMES)
    assert all(f["rows"] > 0 and f["schema"]["id"] == "int" for f in files)


def test_blank_test_names_survive_a_merge(spark):
    labs = [(str(i), "p1", name, "5", "mg", "2024-01-02", "dr", "alpha")
            for i, name in enumerate(["  ", None, "HbA1c", "a/b"])]
    folder = tempfile.mkdtemp(prefix="raw-")
    for part, rows in (("one", labs[2:]), ("two", labs)):
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LAB_COLUMNS)) \
            .withColumn("test_value", F.col("test_value").cast("double")).write.parquet(f"{folder}/{part}")
    lake.initial_load(scan_parquet(spark, f"{folder}/one"), f"{folder}/refined")
    assert lake.merge_into_refined(spark, scan_parquet(spark, f"{folder}/two"), f"{folder}/refined") == 2
    got = {r["lab_result_id"]: r["test_name"] for r in lake.read_refined_labs(spark, f"{folder}/refined").collect()}
    assert got == {"0": "", "1": None, "2": "hba1c", "3": "a/b"}


def test_job_command(spark, data_dir):
    src, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="lake-")
    notes = tempfile.mkdtemp(prefix="notes-") + "/notes"
    (spark.read.parquet(f"{src}/clinical_notes.parquet").coalesce(1).write.option("header", True).option("escape", '"').csv(notes))
    start = datetime.datetime.now()
    assert main([src, out, "--as-of", "1950-01-01", "--file", f"clinical_notes=csv:{notes}"]) == 0
    log = {(r["zone"], r["table"]): r for r in lake.run_log(spark, out).collect()}
    assert len(log) == 13 and all(start <= r["written_at"] <= datetime.datetime.now() for r in log.values())
    run = lake.current_lake(spark, out)
    for (zone, table), r in log.items():
        stored = [os.path.join(d, f) for d, _, files in os.walk(f"{run}/{zone}/{table}") for f in files if f.endswith(".parquet")]
        assert r["rows"] == sum(pq.read_metadata(f).num_rows for f in stored)
    # Ages and flags of the same reference date: everybody born later is flagged.
    later = spark.read.parquet(f"{run}/refined/patients").where("date_of_birth > '1950-01-01'").count()
    flags = spark.read.parquet(f"{run}/consumption/anomaly_flags")
    assert flags.where("anomaly_type = 'impossible_age' or detail like 'DOB=%'").count() >= later > 0
    lines = spark.read.json(f"{run}/quality/lines")
    assert lines.where("processed_at is not null").count() == 7
    assert spark.read.json(f"{run}/refined/_manifest_header").first()["generated_at"]
    # A run that fails leaves the lake as it was.
    assert main([f"{out}/no-such-folder", out]) == 1
    assert lake.current_lake(spark, out) == run and lake.run_log(spark, out).count() == 13
