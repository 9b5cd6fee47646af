"""Delivered CSV and JSON files give the same cleaned tables as Parquet copies."""

import json
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carelake.plans import analytics, cleaning
from carelake.plans.tables import DeliveredFiles, SourceTables
from carelake.sources.deliveries import union_deliveries
from carelake.sources.tables import scan_csv


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _csv(spark, src, name, folder):
    # One CSV file, quotes doubled, white space kept as is.
    (spark.read.parquet(f"{src}/{name}.parquet").coalesce(1).write
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}"))
    return ("csv", f"{folder}/{name}")


def _json_array(src, name, folder):
    rows = pq.read_table(f"{src}/{name}.parquet").to_pylist()
    path = f"{folder}/{name}.json"
    with open(path, "w") as f:
        json.dump(rows, f, indent=1)
    return path


def test_delivered_files_match_parquet(spark, data_dir):
    src = f"{data_dir}/odd"
    folder = tempfile.mkdtemp(prefix="delivered-")
    ranges = {r["test_name"]: {k: r[k] for k in ("unit", "normal_low", "normal_high",
                                                  "critical_low", "critical_high")}
              for r in pq.read_table(f"{src}/lab_ranges.parquet").to_pylist()}
    genes = {r["gene"]: {k: r[k] for k in ("full_name", "associated_cancers", "chromosome")}
             for r in pq.read_table(f"{src}/gene_reference.parquet").to_pylist()}
    # Lookup numbers written as JSON text so that their spelling survives.
    open(f"{folder}/ranges.json", "w").write(json.dumps(ranges))
    open(f"{folder}/genes.json", "w").write(json.dumps(genes))
    files = {
        "alpha_patients": _csv(spark, src, "alpha_patients", folder),
        "beta_patients": ("nested_json", _json_array(src, "beta_patients", folder)),
        "lab_results": ("parquet", f"{src}/lab_results.parquet"),
        "diagnoses": _csv(spark, src, "diagnoses", folder),
        "medications": ("json", _json_array(src, "medications", folder)),
        "clinical_notes": _csv(spark, src, "clinical_notes", folder),
        "variants": ("parquet", f"{src}/variants.parquet"),
        "lab_ranges": ("json_map", f"{folder}/ranges.json"),
        "gene_reference": ("json_map", f"{folder}/genes.json"),
        "icd10_chapters": _csv(spark, src, "icd10_chapters", folder),
    }
    d = DeliveredFiles(spark, files)
    p = SourceTables(spark, src)
    for attr, cols in (("alpha", cleaning.PATIENT_COLUMNS), ("beta", cleaning.PATIENT_COLUMNS),
                       ("diagnoses", cleaning.DIAGNOSIS_COLUMNS),
                       ("medications", cleaning.MEDICATION_COLUMNS),
                       ("notes", cleaning.NOTE_COLUMNS)):
        assert _rows(getattr(d, attr).select(*cols)) == _rows(getattr(p, attr).select(*cols)), attr
    assert _rows(d.lab_ranges) == _rows(p.lab_ranges)
    assert _rows(analytics.diagnosis_frequency(d.diagnoses, d.patients, d.icd10_chapters)) == \
        _rows(analytics.diagnosis_frequency(p.diagnoses, p.patients, p.icd10_chapters))
    assert d.raw("alpha_patients").select(F.col("_source_file")).first()[0].endswith(".csv")


def test_columns_are_found_in_every_header(spark, tmp_path):
    """Files of one folder may order, add and lack columns; values keep breaks, quotes and backslashes."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_bytes('note_id,patient_id,author\nn1,P1,"Ünal, ""A""\r\nB\\"\n'.encode())
    (tmp_path / "in/2.csv").write_text('author,extra,patient_id,note_id\nC,9,P2,n2\n')
    (tmp_path / "in/3.csv").write_text('patient_id,note_id\nP3,n3\nP1,n1\n')
    (tmp_path / "in/4.csv").write_text("")
    df = scan_csv(spark, str(tmp_path / "in"), ("note_id", "author", "patient_id", "status"))
    rows = [tuple(r)[:4] for r in df.orderBy("_arrival").collect()]
    assert rows == [("n1", 'Ünal, "A"\r\nB\\', "P1", None), ("n2", "C", "P2", None), ("n3", None, "P3", None), ("n1", None, "P1", None)]
    assert cleaning.clean_notes(DeliveredFiles(spark, {"clinical_notes": ("csv", str(tmp_path / "in"))}).raw("clinical_notes")).count() == 3


def test_absent_parquet_columns_are_null(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{src}/alpha_patients.parquet").drop("site", "sex").write.parquet(str(tmp_path / "alpha_patients.parquet"))
    spark.read.parquet(f"{src}/beta_patients.parquet").drop("contact").write.parquet(str(tmp_path / "beta_patients.parquet"))
    rows = SourceTables(spark, str(tmp_path)).patients
    assert rows.where("site_id = 'ALPHA' and (site is not null or sex != 'Unknown')").count() == 0
    assert rows.where("site_id = 'BETA' and contact_email is not null").count() == 0 < rows.count()


def test_types_of_deliveries_are_reconciled(spark):
    place = "struct('f' as file, 0L as block, 0L as pos) as _arrival, 'f' as _source_file"
    a = spark.sql(f"select '5 ' as x, 1 as n, date '2024-02-03' as d, {place}")
    b = spark.sql(f"select timestamp '2024-02-03 13:30:00' as x, 2.5D as n, timestamp '2024-02-04 01:00:00' as d, true as e, {place}")
    rows = union_deliveries([b, a]).orderBy("_arrival").collect()
    assert [(r["x"], r["n"], str(r["d"]), r["e"]) for r in rows] == [
        ("2024-02-03", 2.5, "2024-02-04", True), ("5 ", 1.0, "2024-02-03", None)]
