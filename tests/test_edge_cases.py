"""Hand-worked cases at the edges: flat and huge series, long chains, many ranges, odd files."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators.chapters import with_chapter
from carelake.operators.components import connected_components
from carelake.operators.dedup import keep_first
from carelake.plans import analytics
from carelake.sources.tables import scan_csv

CHAPTERS = "code_range string, chapter_name string, ordinal int"


def test_trend_of_flat_symmetric_and_huge_series(spark):
    series = {"flat": [0.1234567, 0.1234567], "even": [1.1, 2.7, 1.1], "huge": [1e21, 2e21], "up": [0.1, 0.1 + 1e-9]}
    rows = [(f"{p}{i}", p, "hba1c", v, dt.date(2020, 1, 1 + i)) for p, vs in series.items() for i, v in enumerate(vs)]
    labs = spark.createDataFrame(rows, "lab_result_id string, patient_id string, test_name string, test_value double, collection_date date")
    got = {r["patient_id"]: (r["trend"], r["slope"]) for r in analytics.lab_trends(labs).collect()}
    assert got["flat"] == ("improving", 0.0) and got["even"] == ("improving", 0.0)
    assert got["huge"] == ("worsening", 1e21) and got["up"][0] == "worsening"


def test_small_patient_counts_are_exact(spark):
    chapters = spark.createDataFrame([(f"A{n:02d}-A{n:02d}", f"c{n}", n) for n in range(1, 100)], CHAPTERS)
    rows = [(f"p{i}", f"A{n:02d}") for n in range(1, 100) for i in range(n)]
    diagnoses = spark.createDataFrame(rows, "patient_id string, icd10_code string")
    got = analytics.chapter_patients_approx(diagnoses, chapters).collect()
    assert {r["chapter"]: r["patients"] for r in got} == {f"c{n}": n for n in range(1, 100)}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id node", "explode(array(id, id + 1)) key")
    assert {r["component"] for r in connected_components(links).collect()} == {0}


def test_letter_chapters_by_join_equal_the_expression(spark):
    chapters = spark.createDataFrame([("A00-B99", "ab", 0), ("C00-D49", "cd", 1), ("D50-D89", "d", 2), ("E00-E89", "e", 3), ("bad", "x", 4)], CHAPTERS)
    codes = spark.createDataFrame([(c,) for c in ("A01", "b20", "D60.1", "E95", "E11.65", "", None, "12.3", "Z", "D")], "code string")
    by = [[r["chapter"] for r in with_chapter(codes, "code", chapters, "letter", limit=n).orderBy("code").collect()] for n in (2, 100)]
    assert by[0] == by[1]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "d.csv").write_text("code,extra,patient_id\nE11,x,P1\n")
    row = scan_csv(spark, str(tmp_path / "d.csv"), ["patient_id", "code", "missing"]).first()
    assert (row["patient_id"], row["code"], row["missing"]) == ("P1", "E11", None)


def test_keep_first_reads_its_input_once(spark, tmp_path):
    spark.range(100).selectExpr("if(id % 3 = 0, null, id % 5) k", "id o").write.parquet(str(tmp_path / "t"))
    kept = keep_first(spark.read.parquet(str(tmp_path / "t")), "k", "o")
    assert sorted(r["o"] for r in kept.collect()) == [0, 1, 2, 4, 5, 8]
    assert kept._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_empty_tables_keep_their_fixed_rows(spark):
    patients = spark.createDataFrame([], "sex string, site_id string, age_years int")
    rows = analytics.patient_summary(patients).collect()
    assert {r["value"] for r in rows if r["metric"] == "age_bin_count"} == {0.0}
    assert any(r["metric"] == "age_mean" and r["value"] is None for r in rows)
    classified = spark.createDataFrame([], "expected_category string, classification_correct boolean")
    (overall,) = analytics.classifier_accuracy(classified).collect()
    assert tuple(overall) == ("ALL", 0, 0, None)


def test_notes_without_a_label_are_not_held_out(spark):
    from carelake.plans.notes_model import note_category_model
    notes = spark.createDataFrame([(f"n{i}", "progress note", None if i % 2 else "Progress") for i in range(60)],
                                  "note_id string, note_category string, expected_category string")
    held = note_category_model(notes).where(F.col("held_out")).collect()
    assert held and all(int(r["note_id"][1:]) % 2 == 0 for r in held)
