"""Plan-level behaviour on hand-built rows and brute-force checks on the tables."""

import datetime as dt
import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from carelake import queries as q
from carelake.plans import analytics, anomalies, medications, notes_model
from carelake.plans.tables import SourceTables


def _labs(spark, rows):
    return spark.createDataFrame(
        rows, "lab_result_id string, patient_id string, test_name string, test_value double, "
              "collection_date date")


def test_lab_trends_hand_cases(spark):
    d = dt.date(2020, 1, 1)
    rows = []
    for pid, vals in (("up", [5, 6, 7]), ("down", [7, 6, 5]), ("flat", [6, 6]), ("one", [5])):
        for i, v in enumerate(vals):
            rows.append((f"{pid}{i}", pid, "hba1c", float(v), d + dt.timedelta(days=i)))
    got = {r["patient_id"]: r for r in analytics.lab_trends(_labs(spark, rows)).collect()}
    assert set(got) == {"up", "down", "flat"}
    assert got["up"]["slope"] == 1.0 and got["up"]["trend"] == "worsening"
    assert got["down"]["slope"] == -1.0 and got["down"]["trend"] == "improving"
    assert got["flat"]["slope"] == 0.0 and got["flat"]["trend"] == "improving"


def test_lab_trends_matches_polyfit(spark, data_dir):
    t = SourceTables(spark, f"{data_dir}/sf0.01")
    got = {(r["patient_id"], r["test_name"]): r["slope"]
           for r in analytics.lab_trends(t.labs).collect()}
    pdf = t.labs.where(F.col("test_name").isin("hba1c", "creatinine")
                       & F.col("patient_id").isNotNull() & F.col("test_value").isNotNull()
                       & F.col("collection_date").isNotNull()) \
        .select("patient_id", "test_name", "lab_result_id", "test_value", "collection_date") \
        .toPandas().sort_values(["collection_date", "lab_result_id"], na_position="last")
    n = 0
    for key, g in pdf.groupby(["patient_id", "test_name"]):
        if len(g) < 2:
            continue
        slope = np.polyfit(np.arange(len(g)), g["test_value"].to_numpy(), 1)[0]
        assert abs(got[key] - slope) < 2e-6, key
        n += 1
    assert n == len(got)


def test_high_risk_threshold_is_strict(spark):
    labs = _labs(spark, [("a", "P1", "hba1c", 7.0, None), ("b", "P2", "hba1c", 7.01, None)])
    variants = spark.createDataFrame([("v1", "P1", "Pathogenic"), ("v2", "P2", "Likely Pathogenic")],
                                     "variant_id string, patient_id string, "
                                     "clinical_significance string")
    patients = spark.createDataFrame([], "patient_id string, sex string, age_years double, "
                                         "site_id string")
    rows = analytics.high_risk_patients(labs, variants, patients).collect()
    assert [(r["patient_id"], r["max_hba1c"], r["demographics_missing"]) for r in rows] == \
        [("P2", 7.01, True)]


def _meds(spark, rows):
    return spark.createDataFrame(
        [(f"m{i}", pid, drug, s, e, "Active") for i, (pid, drug, s, e) in enumerate(rows)],
        "medication_id string, patient_id string, medication_name string, start_date date, "
        "end_date date, status string")


def _d(n):
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_overlap_neighbours_only(spark):
    meds = _meds(spark, [("A", "x", _d(1), _d(100)), ("A", "x", _d(10), _d(20)),
                         ("A", "x", _d(30), _d(40)),
                         ("B", "x", _d(1), _d(10)), ("B", "x", _d(10), _d(20)),
                         ("C", "x", _d(1), None), ("C", "x", _d(5), _d(9))])
    got = [r["detail"] for r in anomalies.medication_overlap(meds).collect()]
    assert got == ["x: records m0 and m1 overlap"]


def test_exposure_days_brute_force(spark, data_dir):
    t = SourceTables(spark, f"{data_dir}/sf0.01")
    got = {(r["patient_id"], r["medication_name"]): (r["orders"], r["covered_days"], r["last_end"])
           for r in medications.medication_exposure_days(t.medications).collect()}
    pdf = anomalies.active_orders(t.medications).where(F.col("start_date").isNotNull()) \
        .select("patient_id", "medication_name", "start_date", "end_date").toPandas()
    as_of = dt.date(2026, 4, 25)
    for key, g in pdf.groupby(["patient_id", "medication_name"]):
        days = set()
        for s, e in zip(g["start_date"], g["end_date"]):
            e = as_of if e is None or pd.isna(e) else e
            days.update(s + dt.timedelta(days=i) for i in range((e - s).days + 1))
        assert got[key] == (len(g), len(days), max(days) if days else None), key
    assert len(got) == pdf.groupby(["patient_id", "medication_name"]).ngroups


def test_note_model_beats_rule_on_held_out(spark, data_dir):
    for sf in ("sf0.01", "sf0.1"):
        notes = SourceTables(spark, f"{data_dir}/{sf}").notes
        preds = notes_model.note_category_model(notes)
        assert preds.count() == notes.count()
        labels = {r[0] for r in preds.select("predicted_category").distinct().collect()}
        assert labels <= {"Admission", "Discharge", "Progress", "Surgical", "Consultation",
                          "Lab Review", "Other"}
        ev = {r["method"]: r["accuracy"]
              for r in notes_model.note_model_evaluation(notes, preds).collect()}
        assert ev["model"] >= ev["keyword_rule"]


def test_identity_links_brute_force(spark, data_dir):
    # Made-up patients for the test: shared e-mail, shared phone digits, same
    # name and birth date, a chain through two keys, and a loner.
    rows = [("P1", "Ann", "Lee", dt.date(1980, 1, 1), "555-1", "a@x.org", "ALPHA"),
            ("Q1", "ann", "LEE", dt.date(1980, 1, 1), None, None, "BETA"),
            ("P2", "Bo", "Ma", None, "(555) 2", " B@x.org ", "ALPHA"),
            ("Q2", "Bo", "Ma", None, "5552", None, "BETA"),
            ("Q3", "Cy", "No", None, None, "b@x.org", "BETA"),
            ("P4", "Di", "Oz", None, "999", "d@x.org", "ALPHA")]
    pts = spark.createDataFrame(rows, "patient_id string, first_name string, last_name string, "
                                      "date_of_birth date, contact_phone string, "
                                      "contact_email string, site_id string")
    from carelake.plans.identity import patient_identity_links
    got = {(r["site_id"], r["patient_id"]): (r["identity"], r["group_size"])
           for r in patient_identity_links(pts).collect()}
    assert got == {("ALPHA", "P1"): ("ALPHA:P1", 2), ("BETA", "Q1"): ("ALPHA:P1", 2),
                   ("ALPHA", "P2"): ("ALPHA:P2", 3), ("BETA", "Q2"): ("ALPHA:P2", 3),
                   ("BETA", "Q3"): ("ALPHA:P2", 3)}


def test_duplicate_conflicts_against_pandas(spark, data_dir):
    path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    got = {(r["dataset"], r["record_id"]): (r["copies"], r["versions"], r["first_position"])
           for r in q.duplicate_conflicts(spark, path).collect()}
    for name in ("lab_results", "diagnoses", "medications"):
        pdf = pd.read_parquet(f"{path}/{name}.parquet")
        key = pdf.columns[0]
        pdf["_pos"] = range(len(pdf))
        for k, g in pdf.groupby(key, dropna=False):
            if len(g) < 2:
                continue
            k = None if pd.isna(k) else k
            versions = len(g.drop(columns="_pos").astype(str).drop_duplicates())
            assert got[(name, k)] == (len(g), versions, g["_pos"].min()), (name, k)


def test_raw_file_checksums(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    got = {r["file_name"]: (r["size_bytes"], r["sha256"])
           for r in q.raw_file_checksums(spark, src).collect()}
    assert len(got) == 10
    for name, (size, digest) in got.items():
        data = open(f"{src}/{name}", "rb").read()
        assert size == len(data) and digest == hashlib.sha256(data).hexdigest()


def test_histogram_queries_sum_to_counts(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    t = SourceTables(spark, src)
    ages = t.patients.where(F.col("age_years").isNotNull()).count()
    assert q.age_histogram(spark, src).agg(F.sum("patients")).first()[0] == ages
    lh = q.lab_histograms(spark, src).groupBy("test_name").agg(
        F.sum(F.col("density") * (F.col("bin_high") - F.col("bin_low"))).alias("area"))
    assert all(abs(r["area"] - 1) < 1e-9 for r in lh.collect())
    hr = q.high_risk_histograms(spark, src).groupBy("measure").agg(
        F.sum("patients").alias("n"), F.max("cohort_size").alias("m")).collect()
    assert all(r["n"] == r["m"] for r in hr)


def test_lab_density_integrates_to_about_one(spark, data_dir):
    dens = q.lab_density(spark, f"{data_dir}/sf0.01").toPandas()
    for _, g in dens.groupby("test_name"):
        g = g.sort_values("point")
        assert len(g) == 1000
        assert abs(np.trapezoid(g["density"], g["x"]) - 1) < 0.02


def test_approx_statistics_rank_error(spark, data_dir):
    src = f"{data_dir}/sf0.1"
    t = SourceTables(spark, src)
    approx = {r["test_name"]: r for r in q.lab_statistics_approx(spark, src).collect()}
    vals = t.labs.where(F.col("test_value").isNotNull() & F.col("test_name").isNotNull()) \
        .select("test_name", "test_value").toPandas()
    for name, g in vals.groupby("test_name"):
        x = np.sort(g["test_value"].to_numpy())
        n = len(x)
        for col, p in (("median", 0.5), ("p25", 0.25), ("p75", 0.75)):
            v = approx[name][col]
            assert v in set(x)
            assert (x < v).sum() <= (p + 0.01) * n and (x <= v).sum() >= (p - 0.01) * n


def test_chapter_patients_approx_within_bounds(spark, data_dir):
    src = f"{data_dir}/sf0.1"
    t = SourceTables(spark, src)
    from carelake.operators.chapters import with_chapter
    exact = {r[0]: r[1] for r in with_chapter(t.diagnoses.where(F.col("patient_id").isNotNull()),
                                              "icd10_code", t.icd10_chapters)
             .groupBy("chapter").agg(F.count_distinct("patient_id")).collect()}
    got = {r["chapter"]: r["patients"] for r in q.chapter_patients_approx(spark, src).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == n) if n < 100 else abs(got[k] - n) <= 0.05 * n


def _links_brute_force(pdf):
    """Union-find over patient rows linked by e-mail, phone digits or name + birth date."""
    import re
    pdf = pdf[pdf["patient_id"].notna()].reset_index(drop=True)
    node = (pdf["site_id"] + ":" + pdf["patient_id"]).tolist()
    parent = list(range(len(pdf)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    seen = {}
    for i, r in pdf.iterrows():
        keys = []
        if r["contact_email"] is not None:
            keys.append("e" + r["contact_email"].strip().lower())
        if r["contact_phone"] is not None and re.sub("[^0-9]", "", r["contact_phone"]):
            keys.append("p" + re.sub("[^0-9]", "", r["contact_phone"]))
        if r["first_name"] is not None and r["last_name"] is not None \
                and r["date_of_birth"] is not None:
            keys.append("n" + r["first_name"].lower() + "|" + r["last_name"].lower() + "|"
                        + str(r["date_of_birth"]))
        for k in keys:
            if k in seen:
                a, b = find(i), find(seen[k])
                parent[max(a, b)] = min(a, b)
            else:
                seen[k] = i
    groups = {}
    for i in range(len(pdf)):
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            ident = min(node[m] for m in members)
            for m in members:
                out[(pdf["site_id"][m], pdf["patient_id"][m])] = (ident, len(members))
    return out


def test_identity_links_on_tables(spark, data_dir):
    for name in ("odd", "sf0.01"):
        path = os.path.join(data_dir, name)
        t = SourceTables(spark, path)
        got = {(r["site_id"], r["patient_id"]): (r["identity"], r["group_size"])
               for r in q.patient_identity_links(spark, path).collect()}
        assert got == _links_brute_force(t.patients.toPandas()), name


def test_quality_report_conservation(spark, data_dir):
    for name in ("odd", "sf0.01"):
        for r in q.quality_report(spark, os.path.join(data_dir, name)).collect():
            issues = r["issues"]
            lost = issues["duplicates_removed"] + issues.get("unreliable_calls_filtered", 0)
            assert r["rows_in"] == r["rows_out"] + lost, (name, r["dataset"])


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            t = SourceTables(spark, src)
            results.append((sorted(map(tuple, t.labs.drop("_arrival").collect()), key=str),
                            sorted(map(tuple, analytics.lab_trends(t.labs).collect()), key=str),
                            sorted(map(tuple, anomalies.medication_overlap(t.medications)
                                       .collect()), key=str)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
