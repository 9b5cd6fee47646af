"""Relational building blocks against brute-force versions."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from carelake.operators.chapters import with_chapter
from carelake.operators.components import connected_components
from carelake.operators.dedup import keep_first
from carelake.operators.histogram import gaussian_kde, histogram
from carelake.operators.linking import flag_orphans
from carelake.sources.tables import read_icd_chapters


def _arrival(df):
    return df.withColumn("_arrival", F.struct(F.lit("f").alias("file"),
                                              F.lit(0).cast("long").alias("block"),
                                              F.col("pos").cast("long").alias("pos")))


def test_keep_first_null_keys(spark):
    rows = [(0, "a", 1), (1, "a", 2), (2, "b", 3), (3, None, 4), (4, None, 5)]
    df = _arrival(spark.createDataFrame(rows, "pos int, k string, v int"))
    kept = sorted(r["pos"] for r in keep_first(df, "k").collect())
    assert kept == [0, 2, 3]


def test_flag_orphans(spark):
    facts = spark.createDataFrame([("1", "P1"), ("2", "P9"), ("3", None), ("4", "P1")],
                                  "id string, patient_id string")
    dim = spark.createDataFrame([("P1",), ("P1",), ("P2",)], "patient_id string")
    got = {r["id"]: r["orphan_record"] for r in flag_orphans(facts, dim).collect()}
    assert got == {"1": False, "2": True, "3": True, "4": False}


def _codes(spark):
    return spark.createDataFrame([("D50.9",), ("O24.4",), ("T90",), ("U07.1",), (None,),
                                  ("E",), ("C50.9",), ("E11.9",)], "code string")


def test_chapter_prefix_and_letter_modes(spark, data_dir):
    chapters = read_icd_chapters(spark, f"{data_dir}/sf0.01")
    names = {r["code_range"]: r["chapter_name"] for r in chapters.collect()}
    pre = {r["code"]: r["chapter"] for r in with_chapter(_codes(spark), "code", chapters).collect()}
    assert pre["D50.9"] == names["D50-D89"]
    assert pre["O24.4"] == names["O00-O9A"]
    assert pre["T90"] == "Other" and pre["U07.1"] == "Other" and pre[None] == "Unknown"
    let = {r["code"]: r["chapter"]
           for r in with_chapter(_codes(spark), "code", chapters, mode="letter").collect()}
    assert let["D50.9"] == names["C00-D49"] and let["C50.9"] == names["C00-D49"]
    assert let["O24.4"] == "Other" and let["T90"] == names["S00-T88"]
    assert let["E"] == names["E00-E89"] and let[None] == "Unknown"


def test_chapter_join_fallback_equals_expression(spark, data_dir):
    chapters = read_icd_chapters(spark, f"{data_dir}/sf0.01")
    dx = spark.read.parquet(f"{data_dir}/sf0.01/diagnoses.parquet").select(
        F.upper(F.trim("icd10_code")).alias("code"))
    a = with_chapter(dx, "code", chapters).groupBy("code", "chapter").count()
    b = with_chapter(dx, "code", chapters, limit=0).groupBy("code", "chapter").count()
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_histogram_laws(spark):
    vals = [1.0, 2.0, 2.5, 3.0, 10.0, 10.0, 4.2]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    h = histogram(df, "v", 5).orderBy("bin").collect()
    assert len(h) == 5 and sum(r["n_values"] for r in h) == len(vals)
    assert h[0]["bin_low"] == 1.0 and math.isclose(h[-1]["bin_high"], 10.0)
    counts, _ = np.histogram(vals, bins=5)
    assert [r["n_values"] for r in h] == list(counts)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h = histogram(df, "v", 4).orderBy("bin").collect()
    assert h[0]["bin_low"] == 2.5 and h[-1]["bin_high"] == 3.5
    assert sum(r["n_values"] for r in h) == 2


def test_kde_matches_brute_force(spark):
    rnd = np.random.default_rng(3)
    vals = np.round(rnd.normal(5, 2, 300), 1)
    df = spark.createDataFrame([("t", float(v)) for v in vals], "g string, v double")
    got = gaussian_kde(df, "v", ["g"], points=50).orderBy("point").collect()
    n, s = len(vals), vals.std(ddof=1)
    h = s * n ** -0.2
    r = vals.max() - vals.min()
    grid = np.linspace(vals.min() - r / 2, vals.max() + r / 2, 50)
    want = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).sum(1) / (
        n * h * math.sqrt(2 * math.pi))
    assert np.allclose([g["x"] for g in got], grid)
    assert np.allclose([g["density"] for g in got], want, rtol=1e-9, atol=1e-15)


def test_connected_components_brute_force(spark):
    rnd = random.Random(11)
    pairs = [(f"n{rnd.randint(0, 60):02d}", f"k{rnd.randint(0, 40)}") for _ in range(80)]
    df = spark.createDataFrame(pairs, "node string, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in pairs:
        by_key.setdefault(k, []).append(n)
        find(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in comps.values() for n in ms}
    assert got == want
