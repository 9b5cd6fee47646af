"""Column expressions on hand-built values with hand-worked answers."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions import (
    age_band,
    classify_keywords,
    format_decimal,
    normalize_icd10,
    normalize_sex,
    parse_date,
    round_half_even,
    strip_ws,
)


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_date_layouts(spark):
    got = _one(spark, ["2023-1-2", "01/02/2023", "13/02/2023", "29-05-2023"], parse_date)
    assert got == [dt.date(2023, 1, 2), dt.date(2023, 1, 2), dt.date(2023, 2, 13),
                   dt.date(2023, 5, 29)]


def test_parse_date_rejects(spark):
    bad = ["02/30/2023", "1/2/23", "2023-01-02 10:00:00", "", "unknown", "20233-01-02",
           "2023-001-02", " 2023-01-02", None]
    assert _one(spark, bad, parse_date) == [None] * len(bad)


def test_normalize_sex(spark):
    assert _one(spark, [" MALE ", "f", "x", None, "Female", "\tm"], normalize_sex) == \
        ["M", "F", "Unknown", "Unknown", "F", "M"]


def test_normalize_icd10(spark):
    got = _one(spark, ["e119", "E11 9", "I10", "E11.65", None, " e11.65", "O9A1"], normalize_icd10)
    assert got == ["E11.9", "E11.9", "I10", "E11.65", None, "E11.65", "O9A.1"]


def test_normalize_icd10_idempotent(spark):
    codes = ["e119", "E11 9", "I10", "E11.65", "T90", "12.3", "E"]
    once = _one(spark, codes, normalize_icd10)
    assert _one(spark, once, normalize_icd10) == once


def test_age_band_edges(spark):
    got = _one(spark, [-0.1, 0.0, 17.9, 18.0, 119.9, 120.0, None], age_band, "double")
    assert got == [None, "0-17", "0-17", "18-34", "80+", None, None]


def test_keyword_priority(spark):
    got = _one(spark, ["Discharge after admission", "POST-OP", "Lab Review", None,
                       "RADIOLOGY report", "Consult"], classify_keywords)
    assert got == ["Admission", "Surgical", "Other", "Other", "Lab Review", "Consultation"]


def test_strip_unicode_space(spark):
    # A no-break space and an ideographic space count as white space.
    got = _one(spark, ["  a b\t", "　x　", None], strip_ws)
    assert got == ["a b", "x", None]


def test_format_decimal(spark):
    vals = [450.0, 0.05, 1e-4, 0.00012345, 1.5e7, 123456789.0, 7.01, 1e16]
    got = _one(spark, vals, format_decimal, "double")
    assert got == ["450.0", "0.05", "0.0001", "0.00012345", "15000000.0", "123456789.0",
                   "7.01", "10000000000000000.0"]


def test_round_half_even(spark):
    got = _one(spark, [0.125, 0.375, 2.5, -0.04], lambda c: round_half_even(c, 2), "double")
    assert got == [0.12, 0.38, 2.5, -0.04]


def _expected_date(s):
    """First layout that fits the whole text as a real date with a four-digit year."""
    import re
    layouts = ((r"(\d{4})-(\d{1,2})-(\d{1,2})", (0, 1, 2)),
               (r"(\d{1,2})/(\d{1,2})/(\d{4})", (2, 0, 1)),
               (r"(\d{1,2})-(\d{1,2})-(\d{4})", (2, 1, 0)),
               (r"(\d{1,2})/(\d{1,2})/(\d{4})", (2, 1, 0)))
    for rx, (yi, mi, di) in layouts:
        m = re.fullmatch(rx, s, flags=re.ASCII)
        if m:
            g = [int(x) for x in m.groups()]
            try:
                return dt.date(g[yi], g[mi], g[di])
            except ValueError:
                continue
    return None


def test_parse_date_against_brute_force(spark):
    import random
    rnd = random.Random(5)
    values = []
    for _ in range(3000):
        y = rnd.choice([rnd.randint(1000, 2999), rnd.randint(0, 99)])
        a, b = rnd.randint(0, 35), rnd.randint(0, 35)
        pad = rnd.choice(["", "0"])
        sep = rnd.choice(["-", "/"])
        if rnd.random() < 0.5:
            values.append(f"{y}{sep}{pad}{a}{sep}{b}")
        else:
            values.append(f"{pad}{a}{sep}{b}{sep}{y}")
    got = _one(spark, values, parse_date)
    want = [_expected_date(v) for v in values]
    bad = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not bad, bad[:5]
