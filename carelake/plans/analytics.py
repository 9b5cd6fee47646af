"""Analytic products over the cleaned tables: demographics, labs, diagnoses,
variants, the high-risk cohort and note classification."""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.config import (
    AGE_BAND_EDGES,
    AGE_BAND_LABELS,
    HBA1C_THRESHOLD,
    PATHOGENIC_CLASSES,
    TREND_TESTS,
)
from carelake.functions import age_band, classify_keywords, round_half_even
from carelake.operators.chapters import with_chapter
from carelake.operators.lookup import bounded_broadcast
from carelake.operators.quantiles import exact_quantiles, value_counts
from carelake.operators.ranking import group_rank
from carelake.plans.patients import one_row_per_patient

def _quartiles():
    return F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75))


# ---------------------------------------------------------------- patients

def patient_summary(patients: DataFrame) -> DataFrame:
    """Long-format summary (metric, value, group) of the unified patients.

    Group ``all`` holds age statistics (2 places); ``sex_<v>`` counts and
    percentages; ``site_<s>`` counts; ``age_<band>`` counts, empty bands
    included.  One grouping-sets aggregate over (sex), (site_id) and () gives
    every number in a single pass; the few result rows are then reshaped.
    """
    age = F.col("age_years")
    band = age_band(age)
    agg = patients.groupingSets([["sex"], ["site_id"], []], "sex", "site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(age).alias("age_mean"),
        F.percentile(age, _quartiles()).alias("_q"),
        F.stddev_samp(age).alias("age_std"),
        F.min(age).alias("age_min"),
        F.max(age).alias("age_max"),
        *[F.count_if(band == lab).alias(f"_b{i}") for i, lab in enumerate(AGE_BAND_LABELS)],
        F.grouping_id().alias("_gid"),
    )
    everyone = F.max(F.when(F.col("_gid") == 3, F.col("n"))).over(Window.partitionBy())
    agg = agg.withColumn("_total", everyone)
    # A global aggregate has a row for an empty table too.
    overall = agg.where(F.col("_gid") == 3).agg(
        *[F.max(c).alias(c) for c in ("age_mean", "_q", "age_std", "age_min", "age_max")],
        *[F.coalesce(F.max(f"_b{i}"), F.lit(0)).alias(f"_b{i}") for i in range(len(AGE_BAND_LABELS))])
    stats = overall.select(F.inline(F.array(
        *[F.struct(F.lit(m).alias("metric"), round_half_even(e, 2).alias("value"),
                   F.lit("all").alias("group"))
          for m, e in (("age_mean", F.col("age_mean")), ("age_median", F.col("_q")[0]),
                       ("age_std", F.col("age_std")), ("age_min", F.col("age_min")),
                       ("age_max", F.col("age_max")), ("age_p25", F.col("_q")[1]),
                       ("age_p75", F.col("_q")[2]))],
        *[F.struct(F.lit("age_bin_count").alias("metric"),
                   F.col(f"_b{i}").cast("double").alias("value"),
                   F.lit(f"age_{lab}").alias("group"))
          for i, lab in enumerate(AGE_BAND_LABELS)],
    )))
    sex_group = F.concat(F.lit("sex_"), F.coalesce("sex", F.lit("None")))
    sex_rows = agg.where(F.col("_gid") == 1).select(F.inline(F.array(
        F.struct(F.lit("patient_count").alias("metric"), F.col("n").cast("double").alias("value"),
                 sex_group.alias("group")),
        F.struct(F.lit("patient_pct").alias("metric"),
                 round_half_even(F.col("n") * 100.0 / F.col("_total"), 2).alias("value"),
                 sex_group.alias("group")),
    )))
    site_rows = agg.where(F.col("_gid") == 2).select(
        F.lit("patient_count").alias("metric"), F.col("n").cast("double").alias("value"),
        F.concat(F.lit("site_"), F.coalesce("site_id", F.lit("None"))).alias("group"))
    return reduce(DataFrame.unionByName, [stats, sex_rows, site_rows])


def demographics_crosstab(patients: DataFrame) -> DataFrame:
    """Patient rows per (site_id, sex, age band); the band is null outside [0, 120)."""
    return (patients.groupBy("site_id", "sex", age_band(F.col("age_years")).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("patients")))


def length_of_stay_by_site(patients: DataFrame) -> DataFrame:
    """Stay lengths (discharge minus admission, whole days) per site."""
    days = F.datediff("discharge_dt", "admission_dt")
    sites = patients.sparkSession.createDataFrame([("ALPHA",), ("BETA",)], "site_id string")
    agg = patients.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count(days).alias("stays"),
        F.avg(days).alias("mean_days"),
        F.median(days).alias("median_days"),
        F.max(days).cast("long").alias("max_days"),
    )
    return (sites.join(agg, "site_id", "left")
            .fillna(0, ["patients", "stays"])
            .select("site_id", "patients", "stays", F.col("mean_days").cast("double"),
                    F.col("median_days").cast("double"), "max_days"))


# ---------------------------------------------------------------- labs

def lab_trends(labs: DataFrame, tests=TREND_TESTS) -> DataFrame:
    """Least-squares slope of value against visit number per patient and test.

    Visits (rows with patient, value and date) are numbered 0..n-1 by date,
    then lab_result_id.  Positions come from `group_rank`, which splits each
    patient's history by day, so a patient holding a large share of all
    results is not processed by one task.  With x = 0..n-1 the slope is
    6 * T / (n (n^2 - 1)), T = 2 * sum(x * y) - (n - 1) * sum(y); T is summed
    in decimals of 14 places so that a flat series has slope exactly 0
    (improving).  Series with values too large for that use floating point.
    """
    base = labs.where(F.col("test_name").isin(*tests) & F.col("patient_id").isNotNull()
                      & F.col("test_value").isNotNull() & F.col("collection_date").isNotNull()
                      ).select("patient_id", "test_name", "lab_result_id", "test_value",
                               "collection_date")
    ranked = group_rank(base, ["patient_id", "test_name"], "collection_date",
                        [F.col("lab_result_id").asc_nulls_last()], out="visit")
    y = F.col("test_value").try_cast("decimal(28,14)")
    agg = ranked.groupBy("patient_id", "test_name").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.try_sum(y * (F.col("visit") * 2).cast("decimal(9,0)")).alias("_sxy"),
        F.try_sum(y).alias("_sy"),
        F.count(y).alias("_exact"),
        F.regr_slope("test_value", "visit").alias("_slope"),
        F.min_by("test_value", "visit").alias("_first"),
        F.max_by("test_value", "visit").alias("_last"),
    ).where(F.col("n_visits") >= 2)
    n = F.col("n_visits")
    t = F.try_subtract(F.col("_sxy"), F.try_multiply(F.col("_sy").try_cast("decimal(28,14)"), (n - 1).cast("decimal(9,0)")))
    nd = n.cast("double")
    slope = F.coalesce(F.when(F.col("_exact") == n, t.cast("double") * 6.0 / (nd * (nd * nd - 1.0))), F.col("_slope"))
    return agg.select(
        "patient_id", "test_name", "n_visits",
        round_half_even(F.col("_first"), 4).alias("first_value"),
        round_half_even(F.col("_last"), 4).alias("last_value"),
        round_half_even(slope, 6).alias("slope"),
        F.when(slope > 0, F.lit("worsening")).otherwise(F.lit("improving")).alias("trend"),
    )


def _range_bounds(lab_ranges: DataFrame) -> DataFrame:
    return bounded_broadcast(lab_ranges.select(
        "test_name", F.col("unit"),
        F.col("normal_low_v").alias("normal_low"), F.col("normal_high_v").alias("normal_high"),
        F.col("critical_low_v").alias("critical_low"),
        F.col("critical_high_v").alias("critical_high")))


def _outside(v, lo, hi):
    return F.coalesce((v < F.col(lo)) | (v > F.col(hi)), F.lit(False))


def _weighted_statistics(counts: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Statistics per test of values that occur n times each."""
    v, n = F.col("value"), F.col("n")
    means = counts.groupBy("test_name").agg((F.sum(v * n) / F.sum(n)).alias("_mean"))
    total = F.sum(n)
    stats = counts.join(means, "test_name").join(_range_bounds(lab_ranges), "test_name", "left").groupBy("test_name").agg(
        total.alias("n_results"),
        F.max("_mean").alias("_mean"),
        F.when(total > 1, F.sqrt(F.sum(n * (v - F.col("_mean")) ** 2) / (total - 1))).alias("_std"),
        F.max("normal_low").alias("normal_low"),
        F.max("normal_high").alias("normal_high"),
        F.sum(F.when(_outside(v, "normal_low", "normal_high"), n).otherwise(0)).alias("out_of_range_count"),
        F.sum(F.when(_outside(v, "critical_low", "critical_high"), n).otherwise(0)).alias("critical_flag_count"),
    )
    return stats.join(exact_quantiles(counts, ["test_name"], [0.5, 0.25, 0.75]), "test_name").withColumnRenamed("quantiles", "_q")


def lab_statistics(labs: DataFrame, lab_ranges: DataFrame, trends: DataFrame,
                   exact: bool = True, trend_tests=TREND_TESTS) -> DataFrame:
    """Per test: count, mean, median, std, quartiles, range violations, trends.

    Everything comes from one table of how often each value occurs.  `exact=False`
    swaps the exact quartiles for `percentile_approx` over all results, with a rank
    error well inside 1%, and stores nothing.
    """
    v = F.col("test_value")
    vals = labs.where(F.col("test_name").isNotNull() & v.isNotNull()) \
        .select("test_name", "test_value")
    if exact:
        return lab_statistics_from_counts(value_counts(vals, ["test_name"], "test_value"), lab_ranges, trends, trend_tests)
    stats = vals.join(_range_bounds(lab_ranges), "test_name", "left").groupBy("test_name").agg(
        F.count(v).alias("n_results"),
        F.avg(v).alias("_mean"),
        F.percentile_approx(v, _quartiles(), 10000).alias("_q"),
        F.stddev_samp(v).alias("_std"),
        F.max("normal_low").alias("normal_low"),
        F.max("normal_high").alias("normal_high"),
        F.count_if(_outside(v, "normal_low", "normal_high")).alias("out_of_range_count"),
        F.count_if(_outside(v, "critical_low", "critical_high")).alias("critical_flag_count"),
    )
    return _with_trend_counts(stats, trends, False, trend_tests)


def lab_statistics_from_counts(counts: DataFrame, lab_ranges: DataFrame, trends: DataFrame,
                               trend_tests=TREND_TESTS) -> DataFrame:
    """`lab_statistics` from how often each value occurs: test_name, value, n."""
    return _with_trend_counts(_weighted_statistics(counts, lab_ranges), trends, True, trend_tests)


def _with_trend_counts(stats: DataFrame, trends: DataFrame, exact: bool, trend_tests) -> DataFrame:
    counts = trends.groupBy("test_name").agg(
        F.count_if(F.col("trend") == "worsening").alias("_w"),
        F.count_if(F.col("trend") == "improving").alias("_i"))
    tracked = F.col("test_name").isin(*trend_tests)
    r4 = (lambda c: round_half_even(c, 4)) if exact else (lambda c: c)
    return stats.join(counts, "test_name", "left").select(
        "test_name", "n_results",
        round_half_even(F.col("_mean"), 4).alias("mean"),
        r4(F.col("_q")[0]).alias("median"),
        round_half_even(F.col("_std"), 4).alias("std"),
        r4(F.col("_q")[1]).alias("p25"),
        r4(F.col("_q")[2]).alias("p75"),
        "normal_low", "normal_high", "out_of_range_count", "critical_flag_count",
        round_half_even(F.col("out_of_range_count") * 100.0 / F.col("n_results"), 2)
        .alias("pct_out_of_range"),
        F.when(tracked, F.coalesce("_w", F.lit(0))).cast("long").alias("patients_worsening"),
        F.when(tracked, F.coalesce("_i", F.lit(0))).cast("long").alias("patients_improving"),
    )


def lab_statistics_stacked(stats: DataFrame, trends: DataFrame) -> DataFrame:
    """The older published shape: trend counts stacked below the statistics.

    With trends: statistics rows with null counts, then one row per trended
    test holding only the two counts.  Without trends: statistics with both
    counts 0.  Every number is a double.
    """
    num = [c for c in stats.columns if c != "test_name"]
    has_trends = trends.select(F.count(F.lit(1))).scalar() > 0
    counts = trends.groupBy("test_name").agg(
        F.count_if(F.col("trend") == "worsening").cast("double").alias("patients_worsening"),
        F.count_if(F.col("trend") == "improving").cast("double").alias("patients_improving"))
    top = stats.select("test_name", *[
        F.when(has_trends, F.lit(None).cast("double")).otherwise(F.lit(0.0)).alias(c)
        if c in ("patients_worsening", "patients_improving") else F.col(c).cast("double").alias(c)
        for c in num])
    bottom = counts.where(has_trends).select(
        "test_name", *[F.col(c) if c in ("patients_worsening", "patients_improving")
                       else F.lit(None).cast("double").alias(c) for c in num])
    return top.unionByName(bottom)


def top_tests(labs: DataFrame, k: int = 4) -> DataFrame:
    """The k tests with the most non-null values (ties by name), ranked 1..k."""
    counts = labs.where(F.col("test_name").isNotNull()).groupBy("test_name") \
        .agg(F.count("test_value").alias("n_values"))
    top = counts.orderBy(F.desc("n_values"), F.asc("test_name")).limit(k)
    w = Window.orderBy(F.desc("n_values"), F.asc("test_name"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def lab_monthly_summary(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Results, patients, mean value and out-of-range values per test and month."""
    v = F.col("test_value")
    base = labs.where(F.col("test_name").isNotNull() & F.col("collection_date").isNotNull())
    j = base.join(_range_bounds(lab_ranges), "test_name", "left")
    return j.groupBy("test_name", F.trunc("collection_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("patient_id").alias("patients"),
        F.count(v).alias("n_values"),
        F.avg(v).alias("mean_value"),
        F.count_if(_outside(v, "normal_low", "normal_high")).alias("out_of_range"),
    )


def lab_results_for_test(labs: DataFrame, lab_ranges: DataFrame, test: str = "hba1c") -> DataFrame:
    """All cleaned results of one test with normal and critical range flags.

    Reading the refined zone partitioned by test_name, the filter prunes to
    the one partition directory.
    """
    from carelake.plans.cleaning import LAB_COLUMNS
    v = F.col("test_value")
    rows = labs.where(F.col("test_name") == test).select(*LAB_COLUMNS)
    j = rows.join(_range_bounds(lab_ranges).drop("unit"), "test_name", "left")
    return j.select(*LAB_COLUMNS,
                    _outside(v, "normal_low", "normal_high").alias("out_of_range"),
                    _outside(v, "critical_low", "critical_high").alias("critical"))


def test_name_catalog(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Raw test spellings with their normalised name, rows, values, range presence."""
    names = bounded_broadcast(lab_ranges.select("test_name").distinct()
                              .withColumn("_has", F.lit(True)))
    agg = labs.groupBy(F.col("_raw_test_name").alias("raw_name")).agg(
        F.first("test_name").alias("test_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count("test_value").alias("values"))
    return agg.join(names, "test_name", "left").select(
        "raw_name", "test_name", "rows", "values",
        F.coalesce("_has", F.lit(False)).alias("has_range"))


# ---------------------------------------------------------------- diagnoses

def diagnosis_frequency(diagnoses: DataFrame, patients: DataFrame, chapters: DataFrame,
                        mode: str = "prefix", k: int = 15) -> DataFrame:
    """Top k chapters by distinct patients, with the share of known patients.

    Orphan patients count in the numerator, so the share may exceed 100.
    """
    dx = with_chapter(diagnoses.where(F.col("patient_id").isNotNull()),
                      "icd10_code", chapters, mode)
    counts = dx.groupBy("chapter").agg(F.count_distinct("patient_id").alias("patient_count"))
    known = patients.where(F.col("patient_id").isNotNull()) \
        .select(F.count_distinct("patient_id")).scalar()
    top = counts.orderBy(F.desc("patient_count"), F.asc("chapter")).limit(k)
    return top.select(
        "chapter", "patient_count",
        F.when(known > 0, round_half_even(F.col("patient_count") * 100.0 / known, 2))
        .alias("pct_of_patients"))


def chapter_ranking(freq: DataFrame) -> DataFrame:
    """diagnosis_frequency rows ranked 1.. by patients, ties by chapter."""
    w = Window.orderBy(F.desc("patient_count"), F.asc("chapter"))
    return freq.select(F.row_number().over(w).cast("int").alias("rank"), "chapter",
                       "patient_count", "pct_of_patients")


def icd_code_catalog(diagnoses: DataFrame, chapters: DataFrame) -> DataFrame:
    """Normalised codes (null included) with chapter, rows and distinct patients."""
    codes = diagnoses.groupBy("icd10_code").agg(
        F.count(F.lit(1)).alias("diagnoses"),
        F.count_distinct("patient_id").alias("patients"))
    return with_chapter(codes, "icd10_code", chapters).select(
        "icd10_code", "chapter", "diagnoses", "patients")


def chapter_patients_approx(diagnoses: DataFrame, chapters: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct patients per chapter, every chapter.

    Distinct counts come from theta sketches with a relative standard deviation
    of `rsd` at most, which are exact until a sketch is full (1 / rsd^2 values).
    """
    dx = with_chapter(diagnoses.where(F.col("patient_id").isNotNull()),
                      "icd10_code", chapters)
    return dx.groupBy("chapter").agg(
        F.count(F.lit(1)).alias("diagnoses"),
        F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", ceil(log2(1 / rsd ** 2)))).alias("patients"))


def chapter_cooccurrence(diagnoses: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct patients per unordered pair of different chapters.

    Each patient's distinct chapters (at most the number of chapters) are
    paired within that patient only, so the fan-out per patient is bounded
    by the chapter count, not by the patient's number of diagnoses.
    """
    dx = with_chapter(diagnoses.where(F.col("patient_id").isNotNull()),
                      "icd10_code", chapters)
    per_patient = dx.select("patient_id", "chapter").distinct()
    a = per_patient.alias("a")
    b = per_patient.alias("b")
    pairs = a.join(b, (F.col("a.patient_id") == F.col("b.patient_id"))
                   & (F.col("a.chapter") < F.col("b.chapter")))
    return pairs.groupBy(F.col("a.chapter").alias("chapter_a"),
                         F.col("b.chapter").alias("chapter_b")) \
        .agg(F.count(F.lit(1)).alias("patients"))


# ---------------------------------------------------------------- variants

def _pathogenic(variants: DataFrame) -> DataFrame:
    return variants.where(F.col("clinical_significance").isin(*PATHOGENIC_CLASSES))


def variant_hotspots(variants: DataFrame, k: int = 5) -> DataFrame:
    """Top k genes by reliable (likely) pathogenic calls with frequency summary."""
    calls = _pathogenic(variants).where(F.col("gene").isNotNull())
    agg = calls.groupBy("gene").agg(
        F.count("variant_id").alias("variant_count"),
        F.avg("allele_frequency").alias("_m"),
        F.count_distinct("patient_id").alias("unique_patients"))
    top = agg.orderBy(F.desc("variant_count"), F.asc("gene")).limit(k)
    quartiles = exact_quantiles(value_counts(calls, ["gene"], "allele_frequency"), ["gene"], [0.25, 0.75])
    return top.join(quartiles, "gene", "left").select(
        "gene", "variant_count",
        round_half_even(F.col("_m"), 4).alias("mean_allele_frequency"),
        round_half_even(F.col("quantiles")[0], 4).alias("af_p25"),
        round_half_even(F.col("quantiles")[1], 4).alias("af_p75"),
        "unique_patients")


def variant_gene_summary(variants: DataFrame) -> DataFrame:
    """Reliable calls, patients and exact frequency quartiles per gene and significance
    class, both as stored; calls without a gene form groups of their own."""
    by = ["gene", "clinical_significance"]
    agg = variants.groupBy(*by).agg(F.count("*").alias("calls"), F.count_distinct("patient_id").alias("patients"))
    quartiles = exact_quantiles(value_counts(variants, by, "allele_frequency"), by, [0.25, 0.5, 0.75]).select(
        F.struct(*by).alias("_group"), *[F.col("quantiles")[i].alias(c) for i, c in enumerate(("af_p25", "af_median", "af_p75"))])
    return agg.join(quartiles, F.struct(*by) == F.col("_group")).select(*agg.columns, "af_p25", "af_median", "af_p75")


def pathogenic_carriers(variants: DataFrame, patients: DataFrame) -> DataFrame:
    """Per carrier: pathogenic call count, sorted distinct genes, orphan flag."""
    from carelake.operators.linking import flag_orphans
    agg = _pathogenic(variants).where(F.col("patient_id").isNotNull()).groupBy("patient_id") \
        .agg(F.count(F.lit(1)).alias("variant_count"),
             F.array_sort(F.collect_set("gene")).alias("genes"))
    return flag_orphans(agg, patients, flag="orphan").select(
        "patient_id", "variant_count", "genes", "orphan")


def variant_depth_grid(variants: DataFrame, classes=None) -> DataFrame:
    """Counts of reliable calls by significance, 0.05-wide frequency bin and
    50-read depth band."""
    from carelake.config import SIGNIFICANCE_CLASSES
    classes = classes or SIGNIFICANCE_CLASSES
    v = variants.where(F.col("clinical_significance").isin(*classes))
    return v.groupBy(
        "clinical_significance",
        F.ceil(F.col("allele_frequency") / 0.05).cast("int").alias("af_bin"),
        (F.floor(F.col("read_depth") / 50) * 50).cast("long").alias("depth_bin"),
    ).agg(F.count(F.lit(1)).alias("variants"),
          F.count_distinct("patient_id").alias("patients"))


# ---------------------------------------------------------------- cohort

def _hba1c_evidence(labs: DataFrame, threshold: float) -> DataFrame:
    return labs.where((F.col("test_name") == "hba1c") & (F.col("test_value") > threshold)
                      & F.col("patient_id").isNotNull())


def high_risk_patients(labs: DataFrame, variants: DataFrame, patients: DataFrame,
                       threshold: float = HBA1C_THRESHOLD) -> DataFrame:
    """Patients with an HbA1c above `threshold` and a reliable pathogenic call.

    Both evidence sides are aggregated per patient first (partial
    aggregation absorbs hot patients), then inner-joined, then enriched with
    demographics by a left join; patients without demographics stay.
    """
    hb = _hba1c_evidence(labs, threshold).groupBy("patient_id") \
        .agg(F.max("test_value").alias("_max"))
    pv = _pathogenic(variants).where(F.col("patient_id").isNotNull()).groupBy("patient_id") \
        .agg(F.count(F.lit(1)).alias("pathogenic_variant_count"))
    demo = one_row_per_patient(patients).withColumn("_known", F.lit(True))
    cohort = hb.join(pv, "patient_id").join(demo, "patient_id", "left")
    return cohort.select(
        "patient_id",
        round_half_even(F.col("_max"), 2).alias("max_hba1c"),
        "pathogenic_variant_count",
        F.col("_known").isNull().alias("demographics_missing"),
        "sex", "age_years", "site_id",
    ).orderBy(F.desc("max_hba1c"), F.asc("patient_id"))


def high_risk_lineage(labs: DataFrame, variants: DataFrame, cohort: DataFrame,
                      threshold: float = HBA1C_THRESHOLD) -> DataFrame:
    """The lab and variant records that put each cohort patient in the cohort."""
    ids = cohort.select("patient_id")
    lab_rows = _hba1c_evidence(labs, threshold).join(ids, "patient_id", "left_semi").select(
        "patient_id", F.lit("lab_results").alias("source_table"),
        F.col("lab_result_id").alias("record_id"), F.col("test_value").alias("value"))
    var_rows = _pathogenic(variants).join(ids, "patient_id", "left_semi").select(
        "patient_id", F.lit("variants").alias("source_table"),
        F.col("variant_id").alias("record_id"), F.col("allele_frequency").alias("value"))
    return lab_rows.unionByName(var_rows)


# ---------------------------------------------------------------- notes

def classified_notes(notes: DataFrame) -> DataFrame:
    """Notes with the keyword-rule category and whether it equals the label."""
    from carelake.plans.cleaning import NOTE_COLUMNS
    pred = classify_keywords(F.col("note_category"))
    return notes.select(*NOTE_COLUMNS).withColumn("predicted_category", pred).withColumn(
        "classification_correct",
        F.coalesce(F.col("predicted_category") == F.col("expected_category"), F.lit(False)))


def classifier_accuracy(classified: DataFrame) -> DataFrame:
    """Notes, correct predictions and accuracy per expected label and overall."""
    counts = (F.count(F.lit(1)).alias("notes"), F.count_if("classification_correct").alias("correct"))
    per_label = classified.groupBy("expected_category").agg(*counts)
    overall = classified.agg(*counts).select(F.lit("ALL").alias("expected_category"), "notes", "correct")
    return per_label.unionAll(overall).select(
        "expected_category", "notes", "correct",
        F.when(F.col("notes") > 0, F.col("correct") / F.col("notes")).alias("accuracy"))
