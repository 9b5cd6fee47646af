"""Anomaly rules A1-A5 and their union.

Every rule returns (patient_id, anomaly_type, detail, severity).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake import config
from carelake.functions import format_decimal, format_one_decimal, round_half_even, strip_ws
from carelake.functions.dates import as_of_lit, unrounded_age
from carelake.operators.lookup import bounded_broadcast
from carelake.operators.ranking import group_rank

ANOMALY_COLUMNS = ("patient_id", "anomaly_type", "detail", "severity")
ACTIVE_STATUSES = ("active", "ongoing")


def _flag(df: DataFrame, kind: tuple[str, str], detail) -> DataFrame:
    return df.select("patient_id", F.lit(kind[0]).alias("anomaly_type"),
                     detail.alias("detail"), F.lit(kind[1]).alias("severity"))


def impossible_age(patients: DataFrame, as_of=None) -> DataFrame:
    """A1: birth date after the reference date, or an unrounded age above 130."""
    dob = F.col("date_of_birth")
    age = unrounded_age(dob, as_of)
    hits = patients.where(dob.isNotNull() & ((dob > as_of_lit(as_of)) | (age > 130)))
    detail = F.concat(F.lit("DOB="), F.date_format(dob, "yyyy-MM-dd"),
                      F.lit(" 00:00:00, computed_age="),
                      format_one_decimal(round_half_even(age, 1)))
    return _flag(hits, config.A1, detail)


def age_diagnosis_mismatch(patients: DataFrame, diagnoses: DataFrame,
                           max_age: float = 10.0, prefix: str = "E11") -> DataFrame:
    """A2: a type 2 diabetes code on a patient currently younger than `max_age`.

    One row per patient id, however many diagnoses; a semi join replaces a
    per-id lookup.
    """
    coded = diagnoses.where(F.col("icd10_code").startswith(prefix)).select("patient_id")
    young = (patients.where(F.col("patient_id").isNotNull() & (F.col("age_years") < max_age))
             .groupBy("patient_id").agg(F.min_by("age_years", "site_id").alias("age")))
    hits = young.join(coded, "patient_id", "left_semi")
    detail = F.concat(F.lit("Type 2 diabetes (E11) diagnosed in patient aged "),
                      format_one_decimal(F.col("age")), F.lit(" years"))
    return _flag(hits, config.A2, detail)


def critical_lab(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """A3: a value strictly outside its test's critical range (bounds as written)."""
    bounds = bounded_broadcast(lab_ranges.where(
        F.col("critical_low_v").isNotNull() & F.col("critical_high_v").isNotNull()
    ).select("test_name", "critical_low", "critical_high", "critical_low_v", "critical_high_v"))
    v = F.col("test_value")
    hits = labs.where(v.isNotNull()).join(bounds, "test_name").where(
        (v < F.col("critical_low_v")) | (v > F.col("critical_high_v")))
    detail = F.concat(F.col("test_name"), F.lit("="), format_decimal(v),
                      F.lit(" (critical range "), F.col("critical_low"), F.lit("–"),
                      F.col("critical_high"), F.lit(")"))
    return hits.select("lab_result_id", "patient_id", F.lit(config.A3[0]).alias("anomaly_type"),
                       detail.alias("detail"), F.lit(config.A3[1]).alias("severity"))


def active_orders(medications: DataFrame) -> DataFrame:
    """Orders whose status reads active or ongoing, with patient and drug."""
    return medications.where(F.lower(F.col("status")).isin(*ACTIVE_STATUSES)
                             & F.col("patient_id").isNotNull()
                             & F.col("medication_name").isNotNull())


def overlap_pairs(medications: DataFrame) -> DataFrame:
    """Neighbouring active orders of one patient and drug whose periods overlap.

    Orders with a start date are numbered per (patient, drug) by start date,
    then medication_id (nulls last) using `group_rank`; each order is joined
    to the order numbered one higher.  The join key includes the position,
    so a patient with very many orders is spread across tasks.
    """
    base = active_orders(medications).where(F.col("start_date").isNotNull()).select(
        "patient_id", "medication_name", "medication_id", "start_date", "end_date")
    ranked = group_rank(base, ["patient_id", "medication_name"], "start_date",
                        [F.col("medication_id").asc_nulls_last()], out="pos")
    earlier = ranked.alias("e")
    nxt = ranked.select("patient_id", "medication_name",
                        (F.col("pos") - 1).alias("pos"),
                        F.col("medication_id").alias("next_id"),
                        F.col("start_date").alias("next_start"))
    pairs = earlier.join(nxt, ["patient_id", "medication_name", "pos"])
    return pairs.where(F.col("end_date").isNotNull() & (F.col("next_start") < F.col("end_date")))


def medication_overlap(medications: DataFrame) -> DataFrame:
    """A4: one flag per overlapping neighbour pair."""
    pairs = overlap_pairs(medications)
    detail = F.concat(F.col("medication_name"), F.lit(": records "),
                      F.coalesce(F.col("medication_id"), F.lit("None")), F.lit(" and "),
                      F.coalesce(F.col("next_id"), F.lit("None")), F.lit(" overlap"))
    return _flag(pairs, config.A4, detail)


def chromosome_mismatch(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """A5: a known gene (trimmed, exact case) whose trimmed chromosome differs
    from the gene table; a null chromosome reads as None and is flagged."""
    ref = bounded_broadcast(genes.select(F.col("gene").alias("_g"),
                                         F.col("chromosome").alias("_expected")))
    g = strip_ws(F.col("gene"))
    c = F.coalesce(strip_ws(F.col("chromosome")), F.lit("None"))
    hits = variants.withColumns({"_gt": g, "_ct": c}).join(ref, F.col("_gt") == F.col("_g")) \
        .where(~F.col("_ct").eqNullSafe(F.col("_expected")))
    detail = F.concat(F.lit("Gene "), F.col("_gt"), F.lit(" listed on "), F.col("_ct"),
                      F.lit(" but expected "), F.coalesce(F.col("_expected"), F.lit("None")))
    return _flag(hits, config.A5, detail)


def anomaly_flags(patients, labs, diagnoses, medications, variants, lab_ranges, genes,
                  as_of=None) -> DataFrame:
    """All five rules, stacked with repeats kept."""
    parts = [
        impossible_age(patients, as_of),
        age_diagnosis_mismatch(patients, diagnoses),
        critical_lab(labs, lab_ranges).select(*ANOMALY_COLUMNS),
        medication_overlap(medications),
        chromosome_mismatch(variants, genes),
    ]
    return reduce(DataFrame.unionByName, parts)


def anomaly_counts(flags: DataFrame) -> DataFrame:
    """Flags and distinct flagged patients per type, all five types present."""
    types = flags.sparkSession.createDataFrame([(t,) for t in config.ANOMALY_TYPES],
                                               "anomaly_type string")
    counts = flags.groupBy("anomaly_type").agg(
        F.count(F.lit(1)).alias("flags"), F.count_distinct("patient_id").alias("patients"))
    return types.join(counts, "anomaly_type", "left").fillna(0, ["flags", "patients"])
