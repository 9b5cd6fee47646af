"""Audits of the raw sources and cross-table patient views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.ranking import group_rank
from carelake.plans.tables import SourceTables
from carelake.sources.tables import ARRIVAL, INTERNAL, RAW_TABLES


def _positions(raw: DataFrame) -> DataFrame:
    """Zero-based position of each file's first row within the whole table."""
    files = raw.groupBy(F.col(f"{ARRIVAL}.file").alias("_file")).agg(
        F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0))) \
        .drop("_rows")


def duplicate_conflicts(t: SourceTables, tables=RAW_TABLES) -> DataFrame:
    """Record ids (first column, null as one id) on more than one raw row.

    copies counts the rows; versions counts distinct rows comparing every
    column (null equals null, NaN equals NaN); first_position is the
    zero-based file-order position of the id's first row.
    """
    parts = []
    for name in tables:
        raw = t.raw(name)
        cols = [c for c in raw.columns if c not in INTERNAL]
        key = cols[0]
        # Repeated ids first, from a narrow aggregate on the id alone; whole
        # rows are then compared only for those ids.
        repeated = raw.groupBy(F.col(key).alias("_k")).agg(
            F.count(F.lit(1)).alias("copies"), F.min(ARRIVAL).alias("_first")
        ).where(F.col("copies") > 1)
        rows = raw.join(repeated.select("_k"), raw[key].eqNullSafe(F.col("_k")), "left_semi")
        versions = rows.groupBy(F.col(key).alias("_k")).agg(
            F.count_distinct(F.struct(*cols)).alias("versions"))
        agg = repeated.join(versions, repeated["_k"].eqNullSafe(versions["_k"])).select(
            repeated["_k"].cast("string").alias("record_id"), "copies", "versions", "_first")
        located = agg.join(_positions(raw), F.col("_first.file") == F.col("_file"), "left")
        parts.append(located.select(
            F.lit(name).alias("dataset"), "record_id", "copies", "versions",
            (F.col("_offset") + F.col("_first.pos")).cast("long").alias("first_position")))
    return reduce(DataFrame.unionByName, parts)


_DATE_COLUMNS = (
    ("alpha_patients", "alpha", ("date_of_birth", "admission_dt", "discharge_dt")),
    ("beta_patients", "beta", ("date_of_birth", "admission_dt", "discharge_dt")),
    ("lab_results", "labs", ("collection_date",)),
    ("diagnoses", "diagnoses", ("diagnosis_date",)),
    ("medications", "medications", ("start_date", "end_date")),
    ("clinical_notes", "notes", ("note_date",)),
    ("variants", "variants_deduped", ("sample_date",)),
)


def date_parse_failures(t: SourceTables) -> DataFrame:
    """Per source and date column: kept rows, missing dates, unparseable dates.

    Counted on rows kept after dedup (variants before the reliability
    filter); a date nulled for preceding its start counts as neither.
    """
    parts = []
    for dataset, attr, columns in _DATE_COLUMNS:
        df = getattr(t, attr)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            txt = F.col(f"_txt_{c}")
            nulled = F.lit(False)
            if c == "discharge_dt":
                nulled = F.col("_discharge_nulled")
            elif c == "end_date":
                nulled = F.col("_end_nulled")
            aggs += [F.count_if(txt.isNull()).alias(f"m_{c}"),
                     F.count_if(txt.isNotNull() & F.col(c).isNull() & ~nulled).alias(f"u_{c}")]
        agg = df.agg(*aggs)
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("column"),
                     F.col("rows").alias("rows"), F.col(f"m_{c}").alias("missing"),
                     F.col(f"u_{c}").alias("unparsed")) for c in columns]))))
    return reduce(DataFrame.unionByName, parts)


_FACTS = (("labs", "lab_results", "lab_result_id", "collection_date", "test_name"),
          ("diagnoses", "diagnoses", "diagnosis_id", "diagnosis_date", "icd10_code"),
          ("medications", "medications", "medication_id", "start_date", "medication_name"),
          ("notes", "clinical_notes", "note_id", "note_date", "note_category"),
          ("variants", "variants", "variant_id", "sample_date", "gene"))


def patient_fact_profile(t: SourceTables) -> DataFrame:
    """One row per patient id seen anywhere, with record counts per fact table.

    All sources are stacked as (patient_id, table) and counted in a single
    aggregate; its map-side combine absorbs a patient holding a large share
    of the rows.
    """
    stacked = [t.patients.select("patient_id", F.lit("patients").alias("_t"))]
    stacked += [getattr(t, attr).select("patient_id", F.lit(attr).alias("_t"))
                for attr, *_ in _FACTS]
    rows = reduce(DataFrame.unionByName, stacked).where(F.col("patient_id").isNotNull())
    return rows.groupBy("patient_id").agg(
        *[F.count_if(F.col("_t") == attr).alias(attr) for attr, *_ in _FACTS],
        F.max(F.col("_t") == "patients").alias("has_demographics"))


def patient_timeline(t: SourceTables, notes: DataFrame | None = None) -> DataFrame:
    """Dated events per patient across the fact tables, numbered from 1 by date,
    then source, then record id (nulls last).  `notes` may replace the cleaned notes."""
    events = reduce(DataFrame.unionByName, [
        (notes if attr == "notes" and notes is not None else getattr(t, attr)).select("patient_id", F.col(date).alias("event_date"),
                                F.lit(source).alias("source"), F.col(key).alias("record_id"),
                                F.col(code).alias("code"))
        for attr, source, key, date, code in _FACTS])
    events = events.where(F.col("patient_id").isNotNull() & F.col("event_date").isNotNull())
    ranked = group_rank(events, ["patient_id"], "event_date",
                        [F.col("source").asc(), F.col("record_id").asc_nulls_last()], out="_r")
    return ranked.select("patient_id", (F.col("_r") + 1).alias("seq"), "event_date", "source",
                         "record_id", "code")
