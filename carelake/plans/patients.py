"""Unified patient dimension and fact linking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import age_years
from carelake.operators.linking import flag_orphans
from carelake.plans.cleaning import PATIENT_COLUMNS

UNIFIED_COLUMNS = PATIENT_COLUMNS + ("age_years", "dob_missing")
IDENTIFIER_COLUMNS = ("first_name", "last_name", "contact_phone", "contact_email")


def unify_patients(flat: DataFrame, nested: DataFrame, as_of=None) -> DataFrame:
    """Both cleaned sites in one table (no cross-site dedup), with age and flag.

    ``age_years`` is whole days to `as_of` / 365.25 rounded half to even to
    one decimal; ``dob_missing`` is true exactly when the birth date is null.
    """
    both = flat.select(*PATIENT_COLUMNS).unionByName(nested.select(*PATIENT_COLUMNS))
    return both.withColumns({
        "age_years": age_years(F.col("date_of_birth"), as_of),
        "dob_missing": F.col("date_of_birth").isNull(),
    })


def pii_split(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split unified patients into an analytic table without direct identifiers
    and a restricted table of (site_id, patient_id, identifiers)."""
    analytic = patients.select(*[c for c in UNIFIED_COLUMNS if c not in IDENTIFIER_COLUMNS])
    restricted = patients.select("site_id", "patient_id", *IDENTIFIER_COLUMNS)
    return analytic, restricted


def one_row_per_patient(patients: DataFrame) -> DataFrame:
    """Demographics keyed by patient_id: when an id occurs at both sites, the
    row of the alphabetically first site is used."""
    return (patients.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.min_by(F.struct("sex", "age_years", "site_id"), F.col("site_id")).alias("d"))
            .select("patient_id", "d.sex", "d.age_years", "d.site_id"))


FACT_KEYS = {
    "lab_results": "lab_result_id",
    "diagnoses": "diagnosis_id",
    "medications": "medication_id",
    "clinical_notes": "note_id",
    "variants": "variant_id",
}


def link_facts(facts: dict[str, DataFrame], patients: DataFrame) -> DataFrame:
    """One row per fact record of the five fact tables with ``orphan_record``.

    The five tables are stacked as (table, record_id, patient_id) and linked
    with a single existence join against the distinct patient ids.
    """
    stacked = reduce(DataFrame.unionByName, [
        facts[t].select(F.lit(t).alias("table"), F.col(k).alias("record_id"), "patient_id")
        for t, k in FACT_KEYS.items()
    ])
    return flag_orphans(stacked, patients).select("table", "record_id", "patient_id",
                                                  "orphan_record")


def link_facts_from_refined(spark, refined_dir: str, schemas: dict) -> DataFrame:
    """link_facts rows read from refined fact tables that carry orphan_record."""
    return reduce(DataFrame.unionByName, [
        spark.read.schema(schemas[t]).parquet(f"{refined_dir}/{t}").select(
            F.lit(t).alias("table"), F.col(k).alias("record_id"), "patient_id", "orphan_record")
        for t, k in FACT_KEYS.items()
    ])


def orphan_rates(linked: DataFrame) -> DataFrame:
    """Records and orphans per fact table, all five tables present."""
    from carelake.functions import round_half_even
    spark = linked.sparkSession
    names = spark.createDataFrame([(t,) for t in FACT_KEYS], "dataset string")
    counts = linked.groupBy(F.col("table").alias("dataset")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("orphan_record")).alias("orphans"),
    )
    out = names.join(counts, "dataset", "left").fillna(0, ["records", "orphans"])
    return out.select(
        "dataset", "records", "orphans",
        F.when(F.col("records") > 0,
               round_half_even(F.col("orphans") * 100.0 / F.col("records"), 2)).alias("pct_orphan"),
    )
