"""Patients over time: lab values around a drug's start, and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.asof import nearest_readings
from carelake.operators.versions import version_chain
from carelake.plans import cleaning
from carelake.sources.tables import ARRIVAL

HISTORY_COLUMNS = ("site_id", "patient_id", "version", "is_current", "changed_columns", "first_name", "last_name",
                   "date_of_birth", "sex", "blood_group", "admission_dt", "discharge_dt", "contact_phone",
                   "contact_email", "site")


def lab_change_after_drug_start(medications: DataFrame, labs: DataFrame) -> DataFrame:
    """Per drug and lab test: mean value before and after patients first took the drug.

    Counts patients with a result on both sides of their first start, each once, and
    how many of them fell.  Orders of any status count.
    """
    starts = medications.dropna(subset=["patient_id", "medication_name", "start_date"]).groupBy(
        "patient_id", "medication_name").agg(F.min("start_date").alias("day"))
    results = labs.dropna(subset=["patient_id", "test_name", "test_value", "collection_date"]).select(
        "patient_id", "test_name", F.col("collection_date").alias("day"), "test_value", "lab_result_id")
    asked = starts.join(results.select("patient_id", "test_name").distinct(), "patient_id")
    around = nearest_readings(asked, results, ["patient_id", "test_name"], "day", "test_value", "lab_result_id")
    return around.dropna(subset=["before", "after"]).groupBy("medication_name", "test_name").agg(
        F.count("*").alias("patients"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
        F.count_if(F.col("after") < F.col("before")).alias("fell"))


def patient_record_history(flat_raw: DataFrame, nested_raw: DataFrame) -> DataFrame:
    """Every delivered version of each patient record of both sites, cleaned.

    A row equal to the patient's row before it is no new version; a return to earlier
    values is one.  Rows without a patient id are left out.
    """
    both = cleaning.clean_patients_flat(flat_raw, every_row=True).unionByName(
        cleaning.clean_patients_nested(nested_raw, every_row=True))
    both = both.where(F.col("patient_id").isNotNull()).select(*cleaning.PATIENT_COLUMNS, ARRIVAL)
    columns = [c for c in cleaning.PATIENT_COLUMNS if c not in ("site_id", "patient_id")]
    return version_chain(both, ["site_id", "patient_id"], columns).select(*HISTORY_COLUMNS)
