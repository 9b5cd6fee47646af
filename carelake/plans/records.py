"""Cleaned records of several sources in one table of named text fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.plans import cleaning
from carelake.plans.tables import SourceTables

_SOURCES = (("alpha_patients", "alpha", "patient_id", cleaning.PATIENT_COLUMNS),
            ("beta_patients", "beta", "patient_id", cleaning.PATIENT_COLUMNS),
            ("diagnoses", "diagnoses", "diagnosis_id", cleaning.DIAGNOSIS_COLUMNS),
            ("medications", "medications", "medication_id", cleaning.MEDICATION_COLUMNS),
            ("clinical_notes", "notes", "note_id", cleaning.NOTE_COLUMNS))


def cleaned_records(t: SourceTables) -> DataFrame:
    """One row per cleaned patient, diagnosis, order and note: source, record_id, and
    its other values as text by column name; null values are left out."""
    def record(source: str, attribute: str, key: str, columns: tuple[str, ...]) -> DataFrame:
        values = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value")) for c in columns if c != key]
        fields = F.map_from_entries(F.filter(F.array(*values), lambda v: v["value"].isNotNull()))
        return getattr(t, attribute).select(F.lit(source).alias("source"), F.col(key).alias("record_id"), fields.alias("fields"))
    return reduce(DataFrame.unionByName, [record(*s) for s in _SOURCES])
