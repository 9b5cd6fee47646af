"""SQL statements (DuckDB dialect) of the audit queries over the raw tables."""

from __future__ import annotations

PATIENT_FACT_PROFILE_SQL = """
SELECT patient_id,
  count(*) FILTER (WHERE t = 'labs') AS labs,
  count(*) FILTER (WHERE t = 'diagnoses') AS diagnoses,
  count(*) FILTER (WHERE t = 'medications') AS medications,
  count(*) FILTER (WHERE t = 'notes') AS notes,
  count(*) FILTER (WHERE t = 'variants') AS variants,
  bool_or(t = 'patients') AS has_demographics
FROM (
  SELECT patient_id, 'patients' AS t FROM unify_patients
  UNION ALL SELECT patient_id, 'labs' FROM clean_labs
  UNION ALL SELECT patient_id, 'diagnoses' FROM clean_diagnoses
  UNION ALL SELECT patient_id, 'medications' FROM clean_medications
  UNION ALL SELECT patient_id, 'notes' FROM clean_notes
  UNION ALL SELECT patient_id, 'variants' FROM clean_variants
) WHERE patient_id IS NOT NULL GROUP BY patient_id"""

PATIENT_TIMELINE_SQL = """
SELECT patient_id,
  row_number() OVER (PARTITION BY patient_id ORDER BY event_date, source,
                     record_id NULLS LAST) AS seq,
  event_date, source, record_id, code
FROM (
  SELECT patient_id, collection_date AS event_date, 'lab_results' AS source,
         lab_result_id AS record_id, test_name AS code FROM clean_labs
  UNION ALL SELECT patient_id, diagnosis_date, 'diagnoses', diagnosis_id, icd10_code
    FROM clean_diagnoses
  UNION ALL SELECT patient_id, start_date, 'medications', medication_id, medication_name
    FROM clean_medications
  UNION ALL SELECT patient_id, note_date, 'clinical_notes', note_id, note_category
    FROM clean_notes
  UNION ALL SELECT patient_id, sample_date, 'variants', variant_id, gene FROM clean_variants
) WHERE patient_id IS NOT NULL AND event_date IS NOT NULL"""

_RAW = (("alpha_patients", "patient_id"), ("beta_patients", "patientID"),
        ("lab_results", "lab_result_id"), ("diagnoses", "diagnosis_id"),
        ("medications", "medication_id"), ("clinical_notes", "note_id"),
        ("variants", "variant_id"))

DUPLICATE_CONFLICTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS dataset, CAST(k AS VARCHAR) AS record_id, count(*) AS copies,
  count(DISTINCT r) AS versions, min(_rn) - 1 AS first_position
FROM (SELECT x AS r, x.{k} AS k, row_number() OVER () AS _rn FROM (SELECT * FROM {t}) x)
GROUP BY k HAVING count(*) > 1""" for t, k in _RAW)

QUERIES = {
    "duplicate_conflicts": DUPLICATE_CONFLICTS_SQL,
    "patient_fact_profile": PATIENT_FACT_PROFILE_SQL,
    "patient_timeline": PATIENT_TIMELINE_SQL,
}
