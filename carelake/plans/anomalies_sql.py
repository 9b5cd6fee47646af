"""SQL statements (DuckDB dialect) of the anomaly rules over the raw tables."""

from __future__ import annotations

from carelake.plans.cleaning_sql import round_even_sql as r
from carelake.plans.cleaning_sql import strip_sql

_AGE = "date_diff('day', date_of_birth, DATE '2026-04-25') / 365.25"

ANOMALY_IMPOSSIBLE_AGE_SQL = f"""
SELECT patient_id, 'A1_impossible_age' AS anomaly_type,
  'DOB=' || strftime(date_of_birth, '%Y-%m-%d') || ' 00:00:00, computed_age='
    || printf('%.1f', {r(_AGE, 1)}) AS detail,
  'high' AS severity
FROM unify_patients
WHERE date_of_birth IS NOT NULL AND (date_of_birth > DATE '2026-04-25' OR {_AGE} > 130)"""

ANOMALY_AGE_DIAGNOSIS_SQL = """
SELECT patient_id, 'A2_age_diagnosis_mismatch' AS anomaly_type,
  'Type 2 diabetes (E11) diagnosed in patient aged ' || printf('%.1f', age) || ' years' AS detail,
  'medium' AS severity
FROM (SELECT patient_id, arg_min(age_years, site_id) AS age FROM unify_patients
      WHERE patient_id IS NOT NULL AND age_years < 10 GROUP BY patient_id)
WHERE patient_id IN (SELECT patient_id FROM clean_diagnoses WHERE icd10_code LIKE 'E11%')"""

ANOMALY_CRITICAL_LAB_SQL = """
SELECT l.patient_id, 'A3_critical_lab_value' AS anomaly_type,
  l.test_name || '=' || CAST(l.test_value AS VARCHAR) || ' (critical range ' || g.critical_low
    || '–' || g.critical_high || ')' AS detail,
  'critical' AS severity
FROM clean_labs l JOIN lab_ranges g ON l.test_name = g.test_name
WHERE l.test_value IS NOT NULL AND TRY_CAST(g.critical_low AS DOUBLE) IS NOT NULL
  AND TRY_CAST(g.critical_high AS DOUBLE) IS NOT NULL
  AND (l.test_value < TRY_CAST(g.critical_low AS DOUBLE)
       OR l.test_value > TRY_CAST(g.critical_high AS DOUBLE))"""

ANOMALY_MEDICATION_OVERLAP_SQL = """
SELECT patient_id, 'A4_conflicting_medication_orders' AS anomaly_type,
  medication_name || ': records ' || coalesce(medication_id, 'None') || ' and '
    || coalesce(next_id, 'None') || ' overlap' AS detail,
  'high' AS severity
FROM (
  SELECT patient_id, medication_name, medication_id, end_date,
    lead(medication_id) OVER w AS next_id, lead(start_date) OVER w AS next_start,
    lead(1) OVER w AS has_next
  FROM clean_medications
  WHERE lower(status) IN ('active', 'ongoing') AND patient_id IS NOT NULL
    AND medication_name IS NOT NULL AND start_date IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id, medication_name
               ORDER BY start_date, medication_id NULLS LAST))
WHERE has_next IS NOT NULL AND end_date IS NOT NULL AND next_start < end_date"""

ANOMALY_CHROMOSOME_SQL = f"""
SELECT v.patient_id, 'A5_genomics_chromosome_mismatch' AS anomaly_type,
  'Gene ' || {strip_sql('v.gene')} || ' listed on '
    || coalesce({strip_sql('v.chromosome')}, 'None') || ' but expected '
    || coalesce(g.chromosome, 'None') AS detail,
  'medium' AS severity
FROM clean_variants v JOIN gene_reference g ON {strip_sql('v.gene')} = g.gene
WHERE coalesce({strip_sql('v.chromosome')}, 'None') IS DISTINCT FROM g.chromosome"""

STREAM_CRITICAL_LAB_ALERTS_SQL = ANOMALY_CRITICAL_LAB_SQL.replace(
    "SELECT l.patient_id,", "SELECT l.lab_result_id, l.patient_id,", 1)

ANOMALY_FLAGS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (ANOMALY_IMPOSSIBLE_AGE_SQL, ANOMALY_AGE_DIAGNOSIS_SQL,
                                     ANOMALY_CRITICAL_LAB_SQL, ANOMALY_MEDICATION_OVERLAP_SQL,
                                     ANOMALY_CHROMOSOME_SQL))

ANOMALY_COUNTS_SQL = f"""
SELECT t.anomaly_type, count(f.anomaly_type) AS flags, count(DISTINCT f.patient_id) AS patients
FROM (VALUES ('A1_impossible_age'), ('A2_age_diagnosis_mismatch'), ('A3_critical_lab_value'),
             ('A4_conflicting_medication_orders'), ('A5_genomics_chromosome_mismatch'))
     t(anomaly_type)
LEFT JOIN ({ANOMALY_FLAGS_SQL}) f USING (anomaly_type)
GROUP BY t.anomaly_type"""

QUERIES = {
    "anomaly_impossible_age": ANOMALY_IMPOSSIBLE_AGE_SQL,
    "anomaly_age_diagnosis": ANOMALY_AGE_DIAGNOSIS_SQL,
    "anomaly_critical_lab": ANOMALY_CRITICAL_LAB_SQL,
    "anomaly_medication_overlap": ANOMALY_MEDICATION_OVERLAP_SQL,
    "anomaly_chromosome": ANOMALY_CHROMOSOME_SQL,
    "anomaly_flags": ANOMALY_FLAGS_SQL,
    "anomaly_counts": ANOMALY_COUNTS_SQL,
    "stream_critical_lab_alerts": STREAM_CRITICAL_LAB_ALERTS_SQL,
    "stream_medication_overlap_alerts": ANOMALY_MEDICATION_OVERLAP_SQL,
}
