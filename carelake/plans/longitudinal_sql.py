"""SQL statements (DuckDB dialect) of the results over time, over the raw tables."""

from __future__ import annotations

from carelake.plans.cleaning_sql import date_sql, tidy_sql

LAB_CHANGE_AFTER_DRUG_START_SQL = """
WITH starts AS (
  SELECT patient_id, medication_name, min(start_date) AS day FROM clean_medications
  WHERE patient_id IS NOT NULL AND medication_name IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL),
results AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, test_name ORDER BY collection_date, lab_result_id NULLS LAST) AS n
  FROM clean_labs WHERE patient_id IS NOT NULL AND test_name IS NOT NULL AND test_value IS NOT NULL
    AND collection_date IS NOT NULL),
around AS (
  SELECT s.patient_id, medication_name, test_name,
    arg_max(test_value, n) FILTER (WHERE collection_date < day) AS before,
    arg_min(test_value, n) FILTER (WHERE collection_date > day) AS after
  FROM starts s JOIN results r ON s.patient_id = r.patient_id GROUP BY ALL)
SELECT medication_name, test_name, count(*) AS patients, avg(before) AS mean_before, avg(after) AS mean_after,
  count(*) FILTER (WHERE after < before) AS fell
FROM around WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY ALL"""

_VALUES = ("first_name", "last_name", "date_of_birth", "sex", "blood_group", "admission_dt", "discharge_dt",
           "contact_phone", "contact_email", "site")


def _every_row_sql(source: str, site: str, tokens: bool) -> str:
    text = ", ".join(f"{tidy_sql(c, tokens)} AS {c}" for c in ("patient_id", *_VALUES))
    adm, dis = date_sql("admission_dt"), date_sql("discharge_dt")
    return f"""
  SELECT '{site}' AS site_id, patient_id, first_name, last_name, {date_sql("date_of_birth")} AS date_of_birth,
    CASE WHEN lower(sex) IN ('m', 'male') THEN 'M' WHEN lower(sex) IN ('f', 'female') THEN 'F' ELSE 'Unknown' END AS sex,
    blood_group, {adm} AS admission_dt, CASE WHEN {dis} < {adm} THEN NULL ELSE {dis} END AS discharge_dt,
    contact_phone, contact_email, site, rn
  FROM (SELECT {text}, rn FROM ({source})) WHERE patient_id IS NOT NULL"""


_NESTED = """SELECT patientID AS patient_id, name.given AS first_name, name.family AS last_name,
  birthDate AS date_of_birth, gender AS sex, bloodType AS blood_group, encounter.admissionDate AS admission_dt,
  encounter.dischargeDate AS discharge_dt, encounter.facility AS site, contact.phone AS contact_phone,
  contact.email AS contact_email, row_number() OVER () AS rn FROM beta_patients"""
_DIFFERS = {c: f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in sorted(_VALUES)}

PATIENT_RECORD_HISTORY_SQL = f"""
WITH delivered AS ({_every_row_sql("SELECT *, row_number() OVER () AS rn FROM alpha_patients", "ALPHA", True)}
  UNION ALL {_every_row_sql(_NESTED, "BETA", False)}),
compared AS (
  SELECT *, lag(rn) OVER w IS NULL AS is_first,
    list_filter([{", ".join(f"CASE WHEN {d} THEN '{c}' END" for c, d in _DIFFERS.items())}], lambda x: x IS NOT NULL) AS changes
  FROM delivered WINDOW w AS (PARTITION BY site_id, patient_id ORDER BY rn))
SELECT site_id, patient_id, row_number() OVER (PARTITION BY site_id, patient_id ORDER BY rn) AS version,
  lead(rn) OVER (PARTITION BY site_id, patient_id ORDER BY rn) IS NULL AS is_current,
  CASE WHEN is_first THEN [] ELSE changes END AS changed_columns, {", ".join(_VALUES)}
FROM compared WHERE is_first OR len(changes) > 0"""

QUERIES = {
    "lab_change_after_drug_start": LAB_CHANGE_AFTER_DRUG_START_SQL,
    "patient_record_history": PATIENT_RECORD_HISTORY_SQL,
}
