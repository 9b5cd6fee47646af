"""SQL statements (DuckDB dialect) of the cleaned tables, over the raw tables.

They state what the cleaning plans return and serve as independent checks
of them.  Each ``*_SQL`` constant is one SELECT; `with_views` prefixes the
shared views a statement uses as common table expressions.
"""

from __future__ import annotations

import re

NULL_TOKENS_SQL = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', "
                   "'-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', "
                   "'1.#QNAN', '-1.#QNAN'")

# Unicode white space at either end (RE2 syntax).
_WS = r"[\s\x{0b}\x{85}\p{Z}\x{1c}-\x{1f}]"


def strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def tidy_sql(c: str, tokens: bool) -> str:
    v = f"CASE WHEN {c} IN ({NULL_TOKENS_SQL}) THEN NULL ELSE {c} END" if tokens else c
    return strip_sql(v)


def date_sql(c: str) -> str:
    """First fitting layout of yyyy-M-d, M/d/yyyy, d-M-yyyy, d/M/yyyy, else NULL."""
    return (
        "coalesce("
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END)")


def round_even_sql(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0)"


_PATIENT_TEXT = ("patient_id", "first_name", "last_name", "date_of_birth", "sex",
                 "blood_group", "admission_dt", "discharge_dt", "contact_phone",
                 "contact_email", "site")


def _kept_patients_sql(source: str, tokens: bool) -> str:
    """Tidied text of the first row per patient id."""
    tidy = ",\n    ".join(f"{tidy_sql(c, tokens)} AS {c}" for c in _PATIENT_TEXT)
    return f"""
  SELECT {tidy}, _rn
  FROM {source}
  QUALIFY row_number() OVER (PARTITION BY {tidy_sql('patient_id', tokens)} ORDER BY _rn) = 1"""


def _patients_sql(kept: str, site: str) -> str:
    adm, dis = date_sql("admission_dt"), date_sql("discharge_dt")
    return f"""
SELECT patient_id, first_name, last_name, {date_sql('date_of_birth')} AS date_of_birth,
  CASE WHEN lower(sex) IN ('m', 'male') THEN 'M' WHEN lower(sex) IN ('f', 'female') THEN 'F'
       ELSE 'Unknown' END AS sex,
  blood_group, {adm} AS admission_dt,
  CASE WHEN {dis} < {adm} THEN NULL ELSE {dis} END AS discharge_dt,
  contact_phone, contact_email, site, '{site}' AS site_id
FROM {kept}"""


KEPT_ALPHA_SQL = _kept_patients_sql(
    "(SELECT *, row_number() OVER () AS _rn FROM alpha_patients)", True)

KEPT_BETA_SQL = _kept_patients_sql("""(SELECT patientID AS patient_id,
    name.given AS first_name, name.family AS last_name, birthDate AS date_of_birth,
    gender AS sex, bloodType AS blood_group, encounter.admissionDate AS admission_dt,
    encounter.dischargeDate AS discharge_dt, encounter.facility AS site,
    contact.phone AS contact_phone, contact.email AS contact_email,
    row_number() OVER () AS _rn FROM beta_patients)""", False)

CLEAN_PATIENTS_FLAT_SQL = _patients_sql("kept_alpha", "ALPHA")
CLEAN_PATIENTS_NESTED_SQL = _patients_sql("kept_beta", "BETA")

UNIFY_PATIENTS_SQL = f"""
SELECT *, {round_even_sql("date_diff('day', date_of_birth, DATE '2026-04-25') / 365.25", 1)}
         AS age_years,
       date_of_birth IS NULL AS dob_missing
FROM (SELECT * FROM clean_patients_flat UNION ALL SELECT * FROM clean_patients_nested)"""

KEPT_LABS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER () AS _rn FROM lab_results)
QUALIFY row_number() OVER (PARTITION BY lab_result_id ORDER BY _rn) = 1"""

CLEAN_LABS_SQL = f"""
SELECT lab_result_id, patient_ref AS patient_id,
  lower({strip_sql('test_name')}) AS test_name,
  CASE WHEN CAST(test_value AS VARCHAR) ILIKE '%nan%' OR test_value <= 0 THEN NULL
       ELSE test_value END AS test_value,
  test_unit, {date_sql('CAST(collection_date AS VARCHAR)')} AS collection_date,
  ordering_physician, site_name
FROM kept_labs"""

_DX_TEXT = ("diagnosis_id", "patient_id", "icd10_code", "description", "diagnosis_date",
            "diagnosing_physician", "is_primary", "notes", "severity", "status")

KEPT_DIAGNOSES_SQL = f"""
  SELECT {", ".join(f"{tidy_sql(c, True)} AS {c}" for c in _DX_TEXT)}, _rn
  FROM (SELECT *, row_number() OVER () AS _rn FROM diagnoses)
  QUALIFY row_number() OVER (PARTITION BY {tidy_sql('diagnosis_id', True)} ORDER BY _rn) = 1"""

CLEAN_DIAGNOSES_SQL = f"""
SELECT diagnosis_id, patient_id,
  CASE WHEN icd10_code IS NULL THEN NULL
       WHEN position('.' IN replace(upper(icd10_code), ' ', '')) = 0
            AND length(replace(upper(icd10_code), ' ', '')) > 3
       THEN substr(replace(upper(icd10_code), ' ', ''), 1, 3) || '.'
            || substr(replace(upper(icd10_code), ' ', ''), 4)
       ELSE replace(upper(icd10_code), ' ', '') END AS icd10_code,
  description, {date_sql('diagnosis_date')} AS diagnosis_date, diagnosing_physician,
  is_primary, notes, severity, status
FROM kept_diagnoses"""

_MED_TEXT = ("medication_id", "patient_id", "medication_name", "dosage", "route", "frequency",
             "start_date", "end_date", "prescribing_physician", "status")

KEPT_MEDICATIONS_SQL = f"""
  SELECT {", ".join(f"{tidy_sql(c, False)} AS {c}" for c in _MED_TEXT)}, _rn
  FROM (SELECT *, row_number() OVER () AS _rn FROM medications)
  QUALIFY row_number() OVER (PARTITION BY {tidy_sql('medication_id', False)} ORDER BY _rn) = 1"""

CLEAN_MEDICATIONS_SQL = f"""
SELECT medication_id, patient_id, medication_name, dosage, route, frequency,
  {date_sql('start_date')} AS start_date,
  CASE WHEN {date_sql('end_date')} < {date_sql('start_date')} THEN NULL
       ELSE {date_sql('end_date')} END AS end_date,
  prescribing_physician, status
FROM kept_medications"""

_NOTE_TEXT = ("note_id", "patient_id", "note_category", "expected_category", "note_date",
              "author", "word_count", "is_addendum")

KEPT_NOTES_SQL = f"""
  SELECT {", ".join(f"{tidy_sql(c, True)} AS {c}" for c in _NOTE_TEXT)}, _rn
  FROM (SELECT *, row_number() OVER () AS _rn FROM clinical_notes)
  QUALIFY row_number() OVER (PARTITION BY {tidy_sql('note_id', True)} ORDER BY _rn) = 1"""

CLEAN_NOTES_SQL = f"""
SELECT note_id, patient_id, note_category, expected_category,
  {date_sql('note_date')} AS note_date, author, word_count, is_addendum
FROM kept_notes"""

KEPT_VARIANTS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER () AS _rn FROM variants)
QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY _rn) = 1"""

CLEAN_VARIANTS_ALL_SQL = f"""
SELECT variant_id, patient_ref AS patient_id, gene, chromosome, position, ref_allele,
  alt_allele, variant_type,
  CASE WHEN CAST(allele_frequency AS VARCHAR) ILIKE '%nan%' THEN NULL
       ELSE allele_frequency END AS allele_frequency,
  read_depth, clinical_significance,
  {date_sql('CAST(sample_date AS VARCHAR)')} AS sample_date, sequencing_platform
FROM kept_variants"""

CLEAN_VARIANTS_SQL = f"""
SELECT * FROM clean_variants_all
WHERE read_depth >= 20 AND allele_frequency > 0 AND allele_frequency <= 1
  AND clinical_significance IS NOT NULL AND {strip_sql('clinical_significance')} <> ''"""

# Chapter ranges with their priority and bounds.
CHAPTER_BOUNDS_SQL = """
SELECT row_number() OVER () AS ordinal, chapter_name,
  split_part(code_range, '-', 1) AS lo, split_part(code_range, '-', 2) AS hi
FROM icd10_chapters"""

LINK_FACTS_SQL = """
SELECT f."table", f.record_id, f.patient_id,
  (f.patient_id IS NULL OR f.patient_id NOT IN
     (SELECT patient_id FROM unify_patients WHERE patient_id IS NOT NULL)) AS orphan_record
FROM (
  SELECT 'lab_results' AS "table", lab_result_id AS record_id, patient_id FROM clean_labs
  UNION ALL SELECT 'diagnoses', diagnosis_id, patient_id FROM clean_diagnoses
  UNION ALL SELECT 'medications', medication_id, patient_id FROM clean_medications
  UNION ALL SELECT 'clinical_notes', note_id, patient_id FROM clean_notes
  UNION ALL SELECT 'variants', variant_id, patient_id FROM clean_variants
) f"""

ORPHAN_RATES_SQL = f"""
SELECT d.dataset, coalesce(records, 0) AS records, coalesce(orphans, 0) AS orphans,
  CASE WHEN records > 0 THEN {round_even_sql('orphans * 100.0 / records', 2)} END AS pct_orphan
FROM (VALUES ('lab_results'), ('diagnoses'), ('medications'), ('clinical_notes'),
             ('variants')) d(dataset)
LEFT JOIN (SELECT "table" AS dataset, count(*) AS records,
                  count(*) FILTER (WHERE orphan_record) AS orphans
           FROM link_facts GROUP BY 1) c USING (dataset)"""

PII_SPLIT_PATIENTS_SQL = """
SELECT patient_id, date_of_birth, sex, blood_group, admission_dt, discharge_dt, site, site_id,
       age_years, dob_missing FROM unify_patients"""

def _q(dataset, raw, kept, counters):
    items = ", ".join(f"'{k}': CAST({v} AS BIGINT)" for k, v in counters.items())
    return f"""SELECT '{dataset}' AS dataset, (SELECT count(*) FROM {raw}) AS rows_in,
  (SELECT count(*) FROM {kept}) AS rows_out,
  MAP {{'duplicates_removed': (SELECT count(*) FROM {raw}) - (SELECT count(*) FROM {kept}),
       {items}}} AS issues"""


_ADM, _DIS = date_sql("admission_dt"), date_sql("discharge_dt")
_PATIENT_COUNTERS = {
    "discharge_before_admission_nulled": "(SELECT count(*) FILTER (WHERE {dis} < {adm}) FROM {k})",
    "nulls_handled": "(SELECT count(*) FILTER (WHERE sex IS NULL) FROM {k})",
}


def _patient_q(dataset, raw, kept):
    return _q(dataset, raw, kept, {n: v.format(dis=_DIS, adm=_ADM, k=kept)
                                   for n, v in _PATIENT_COUNTERS.items()})


_VAR_AF = "CASE WHEN CAST(allele_frequency AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE allele_frequency END"

QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _patient_q("alpha_patients", "alpha_patients", "kept_alpha"),
    _patient_q("beta_patients", "beta_patients", "kept_beta"),
    _q("lab_results", "lab_results", "kept_labs", {
        "negative_test_values_nulled": "(SELECT count(*) FILTER (WHERE test_value <= 0 AND "
                                       "CAST(test_value AS VARCHAR) NOT ILIKE '%nan%') FROM kept_labs)",
        "nulls_handled": "(SELECT count(*) FILTER (WHERE test_value IS NULL) FROM clean_labs)"}),
    _q("diagnoses", "diagnoses", "kept_diagnoses", {
        "nulls_handled": "(SELECT count(*) FILTER (WHERE patient_id IS NULL) + "
                         "count(*) FILTER (WHERE icd10_code IS NULL) FROM kept_diagnoses)"}),
    _q("medications", "medications", "kept_medications", {
        "end_before_start_nulled": f"(SELECT count(*) FILTER (WHERE {date_sql('end_date')} < "
                                   f"{date_sql('start_date')}) FROM kept_medications)",
        "nulls_handled": "(SELECT count(*) FILTER (WHERE medication_name IS NULL OR "
                         "patient_id IS NULL) FROM kept_medications)"}),
    _q("clinical_notes", "clinical_notes", "kept_notes", {
        "nulls_handled": "(SELECT count(*) FILTER (WHERE patient_id IS NULL OR "
                         "note_category IS NULL) FROM kept_notes)"}),
]) + f"""
UNION ALL
SELECT 'variants', (SELECT count(*) FROM variants), (SELECT count(*) FROM clean_variants),
  MAP {{'duplicates_removed': (SELECT count(*) FROM variants) - (SELECT count(*) FROM kept_variants),
       'low_read_depth_filtered': (SELECT count(*) FILTER (WHERE read_depth < 20) FROM kept_variants),
       'invalid_allele_frequency_filtered': (SELECT count(*) FILTER (WHERE af <= 0 OR af > 1)
          FROM (SELECT {_VAR_AF} AS af FROM kept_variants)),
       'missing_clinical_significance_filtered': (SELECT count(*) FILTER (WHERE
          clinical_significance IS NULL OR {strip_sql('clinical_significance')} = '') FROM kept_variants),
       'unreliable_calls_filtered': (SELECT count(*) FROM kept_variants) - (SELECT count(*) FROM clean_variants),
       'reliable_calls_retained': (SELECT count(*) FROM clean_variants),
       'nulls_handled': (SELECT count(*) FILTER (WHERE read_depth IS NULL) + count(*) FILTER (WHERE af IS NULL)
          FROM (SELECT read_depth, {_VAR_AF} AS af FROM kept_variants))}}"""

QUALITY_OVERVIEW_SQL = f"""
SELECT dataset, rows_in, rows_out, coalesce(issues['duplicates_removed'], 0) AS duplicates,
  coalesce(issues['nulls_handled'], 0) AS nulls FROM ({QUALITY_REPORT_SQL})"""


def _failures(dataset, kept, cols):
    parts = []
    for c, txt in cols:
        parts.append(f"""SELECT '{dataset}' AS dataset, '{c}' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE {txt} IS NULL) AS missing,
  count(*) FILTER (WHERE {txt} IS NOT NULL AND {date_sql(txt)} IS NULL) AS unparsed
FROM {kept}""")
    return parts


_PCOLS = [(c, c) for c in ("date_of_birth", "admission_dt", "discharge_dt")]
DATE_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    _failures("alpha_patients", "kept_alpha", _PCOLS)
    + _failures("beta_patients", "kept_beta", _PCOLS)
    + _failures("lab_results", "kept_labs", [("collection_date", "CAST(collection_date AS VARCHAR)")])
    + _failures("diagnoses", "kept_diagnoses", [("diagnosis_date", "diagnosis_date")])
    + _failures("medications", "kept_medications", [("start_date", "start_date"),
                                                    ("end_date", "end_date")])
    + _failures("clinical_notes", "kept_notes", [("note_date", "note_date")])
    + _failures("variants", "kept_variants", [("sample_date", "CAST(sample_date AS VARCHAR)")]))


# Shared views in dependency order: name -> SELECT.
SHARED_VIEWS = {
    "kept_alpha": KEPT_ALPHA_SQL,
    "kept_beta": KEPT_BETA_SQL,
    "kept_labs": KEPT_LABS_SQL,
    "kept_diagnoses": KEPT_DIAGNOSES_SQL,
    "kept_medications": KEPT_MEDICATIONS_SQL,
    "kept_notes": KEPT_NOTES_SQL,
    "kept_variants": KEPT_VARIANTS_SQL,
    "clean_patients_flat": CLEAN_PATIENTS_FLAT_SQL,
    "clean_patients_nested": CLEAN_PATIENTS_NESTED_SQL,
    "unify_patients": UNIFY_PATIENTS_SQL,
    "clean_labs": CLEAN_LABS_SQL,
    "clean_diagnoses": CLEAN_DIAGNOSES_SQL,
    "clean_medications": CLEAN_MEDICATIONS_SQL,
    "clean_notes": CLEAN_NOTES_SQL,
    "clean_variants_all": CLEAN_VARIANTS_ALL_SQL,
    "clean_variants": CLEAN_VARIANTS_SQL,
    "chapter_bounds": CHAPTER_BOUNDS_SQL,
    "link_facts": LINK_FACTS_SQL,
}


def with_views(body: str, views: dict[str, str] = SHARED_VIEWS) -> str:
    """`body` with every shared view it uses (directly or not) as a CTE."""
    needed: set[str] = set()

    def visit(text: str):
        for name, sql in views.items():
            if name not in needed and re.search(rf"\b{name}\b", text):
                needed.add(name)
                visit(sql)

    visit(body)
    ordered = [n for n in views if n in needed]
    if not ordered:
        return body
    ctes = ",\n".join(f"{n} AS ({views[n]}\n)" for n in ordered)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"
