"""SQL statements (DuckDB dialect) of the results of all laboratories, over the raw tables."""

from __future__ import annotations

from carelake.plans.cleaning_sql import date_sql, strip_sql

_ALL_LABS = f"""
WITH all_labs AS (
  SELECT 'lab_results' AS source, lab_result_id AS record_id, patient_id, test_name, test_value, test_unit,
    collection_date, site_name FROM clean_labs
  UNION ALL
  SELECT 'referral_labs', CAST(referral_result_id AS VARCHAR), patient_ref, lower({strip_sql("test_name")}),
    CASE WHEN CAST(test_value AS VARCHAR) ILIKE '%nan%' OR test_value <= 0 THEN NULL ELSE test_value END, test_unit,
    {date_sql("collection_date")}, site_name
  FROM (SELECT *, row_number() OVER () AS rn FROM referral_labs)
  QUALIFY row_number() OVER (PARTITION BY referral_result_id ORDER BY rn) = 1)"""

HARMONISED_LABS_SQL = f"""{_ALL_LABS},
valued AS (
  SELECT a.*, r.unit AS target,
    CASE WHEN lower({strip_sql("test_unit")}) = lower({strip_sql("r.unit")}) THEN test_value
         WHEN r.unit IS NOT NULL AND lower({strip_sql("test_unit")}) = lower({strip_sql("from_unit")})
         THEN test_value * factor + shift END AS value
  FROM all_labs a LEFT JOIN lab_ranges r ON a.test_name = r.test_name
    LEFT JOIN unit_conversions c ON a.test_name = c.test_name
  WHERE test_value IS NOT NULL)
SELECT source, record_id, patient_id, test_name, collection_date, value, CASE WHEN value IS NOT NULL THEN target END AS unit
FROM valued"""

LAB_CRITICAL_RATES_SQL = f"""{_ALL_LABS}
SELECT a.test_name, lower({strip_sql("site_name")}) AS site, count(*) AS results,
  count(*) FILTER (WHERE test_value < CAST(critical_low AS DOUBLE) OR test_value > CAST(critical_high AS DOUBLE)) AS critical,
  count(*) FILTER (WHERE test_value < CAST(critical_low AS DOUBLE) OR test_value > CAST(critical_high AS DOUBLE)) / count(*) AS critical_share
FROM all_labs a JOIN lab_ranges r ON a.test_name = r.test_name
WHERE test_value IS NOT NULL AND critical_low IS NOT NULL AND critical_high IS NOT NULL GROUP BY ALL"""

QUERIES = {"harmonised_labs": HARMONISED_LABS_SQL, "lab_critical_rates": LAB_CRITICAL_RATES_SQL}
