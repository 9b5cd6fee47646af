"""SQL statements (DuckDB dialect) of the analytic products, over the raw
tables, using the cleaned views of `carelake.plans.cleaning_sql`."""

from __future__ import annotations

from carelake.config import NOTE_KEYWORDS
from carelake.plans.cleaning_sql import round_even_sql as r

_PATH = "('Pathogenic', 'Likely Pathogenic')"


def _band(age: str) -> str:
    return (f"CASE WHEN {age} >= 0 AND {age} < 18 THEN '0-17' "
            f"WHEN {age} >= 18 AND {age} < 35 THEN '18-34' "
            f"WHEN {age} >= 35 AND {age} < 50 THEN '35-49' "
            f"WHEN {age} >= 50 AND {age} < 65 THEN '50-64' "
            f"WHEN {age} >= 65 AND {age} < 80 THEN '65-79' "
            f"WHEN {age} >= 80 AND {age} < 120 THEN '80+' END")


def _keyword_case(text: str) -> str:
    parts = []
    for cat, words in NOTE_KEYWORDS:
        cond = " OR ".join(f"contains(lower({text}), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{cat}'")
    return f"coalesce(CASE {' '.join(parts)} ELSE 'Other' END, 'Other')"


def _chapter(code: str) -> str:
    return f"""CASE WHEN {code} IS NULL OR {code} = '' THEN 'Unknown' ELSE coalesce((
      SELECT chapter_name FROM chapter_bounds b
      WHERE substr({code}, 1, 3) >= b.lo AND substr({code}, 1, 3) <= b.hi AND b.hi <> ''
      ORDER BY b.ordinal LIMIT 1), 'Other') END"""


PATIENT_SUMMARY_SQL = f"""
WITH s AS (
  SELECT avg(age_years) AS m, quantile_cont(age_years, 0.5) AS med, stddev_samp(age_years) AS sd,
    min(age_years) AS mn, max(age_years) AS mx, quantile_cont(age_years, 0.25) AS p25,
    quantile_cont(age_years, 0.75) AS p75, count(*) AS n FROM unify_patients)
SELECT metric, value, "group" FROM (
  SELECT 'age_mean' AS metric, {r('m', 2)} AS value, 'all' AS "group" FROM s
  UNION ALL SELECT 'age_median', {r('med', 2)}, 'all' FROM s
  UNION ALL SELECT 'age_std', {r('sd', 2)}, 'all' FROM s
  UNION ALL SELECT 'age_min', {r('mn', 2)}, 'all' FROM s
  UNION ALL SELECT 'age_max', {r('mx', 2)}, 'all' FROM s
  UNION ALL SELECT 'age_p25', {r('p25', 2)}, 'all' FROM s
  UNION ALL SELECT 'age_p75', {r('p75', 2)}, 'all' FROM s
  UNION ALL SELECT 'patient_count', count(*)::DOUBLE, 'sex_' || sex FROM unify_patients GROUP BY sex
  UNION ALL SELECT 'patient_pct', {r('count(*) * 100.0 / (SELECT n FROM s)', 2)}, 'sex_' || sex
    FROM unify_patients GROUP BY sex
  UNION ALL SELECT 'patient_count', count(*)::DOUBLE, 'site_' || site_id
    FROM unify_patients GROUP BY site_id
  UNION ALL SELECT 'age_bin_count', count(u.age_years)::DOUBLE, 'age_' || b.band
    FROM (VALUES ('0-17'), ('18-34'), ('35-49'), ('50-64'), ('65-79'), ('80+')) b(band)
    LEFT JOIN unify_patients u ON {_band('u.age_years')} = b.band GROUP BY b.band
)"""

LAB_TRENDS_SQL = f"""
WITH v AS (
  SELECT patient_id, test_name, test_value AS y,
    row_number() OVER (PARTITION BY patient_id, test_name
                       ORDER BY collection_date, lab_result_id NULLS LAST) - 1 AS x,
    count(*) OVER (PARTITION BY patient_id, test_name) AS n
  FROM clean_labs
  WHERE test_name IN ('hba1c', 'creatinine') AND patient_id IS NOT NULL
    AND test_value IS NOT NULL AND collection_date IS NOT NULL)
SELECT patient_id, test_name, count(*) AS n_visits,
  {r('arg_min(y, x)', 4)} AS first_value, {r('arg_max(y, x)', 4)} AS last_value,
  {r('regr_slope(y, x)', 6)} AS slope,
  CASE WHEN sum(CAST(2 * x - (n - 1) AS DECIMAL(20, 0)) * CAST(y AS DECIMAL(30, 10))) > 0
       THEN 'worsening' ELSE 'improving' END AS trend
FROM v GROUP BY patient_id, test_name HAVING count(*) >= 2"""

_RANGES = """(SELECT test_name, unit, TRY_CAST(normal_low AS DOUBLE) AS nl,
   TRY_CAST(normal_high AS DOUBLE) AS nh, TRY_CAST(critical_low AS DOUBLE) AS cl,
   TRY_CAST(critical_high AS DOUBLE) AS ch FROM lab_ranges)"""

LAB_STATISTICS_SQL = f"""
WITH t AS (
  SELECT test_name, count(*) FILTER (WHERE trend = 'worsening') AS w,
         count(*) FILTER (WHERE trend = 'improving') AS i
  FROM lab_trends GROUP BY test_name),
s AS (
  SELECT l.test_name, count(test_value) AS n_results, avg(test_value) AS m,
    quantile_cont(test_value, 0.5) AS med, stddev_samp(test_value) AS sd,
    quantile_cont(test_value, 0.25) AS p25, quantile_cont(test_value, 0.75) AS p75,
    max(g.nl) AS normal_low, max(g.nh) AS normal_high,
    count(*) FILTER (WHERE coalesce(test_value < g.nl OR test_value > g.nh, false))
      AS out_of_range_count,
    count(*) FILTER (WHERE coalesce(test_value < g.cl OR test_value > g.ch, false))
      AS critical_flag_count
  FROM clean_labs l LEFT JOIN {_RANGES} g USING (test_name)
  WHERE l.test_name IS NOT NULL AND test_value IS NOT NULL GROUP BY l.test_name)
SELECT s.test_name, n_results, {r('m', 4)} AS mean, {r('med', 4)} AS median, {r('sd', 4)} AS std,
  {r('p25', 4)} AS p25, {r('p75', 4)} AS p75, normal_low, normal_high, out_of_range_count,
  critical_flag_count, {r('out_of_range_count * 100.0 / n_results', 2)} AS pct_out_of_range,
  CASE WHEN s.test_name IN ('hba1c', 'creatinine') THEN coalesce(t.w, 0) END
    AS patients_worsening,
  CASE WHEN s.test_name IN ('hba1c', 'creatinine') THEN coalesce(t.i, 0) END
    AS patients_improving
FROM s LEFT JOIN t USING (test_name)"""

TOP_TESTS_SQL = """
SELECT test_name, n_values, CAST(row_number() OVER (ORDER BY n_values DESC, test_name) AS INT)
  AS rank
FROM (SELECT test_name, count(test_value) AS n_values FROM clean_labs
      WHERE test_name IS NOT NULL GROUP BY test_name)
ORDER BY n_values DESC, test_name LIMIT 4"""

DIAGNOSIS_FREQUENCY_SQL = f"""
WITH c AS (
  SELECT {_chapter('icd10_code')} AS chapter, patient_id FROM clean_diagnoses
  WHERE patient_id IS NOT NULL),
k AS (SELECT count(DISTINCT patient_id) AS n FROM unify_patients)
SELECT chapter, count(DISTINCT patient_id) AS patient_count,
  CASE WHEN (SELECT n FROM k) > 0
       THEN {r('count(DISTINCT patient_id) * 100.0 / (SELECT n FROM k)', 2)} END
    AS pct_of_patients
FROM c GROUP BY chapter ORDER BY patient_count DESC, chapter LIMIT 15"""

CHAPTER_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY patient_count DESC, chapter) AS INT) AS rank, *
FROM ({DIAGNOSIS_FREQUENCY_SQL})"""

ICD_CODE_CATALOG_SQL = f"""
SELECT icd10_code, {_chapter('icd10_code')} AS chapter, diagnoses, patients FROM (
  SELECT icd10_code, count(*) AS diagnoses, count(DISTINCT patient_id) AS patients
  FROM clean_diagnoses GROUP BY icd10_code)"""

CHAPTER_COOCCURRENCE_SQL = f"""
WITH c AS (SELECT DISTINCT patient_id, {_chapter('icd10_code')} AS chapter
           FROM clean_diagnoses WHERE patient_id IS NOT NULL)
SELECT a.chapter AS chapter_a, b.chapter AS chapter_b, count(*) AS patients
FROM c a JOIN c b ON a.patient_id = b.patient_id AND a.chapter < b.chapter
GROUP BY 1, 2"""

VARIANT_GENE_SUMMARY_SQL = """
SELECT gene, clinical_significance, count(*) AS calls, count(DISTINCT patient_id) AS patients,
  quantile_cont(allele_frequency, 0.25) AS af_p25, quantile_cont(allele_frequency, 0.5) AS af_median,
  quantile_cont(allele_frequency, 0.75) AS af_p75
FROM clean_variants GROUP BY ALL"""

VARIANT_HOTSPOTS_SQL = f"""
SELECT gene, count(variant_id) AS variant_count, {r('avg(allele_frequency)', 4)}
    AS mean_allele_frequency,
  {r('quantile_cont(allele_frequency, 0.25)', 4)} AS af_p25,
  {r('quantile_cont(allele_frequency, 0.75)', 4)} AS af_p75,
  count(DISTINCT patient_id) AS unique_patients
FROM clean_variants WHERE clinical_significance IN {_PATH} AND gene IS NOT NULL
GROUP BY gene ORDER BY variant_count DESC, gene LIMIT 5"""

PATHOGENIC_CARRIERS_SQL = """
SELECT patient_id, count(*) AS variant_count,
  coalesce(list_sort(list_distinct(list(gene) FILTER (WHERE gene IS NOT NULL))),
           []) AS genes,
  patient_id NOT IN (SELECT patient_id FROM unify_patients WHERE patient_id IS NOT NULL) AS orphan
FROM clean_variants
WHERE clinical_significance IN ('Pathogenic', 'Likely Pathogenic') AND patient_id IS NOT NULL
GROUP BY patient_id"""

VARIANT_DEPTH_GRID_SQL = """
SELECT clinical_significance, CAST(ceil(allele_frequency / 0.05) AS INT) AS af_bin,
  CAST(floor(read_depth / 50) * 50 AS BIGINT) AS depth_bin, count(*) AS variants,
  count(DISTINCT patient_id) AS patients
FROM clean_variants
WHERE clinical_significance IN ('Pathogenic', 'Likely Pathogenic', 'Uncertain Significance',
                                'Likely Benign', 'Benign')
GROUP BY ALL"""

HIGH_RISK_PATIENTS_SQL = f"""
WITH h AS (SELECT patient_id, max(test_value) AS mx FROM clean_labs
           WHERE test_name = 'hba1c' AND test_value > 7.0 AND patient_id IS NOT NULL
           GROUP BY patient_id),
v AS (SELECT patient_id, count(*) AS n FROM clean_variants
      WHERE clinical_significance IN {_PATH} AND patient_id IS NOT NULL GROUP BY patient_id),
d AS (SELECT patient_id, arg_min(sex, site_id) AS sex, arg_min(age_years, site_id) AS age_years,
             min(site_id) AS site_id
      FROM unify_patients WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT h.patient_id, {r('h.mx', 2)} AS max_hba1c, v.n AS pathogenic_variant_count,
  d.patient_id IS NULL AS demographics_missing, d.sex, d.age_years, d.site_id
FROM h JOIN v USING (patient_id) LEFT JOIN d USING (patient_id)"""

HIGH_RISK_LINEAGE_SQL = f"""
WITH c AS ({HIGH_RISK_PATIENTS_SQL.replace('WITH h AS', 'WITH h0 AS', 1).replace(
    'FROM h JOIN', 'FROM h0 h JOIN', 1)})
SELECT patient_id, 'lab_results' AS source_table, lab_result_id AS record_id, test_value AS value
FROM clean_labs WHERE test_name = 'hba1c' AND test_value > 7.0
  AND patient_id IN (SELECT patient_id FROM c)
UNION ALL
SELECT patient_id, 'variants', variant_id, allele_frequency FROM clean_variants
WHERE clinical_significance IN {_PATH} AND patient_id IN (SELECT patient_id FROM c)"""

CLASSIFIED_NOTES_SQL = f"""
SELECT *, {_keyword_case('note_category')} AS predicted_category,
  coalesce({_keyword_case('note_category')} = expected_category, false)
    AS classification_correct
FROM clean_notes"""

CLASSIFIER_ACCURACY_SQL = f"""
WITH c AS ({CLASSIFIED_NOTES_SQL})
SELECT expected_category, count(*) AS notes, count(*) FILTER (WHERE classification_correct)
  AS correct, count(*) FILTER (WHERE classification_correct) / count(*) AS accuracy
FROM c GROUP BY expected_category
UNION ALL
SELECT 'ALL', count(*), count(*) FILTER (WHERE classification_correct),
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE classification_correct) / count(*) END
FROM c"""

DEMOGRAPHICS_CROSSTAB_SQL = f"""
SELECT site_id, sex, {_band('age_years')} AS age_band, count(*) AS patients
FROM unify_patients GROUP BY ALL"""

LENGTH_OF_STAY_BY_SITE_SQL = """
SELECT s.site_id, count(u.site_id) AS patients,
  count(date_diff('day', admission_dt, discharge_dt)) AS stays,
  avg(date_diff('day', admission_dt, discharge_dt)) AS mean_days,
  quantile_cont(date_diff('day', admission_dt, discharge_dt), 0.5) AS median_days,
  max(date_diff('day', admission_dt, discharge_dt)) AS max_days
FROM (VALUES ('ALPHA'), ('BETA')) s(site_id) LEFT JOIN unify_patients u USING (site_id)
GROUP BY s.site_id"""

LAB_MONTHLY_SUMMARY_SQL = f"""
SELECT l.test_name, CAST(date_trunc('month', collection_date) AS DATE) AS month,
  count(*) AS results, count(DISTINCT patient_id) AS patients, count(test_value) AS n_values,
  avg(test_value) AS mean_value,
  count(*) FILTER (WHERE coalesce(test_value < g.nl OR test_value > g.nh, false)) AS out_of_range
FROM clean_labs l LEFT JOIN {_RANGES} g USING (test_name)
WHERE l.test_name IS NOT NULL AND collection_date IS NOT NULL GROUP BY 1, 2"""

TEST_NAME_CATALOG_SQL = """
SELECT raw.test_name AS raw_name, lower(regexp_replace(raw.test_name,
    '^[\\s\\x{0b}\\x{85}\\p{Z}\\x{1c}-\\x{1f}]+|[\\s\\x{0b}\\x{85}\\p{Z}\\x{1c}-\\x{1f}]+$', '', 'g'))
    AS test_name,
  count(*) AS rows, count(c.test_value) AS "values",
  coalesce(bool_or(c.test_name IN (SELECT test_name FROM lab_ranges)), false) AS has_range
FROM clean_labs c JOIN (
  SELECT lab_result_id, test_name FROM (SELECT *, row_number() OVER () AS _rn FROM lab_results)
  QUALIFY row_number() OVER (PARTITION BY lab_result_id ORDER BY _rn) = 1
) raw ON c.lab_result_id IS NOT DISTINCT FROM raw.lab_result_id
GROUP BY raw.test_name"""

ACTIVE_MEDICATION_CENSUS_SQL = """
SELECT medication_name, count(*) AS current_orders, count(DISTINCT patient_id) AS patients
FROM clean_medications
WHERE lower(status) IN ('active', 'ongoing') AND patient_id IS NOT NULL
  AND medication_name IS NOT NULL AND start_date IS NOT NULL
  AND start_date <= DATE '2026-04-25' AND (end_date IS NULL OR end_date >= DATE '2026-04-25')
GROUP BY medication_name"""

MEDICATION_EXPOSURE_DAYS_SQL = """
WITH o AS (
  SELECT patient_id, medication_name, start_date,
         coalesce(end_date, DATE '2026-04-25') AS e
  FROM clean_medications
  WHERE lower(status) IN ('active', 'ongoing') AND patient_id IS NOT NULL
    AND medication_name IS NOT NULL AND start_date IS NOT NULL),
d AS (
  SELECT DISTINCT patient_id, medication_name,
    unnest(generate_series(start_date, e, INTERVAL 1 DAY)) AS day
  FROM o WHERE e >= start_date)
SELECT o.patient_id, o.medication_name, count(*) AS orders,
  coalesce((SELECT count(*) FROM d WHERE d.patient_id = o.patient_id
            AND d.medication_name = o.medication_name), 0) AS covered_days,
  min(start_date) AS first_start,
  max(CASE WHEN e >= start_date THEN e END) AS last_end
FROM o GROUP BY o.patient_id, o.medication_name"""



def _histogram_sql(values: str, bins: str, group: str | None, extra: str = "") -> str:
    """Equal-width bins by their definition: bin k holds lo+(k-1)w <= v < lo+kw,
    the last bin also v = hi; empty bins included."""
    g = f"{group}, " if group else ""
    on = f"v.{group} = s.{group} AND " if group else ""
    return f"""
WITH v AS ({values}),
s0 AS (SELECT {g}min(x) AS mn, max(x) AS mx, count(*) AS n, avg(x) AS m,
              quantile_cont(x, 0.5) AS med FROM v GROUP BY ALL),
s AS (SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi, {bins} AS nb FROM s0),
b AS (SELECT s.*, (hi - lo) / nb AS w, k FROM s, range(1, 101) r(k) WHERE k <= nb)
SELECT {"b." + group + ", " if group else ""}CAST(k AS INT) AS bin, lo + (k - 1) * w AS bin_low,
  lo + k * w AS bin_high, b.n, b.m, b.med, w,
  (SELECT count(*) FROM v WHERE {on.replace("s.", "b.")}x >= lo + (k - 1) * w
     AND (x < lo + k * w OR (k = nb AND x <= hi))) AS cnt {extra}
FROM b"""


AGE_HISTOGRAM_SQL = f"""
SELECT bin, bin_low, bin_high, cnt AS patients, m AS age_mean, med AS age_median FROM (
{_histogram_sql("SELECT age_years AS x FROM unify_patients WHERE age_years IS NOT NULL",
                "20", None)})"""

LAB_HISTOGRAMS_SQL = f"""
SELECT h.test_name, bin, bin_low, bin_high, cnt AS n_values, cnt / (n * w) AS density,
  TRY_CAST(g.normal_low AS DOUBLE) AS normal_low, TRY_CAST(g.normal_high AS DOUBLE)
  AS normal_high, g.unit
FROM ({_histogram_sql(
    "SELECT test_name, test_value AS x FROM clean_labs WHERE test_value IS NOT NULL "
    "AND test_name IN (SELECT test_name FROM (" + TOP_TESTS_SQL + "))", "30", "test_name")}) h
LEFT JOIN lab_ranges g ON h.test_name = g.test_name"""

HIGH_RISK_HISTOGRAMS_SQL = f"""
SELECT measure, bin, bin_low, bin_high, cnt AS patients,
  (SELECT count(*) FROM ({HIGH_RISK_PATIENTS_SQL})) AS cohort_size
FROM ({_histogram_sql(
    "SELECT 'max_hba1c' AS measure, max_hba1c AS x FROM (" + HIGH_RISK_PATIENTS_SQL + ") "
    "UNION ALL SELECT 'pathogenic_variant_count', CAST(pathogenic_variant_count AS DOUBLE) "
    "FROM (" + HIGH_RISK_PATIENTS_SQL + ")",
    "least(100, CASE WHEN measure = 'max_hba1c' THEN greatest(5, n // 3) "
    "ELSE greatest(5, CAST(ceil(mx) AS BIGINT)) END)", "measure")})"""

LAB_STATISTICS_STACKED_SQL = f"""
WITH st AS ({LAB_STATISTICS_SQL}),
tc AS (SELECT test_name, CAST(count(*) FILTER (WHERE trend = 'worsening') AS DOUBLE) AS w,
              CAST(count(*) FILTER (WHERE trend = 'improving') AS DOUBLE) AS i
       FROM lab_trends GROUP BY test_name),
has AS (SELECT count(*) > 0 AS t FROM lab_trends)
SELECT test_name, CAST(n_results AS DOUBLE), mean, median, std, p25, p75, normal_low, normal_high,
  CAST(out_of_range_count AS DOUBLE), CAST(critical_flag_count AS DOUBLE), pct_out_of_range,
  CASE WHEN (SELECT t FROM has) THEN NULL ELSE 0.0 END,
  CASE WHEN (SELECT t FROM has) THEN NULL ELSE 0.0 END
FROM st
UNION ALL
SELECT test_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, w, i
FROM tc WHERE (SELECT t FROM has)"""

LAB_DENSITY_SQL = f"""
WITH t AS ({TOP_TESTS_SQL}),
v AS (SELECT test_name, test_value AS x FROM clean_labs
      WHERE test_value IS NOT NULL AND test_name IN (SELECT test_name FROM t)),
s AS (SELECT test_name, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx
      FROM v GROUP BY test_name HAVING count(DISTINCT x) >= 2),
g AS (SELECT test_name, p, (mn - (mx - mn) / 2) + p * ((mx - mn) * 2 / 999) AS gx, n,
             sd * pow(CAST(n AS DOUBLE), -0.2) AS h
      FROM s, range(0, 1000) r(p))
SELECT g.test_name, CAST(p AS INT) AS point, gx AS x,
  sum(exp(-0.5 * ((gx - v.x) / h) * ((gx - v.x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (test_name) GROUP BY g.test_name, p, gx, n, h"""

LAB_RESULTS_FOR_TEST_SQL = f"""
SELECT l.*, coalesce(test_value < g.nl OR test_value > g.nh, false) AS out_of_range,
  coalesce(test_value < g.cl OR test_value > g.ch, false) AS critical
FROM clean_labs l LEFT JOIN {_RANGES} g USING (test_name) WHERE l.test_name = 'hba1c'"""

QUERIES = {
    "lab_density": LAB_DENSITY_SQL,
    "lab_results_for_test": LAB_RESULTS_FOR_TEST_SQL,
    "stream_refined_labs": "SELECT * FROM clean_labs",
    "stream_lab_daily_counts": f"""
SELECT l.test_name, collection_date AS day, count(*) AS results,
  count(DISTINCT patient_id) AS patients,
  count(*) FILTER (WHERE coalesce(test_value < g.cl OR test_value > g.ch, false)) AS critical
FROM clean_labs l LEFT JOIN {_RANGES} g USING (test_name)
WHERE l.test_name IS NOT NULL AND collection_date IS NOT NULL GROUP BY 1, 2""",
    "age_histogram": AGE_HISTOGRAM_SQL,
    "lab_histograms": LAB_HISTOGRAMS_SQL,
    "high_risk_histograms": HIGH_RISK_HISTOGRAMS_SQL,
    "lab_statistics_stacked": LAB_STATISTICS_STACKED_SQL,
    "patient_summary": PATIENT_SUMMARY_SQL,
    "lab_trends": LAB_TRENDS_SQL,
    "lab_statistics": LAB_STATISTICS_SQL,
    "top_tests": TOP_TESTS_SQL,
    "diagnosis_frequency": DIAGNOSIS_FREQUENCY_SQL,
    "chapter_ranking": CHAPTER_RANKING_SQL,
    "icd_code_catalog": ICD_CODE_CATALOG_SQL,
    "chapter_cooccurrence": CHAPTER_COOCCURRENCE_SQL,
    "variant_hotspots": VARIANT_HOTSPOTS_SQL,
    "variant_gene_summary": VARIANT_GENE_SUMMARY_SQL,
    "pathogenic_carriers": PATHOGENIC_CARRIERS_SQL,
    "variant_depth_grid": VARIANT_DEPTH_GRID_SQL,
    "high_risk_patients": HIGH_RISK_PATIENTS_SQL,
    "high_risk_lineage": HIGH_RISK_LINEAGE_SQL,
    "classified_notes": CLASSIFIED_NOTES_SQL,
    "classifier_accuracy": CLASSIFIER_ACCURACY_SQL,
    "demographics_crosstab": DEMOGRAPHICS_CROSSTAB_SQL,
    "length_of_stay_by_site": LENGTH_OF_STAY_BY_SITE_SQL,
    "lab_monthly_summary": LAB_MONTHLY_SUMMARY_SQL,
    "test_name_catalog": TEST_NAME_CATALOG_SQL,
    "active_medication_census": ACTIVE_MEDICATION_CENSUS_SQL,
    "medication_exposure_days": MEDICATION_EXPOSURE_DAYS_SQL,
}
