"""SQL statements of query results, for checking the Spark plans.

The statements live beside the plans (``*_sql`` modules of
``carelake.plans``), written for DuckDB over the raw tables registered as
views under their table names.  Shared cleaned views are prefixed as common
table expressions where a statement uses them.
"""

from __future__ import annotations

from carelake.plans import (
    analytics_sql,
    anomalies_sql,
    audits_sql,
    cleaning_sql,
    laboratories_sql,
    longitudinal_sql,
)


def _views() -> dict[str, str]:
    views = dict(cleaning_sql.SHARED_VIEWS)
    views["lab_trends"] = analytics_sql.LAB_TRENDS_SQL
    return views


def _bodies() -> dict[str, str]:
    c = cleaning_sql
    out = {
        "clean_patients_flat": c.CLEAN_PATIENTS_FLAT_SQL,
        "clean_patients_nested": c.CLEAN_PATIENTS_NESTED_SQL,
        "unify_patients": c.UNIFY_PATIENTS_SQL,
        "clean_labs": c.CLEAN_LABS_SQL,
        "clean_diagnoses": c.CLEAN_DIAGNOSES_SQL,
        "clean_medications": c.CLEAN_MEDICATIONS_SQL,
        "clean_notes": c.CLEAN_NOTES_SQL,
        "clean_variants": c.CLEAN_VARIANTS_SQL,
        "link_facts": c.LINK_FACTS_SQL,
        "orphan_rates": c.ORPHAN_RATES_SQL,
        "pii_split_patients": c.PII_SPLIT_PATIENTS_SQL,
        "quality_report": c.QUALITY_REPORT_SQL,
        "quality_overview": c.QUALITY_OVERVIEW_SQL,
        "build_lake": c.QUALITY_REPORT_SQL,
        "date_parse_failures": c.DATE_PARSE_FAILURES_SQL,
    }
    out.update(analytics_sql.QUERIES)
    out.update(anomalies_sql.QUERIES)
    out.update(audits_sql.QUERIES)
    out.update(longitudinal_sql.QUERIES)
    out.update(laboratories_sql.QUERIES)
    return out


def statement(name: str) -> str | None:
    """Complete SQL for query `name`, or None when it has no SQL twin."""
    body = _bodies().get(name)
    if body is None:
        return None
    views = {k: v for k, v in _views().items() if k != name}
    return cleaning_sql.with_views(body, views)


def oracle_queries() -> dict[str, str]:
    """SQL for every query that has a twin."""
    return {n: statement(n) for n in _bodies()}
