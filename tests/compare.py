"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("alpha_patients", "beta_patients", "lab_results", "diagnoses", "medications",
          "clinical_notes", "variants", "lab_ranges", "gene_reference", "icd10_chapters",
          "referral_labs", "unit_conversions")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time() else v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6) + 0.0
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_rows, sql_rows, limit=5):
    """Human-readable differences; empty when equal."""
    if len(spark_rows) != len(sql_rows):
        s, q = set(map(repr, spark_rows)), set(map(repr, sql_rows))
        return [f"row counts {len(spark_rows)} vs {len(sql_rows)}",
                *[f"spark only {x}" for x in sorted(s - q)[:limit]],
                *[f"sql only {x}" for x in sorted(q - s)[:limit]]]
    out = []
    for a, b in zip(spark_rows, sql_rows):
        if not close(a, b):
            out.append(f"spark {a}\n   sql {b}")
            if len(out) >= limit:
                break
    return out
