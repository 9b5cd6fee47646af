"""carelake: clinical and genomics analytics on Apache Spark.

Raw patient, lab, diagnosis, medication, note and variant tables are cleaned,
deduplicated and linked into a refined Parquet zone; analytics, anomaly rules
and chart-ready distributions are computed from them as Spark DataFrames.

Modules:
  functions  column expressions (dates, text codes, rounding, formatting)
  sources    readers for raw tables and lookups, writers, manifests, checksums
  operators  reusable relational building blocks (keep-first dedup, orphan
             flags, chapter ranges, histograms, group ranks, components)
  plans      the cleaning jobs and the analytic products built on them
  streaming  Structured Streaming versions of the lab and medication jobs
  queries    one function per named query, taking (spark, source_dir)
"""

__version__ = "0.1.0"
