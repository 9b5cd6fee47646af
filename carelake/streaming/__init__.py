"""Structured Streaming jobs: continuous lab ingest with critical alerts and
daily counts, and medication overlap alerts.

Each job reads its table as a file stream (in file order).  Spark's state store
knows which record ids came before, so only first arrivals go on; they are cleaned
with the batch rules and written to a folder of their batch.  A replayed batch
replaces its folder, so a restart from the checkpoint neither loses nor repeats rows.
"""

from carelake.streaming.jobs import (
    stream_critical_lab_alerts,
    stream_lab_daily_counts,
    stream_medication_overlap_alerts,
    stream_refined_labs,
)

__all__ = ["stream_critical_lab_alerts", "stream_lab_daily_counts",
           "stream_medication_overlap_alerts", "stream_refined_labs"]
