"""Relational building blocks shared by the jobs."""

from carelake.operators.dedup import keep_first
from carelake.operators.linking import flag_orphans, known_keys
from carelake.operators.lookup import bounded_broadcast, collect_lookup

__all__ = [
    "bounded_broadcast", "collect_lookup", "flag_orphans",
    "keep_first", "known_keys",
]
