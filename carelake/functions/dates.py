"""Date parsing and age arithmetic."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.config import AGE_BAND_EDGES, AGE_BAND_LABELS, AS_OF, DATE_PATTERNS
from carelake.functions.numeric import round_half_even


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, patterns=DATE_PATTERNS) -> Column:
    """Parse text by the first layout that fits the whole value as a real date.

    Layouts are tried in order (ISO, month/day/year, day-month-year,
    day/month/year), each guarded by a regular expression so that only
    four-digit years and one- or two-digit days and months are accepted.
    Impossible dates (30 February), partial years and time-of-day suffixes
    give null.  Typed date or timestamp inputs are cast to a date.
    """
    c = _col(c)
    parts = [F.when(c.rlike(rx), F.try_to_date(c, fmt)) for rx, fmt in patterns]
    return F.coalesce(*parts)


def as_of_lit(as_of: datetime.date | str | None = None) -> Column:
    return F.lit(as_of or AS_OF).cast("date")


def days_between(end, start) -> Column:
    """Whole days from start to end (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start))


def unrounded_age(dob, as_of=None) -> Column:
    """Years from birth to the reference date: whole days / 365.25."""
    return F.datediff(as_of_lit(as_of), _col(dob)) / F.lit(365.25)


def age_years(dob, as_of=None) -> Column:
    """Age in years rounded half to even to one decimal; negative for future births."""
    return round_half_even(unrounded_age(dob, as_of), 1)


def age_band(age, edges=AGE_BAND_EDGES, labels=AGE_BAND_LABELS) -> Column:
    """Left-closed age band label; null outside [first edge, last edge) or for null."""
    age = _col(age)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (age >= F.lit(lo)) & (age < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
