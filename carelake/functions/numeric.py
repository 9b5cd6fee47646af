"""Numeric helpers: NaN handling, half-to-even rounding and decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Null for NaN; other values (and null) unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_even(c, places: int) -> Column:
    """Round a double to `places` decimals, ties to even on the scaled value."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def format_one_decimal(c) -> Column:
    """Text with exactly one digit after the point, e.g. -3.7 or 42.0."""
    return F.format_string("%.1f", _col(c))


def format_decimal(c) -> Column:
    """Shortest decimal text of a double, never in exponent notation.

    Always has at least one digit after the point: 450.0, 0.05, 0.0001,
    123456789.0.  Built from the JVM's shortest representation, whose
    exponent form (used below 1e-3 and from 1e7 on) is expanded here.
    """
    s = _col(c).cast("string")
    rx = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, rx, 1)
    raw_digits = F.concat(F.regexp_extract(s, rx, 2), F.regexp_extract(s, rx, 3))
    stripped = F.regexp_replace(raw_digits, "0+$", "")
    digits = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    exp = F.regexp_extract(s, rx, 4).cast("int")
    n = F.length(digits)
    int_len = exp + 1
    big = F.when(
        n <= int_len,
        F.concat(digits, F.repeat(F.lit("0"), int_len - n), F.lit(".0")),
    ).otherwise(
        F.concat(digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + 1, n))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    return F.when(s.rlike(rx), expanded).otherwise(s)
