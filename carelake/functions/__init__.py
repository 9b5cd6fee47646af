"""Column expressions used across the cleaning and analytic jobs."""

from carelake.functions.text import (
    classify_keywords,
    normalize_icd10,
    normalize_sex,
    normalize_test_name,
    null_tokens_to_null,
    strip_ws,
)
from carelake.functions.dates import age_band, age_years, days_between, parse_date
from carelake.functions.numeric import (
    format_decimal,
    format_one_decimal,
    nan_to_null,
    round_half_even,
)

__all__ = [
    "age_band", "age_years", "classify_keywords", "days_between", "format_decimal",
    "format_one_decimal", "nan_to_null", "normalize_icd10", "normalize_sex",
    "normalize_test_name", "null_tokens_to_null", "parse_date", "round_half_even",
    "strip_ws",
]
