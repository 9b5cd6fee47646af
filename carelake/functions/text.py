"""Text normalisation: null tokens, white space, sex codes, ICD-10 codes, keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.config import NOTE_KEYWORDS, NULL_TOKENS, OTHER_CATEGORY

# Leading or trailing white space, Unicode-aware (includes tabs, no-break and
# ideographic spaces, and the ASCII separators \x1c-\x1f).
_EDGE_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c, tokens=NULL_TOKENS) -> Column:
    """Null when the value is exactly one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def normalize_sex(c) -> Column:
    """M for m/male, F for f/female (any case and padding), else Unknown."""
    v = F.lower(strip_ws(_col(c)))
    return (F.when(v.isin("m", "male"), F.lit("M"))
            .when(v.isin("f", "female"), F.lit("F"))
            .otherwise(F.lit("Unknown")))


def normalize_icd10(c) -> Column:
    """Upper-case, drop spaces, and put a dot after the category when missing.

    e119 and 'E11 9' give E11.9; I10 and E11.65 are unchanged; null stays null.
    """
    v = F.replace(F.upper(strip_ws(_col(c))), F.lit(" "), F.lit(""))
    needs_dot = (~v.contains(".")) & (F.length(v) > 3)
    dotted = F.concat(v.substr(F.lit(1), F.lit(3)), F.lit("."), v.substr(F.lit(4), F.length(v)))
    return F.when(needs_dot, dotted).otherwise(v)


def normalize_test_name(c) -> Column:
    """Lower-cased, trimmed lab test name."""
    return F.lower(strip_ws(_col(c)))


def classify_keywords(c, rules=NOTE_KEYWORDS, default=OTHER_CATEGORY) -> Column:
    """First category (in rule order) with a keyword contained in the lower-cased text."""
    v = F.lower(_col(c))
    expr = None
    for category, words in rules:
        cond = None
        for w in words:
            hit = v.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = (F.when(cond, F.lit(category)) if expr is None
                else expr.when(cond, F.lit(category)))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))
