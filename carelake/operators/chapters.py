"""ICD-10 chapter assignment: first matching code range wins."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.config import LOOKUP_ROW_LIMIT
from carelake.operators.lookup import collect_lookup

UNKNOWN = "Unknown"
OTHER = "Other"
_RANGE_END = re.compile(r"^([A-Za-z])([0-9]+)$")


def _ranges(chapters: DataFrame, limit: int):
    return collect_lookup(chapters.select("code_range", "chapter_name", "ordinal"),
                          "ordinal", limit)


def _blank(code: Column) -> Column:
    return code.isNull() | (code == "")


def prefix_chapter_expr(code: Column, rows) -> Column:
    """CASE expression: the code's first three characters within lo..hi as text."""
    p = code.substr(F.lit(1), F.lit(3))
    expr = F.when(_blank(code), F.lit(UNKNOWN))
    for r in rows:
        parts = r["code_range"].split("-")
        if len(parts) != 2:
            continue
        lo, hi = parts
        expr = expr.when((p >= F.lit(lo)) & (p <= F.lit(hi)), F.lit(r["chapter_name"]))
    return expr.otherwise(F.lit(OTHER))


def letter_chapter_expr(code: Column, rows) -> Column:
    """CASE expression of the letter-based rule kept for comparison with older
    published figures: letter plus the number formed by the digits among the
    first four characters; ranges spanning letters compare the letter only."""
    letter = F.upper(code.substr(F.lit(1), F.lit(1)))
    digits = F.regexp_replace(code.substr(F.lit(1), F.lit(4)), "[^0-9]", "")
    num = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("decimal(38,0)"))
    expr = F.when(_blank(code), F.lit(UNKNOWN))
    for r in rows:
        parts = r["code_range"].split("-")
        if len(parts) != 2:
            continue
        m_lo, m_hi = _RANGE_END.match(parts[0]), _RANGE_END.match(parts[1])
        if not (m_lo and m_hi):
            continue
        lo_l, lo_n = m_lo.group(1), int(m_lo.group(2))
        hi_l, hi_n = m_hi.group(1), int(m_hi.group(2))
        if lo_l == hi_l:
            cond = (letter == F.lit(lo_l)) & (num >= F.lit(lo_n)) & (num <= F.lit(hi_n))
        else:
            cond = (letter >= F.lit(lo_l)) & (letter <= F.lit(hi_l))
        expr = expr.when(cond, F.lit(r["chapter_name"]))
    return expr.otherwise(F.lit(OTHER))


def _prefix_chapter_by_join(df: DataFrame, code_col: str, chapters: DataFrame,
                            out: str) -> DataFrame:
    """Same rule as `prefix_chapter_expr` for range tables too large to inline.

    A prefix p can only lie in lo..hi when its first character lies between
    the first characters of lo and hi, so ranges are expanded to those
    characters and joined to the distinct prefixes on an equality key.
    """
    code = F.col(code_col)
    prefixes = (df.select(code.substr(F.lit(1), F.lit(3)).alias("_p"))
                .where(F.col("_p").isNotNull() & (F.col("_p") != "")).distinct())
    ranges = (chapters.where(F.size(F.split("code_range", "-")) == 2)
              .select(F.split("code_range", "-")[0].alias("_lo"),
                      F.split("code_range", "-")[1].alias("_hi"),
                      "chapter_name", "ordinal")
              .withColumn("_c", F.explode(F.sequence(F.ascii("_lo"), F.ascii("_hi")))))
    best = (prefixes.join(ranges, F.ascii("_p") == F.col("_c"))
            .where((F.col("_p") >= F.col("_lo")) & (F.col("_p") <= F.col("_hi")))
            .groupBy("_p").agg(F.min_by("chapter_name", "ordinal").alias("_name")))
    joined = df.join(best, code.substr(F.lit(1), F.lit(3)) == F.col("_p"), "left")
    return joined.withColumn(
        out, F.when(_blank(code), F.lit(UNKNOWN)).otherwise(F.coalesce("_name", F.lit(OTHER)))
    ).drop("_p", "_name")


def _letter_chapter_by_join(df: DataFrame, code_col: str, chapters: DataFrame, out: str) -> DataFrame:
    """Same rule as `letter_chapter_expr` for range tables too large to inline.

    Only the code's first four characters matter, so their distinct values are
    joined to the ranges on the first letter.
    """
    code, bound = F.col(code_col), r"^([A-Za-z])([0-9]+)-([A-Za-z])([0-9]+)$"
    heads = df.select(code.substr(F.lit(1), F.lit(4)).alias("_p")).where("_p != ''").distinct()
    digits = F.regexp_replace("_p", "[^0-9]", "")
    heads = heads.select("_p", F.upper(F.substring("_p", 1, 1)).alias("_letter"),
                         F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("decimal(38,0)")).alias("_num"))
    parts = {n: F.regexp_extract("code_range", bound, i + 1) for i, n in enumerate(("_lo", "_from", "_hi", "_to"))}
    ranges = (chapters.where(F.col("code_range").rlike(bound)).select("chapter_name", "ordinal", *[c.alias(n) for n, c in parts.items()])
              .where("_lo <= _hi").withColumn("_c", F.explode(F.sequence(F.ascii("_lo"), F.ascii("_hi")))))
    within = F.col("_num").between(F.col("_from").cast("decimal(38,0)"), F.col("_to").cast("decimal(38,0)"))
    best = (heads.join(ranges, F.ascii("_letter") == F.col("_c")).where((F.col("_lo") != F.col("_hi")) | within)
            .groupBy("_p").agg(F.min_by("chapter_name", "ordinal").alias("_name")))
    joined = df.join(best, code.substr(F.lit(1), F.lit(4)) == F.col("_p"), "left")
    return joined.withColumn(
        out, F.when(_blank(code), F.lit(UNKNOWN)).otherwise(F.coalesce("_name", F.lit(OTHER)))
    ).drop("_p", "_name")


def with_chapter(df: DataFrame, code_col: str, chapters: DataFrame, mode: str = "prefix",
                 out: str = "chapter", limit: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Add the chapter of `code_col`.

    mode "prefix": first range (in table order) holding the code's first three
    characters as text; "letter": the older letter-based rule.  A null or
    empty code is Unknown and an unmatched one Other.  The range table is a
    small lookup compiled into one CASE expression, so facts are neither
    shuffled nor multiplied.
    """
    rows = _ranges(chapters, limit)
    code = F.col(code_col)
    if mode == "letter":
        if rows is None:
            return _letter_chapter_by_join(df, code_col, chapters, out)
        return df.withColumn(out, letter_chapter_expr(code, rows))
    if mode != "prefix":
        raise ValueError(f"unknown chapter mode {mode!r}")
    if rows is None:
        return _prefix_chapter_by_join(df, code_col, chapters, out)
    return df.withColumn(out, prefix_chapter_expr(code, rows))
