"""Column helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def col(name: str) -> Column:
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(name: str, *frames: DataFrame) -> str:
    """`name`, lengthened until no column of the frames bears it."""
    taken = {c.lower() for df in frames for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value worked out once however often it is used."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_or_empty(name: str) -> Column:
    return F.coalesce(col(name).cast("string"), F.lit(""))


def word_count(name: str) -> Column:
    """Number of words as a long; 0 for null."""
    return F.regexp_count(text_or_empty(name), F.lit(WORD)).cast("long")
