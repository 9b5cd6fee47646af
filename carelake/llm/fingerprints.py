"""Document fingerprints that add up: a homomorphic multiset hash.

A fingerprint is the sum of one wide vector per sentence, so the order of the
sentences does not matter, and text is inserted into or deleted from a document
by adding or subtracting fingerprints.  Four 52-bit lanes tell documents apart;
60 one-bit lanes show how many sentences two documents do not share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.llm.columns import let

_LANES = 4
_LANE_MASK = (1 << 52) - 1
# Bit lanes are counted three to a number, 20 binary digits each.
_BIT_GROUPS = 20
_BIT_PICK = 1 | 1 << 20 | 1 << 40
_BIT_MASK = (1 << 60) - 1
_COUNT_MASK = (1 << 20) - 1


def _masked(value: Column, mask: int) -> Column:
    return value.bitwiseAND(F.lit(mask))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as (n, lanes, bits); null counts as empty.

    Sentences end at line breaks and after `.`, `!` or `?` before a space; empty
    ones do not count.  n is their number; lanes are sums modulo 2^52, bits
    modulo 2^60.
    """
    def add_up(hashes: Column) -> Column:
        def lane(i: int) -> Column:
            return F.aggregate(hashes, zero, lambda total, h: _masked(
                total + _masked(F.xxhash64(h, F.lit(i)), _LANE_MASK), _LANE_MASK))

        def bits(i: int) -> Column:
            return F.aggregate(hashes, zero, lambda total, h: _masked(
                total + _masked(F.shiftrightunsigned(h, i), _BIT_PICK), _BIT_MASK))

        zero = F.lit(0).cast("long")
        return F.struct(F.size(hashes).cast("long").alias("n"), F.array(*map(lane, range(_LANES))).alias("lanes"),
                        F.array(*map(bits, range(_BIT_GROUPS))).alias("bits"))

    sentences = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?]) "), "")
    return let(F.transform(sentences, lambda s: F.xxhash64(s)), add_up)


def _combine(a: Column, b: Column, sign: int) -> Column:
    def lanes(name: str, mask: int) -> Column:
        return F.zip_with(a[name], b[name], lambda x, y: _masked(x + sign * y + (mask + 1), mask))

    return F.struct((a["n"] + sign * b["n"]).alias("n"), lanes("lanes", _LANE_MASK).alias("lanes"),
                    lanes("bits", _BIT_MASK).alias("bits"))


def inserted(whole: Column, part: Column) -> Column:
    """The fingerprint after the part's sentences were put into the whole."""
    return _combine(whole, part, 1)


def deleted(whole: Column, part: Column) -> Column:
    """The fingerprint after the part's sentences were taken out of the whole."""
    return _combine(whole, part, -1)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of sentences in common, 0 to 1; 1 for equal fingerprints.

    Each bit lane counts heads of one fair coin per sentence.  Squared
    differences of heads less tails add up, on average, to the number of
    sentences that only one side holds.
    """
    def squared(x: Column, y: Column, more: Column, shift: int) -> Column:
        gap = _masked(F.shiftright(x, shift) - F.shiftright(y, shift), _COUNT_MASK)
        centred = F.when(gap > _COUNT_MASK // 2, gap - (_COUNT_MASK + 1)).otherwise(gap)
        return F.pow(2.0 * centred - more, F.lit(2.0))

    def estimate(n: Column) -> Column:
        squares = F.zip_with(a["bits"], b["bits"], lambda x, y: sum(squared(x, y, n["more"], s) for s in (0, 20, 40)))
        apart = F.aggregate(squares, F.lit(0.0), lambda total, s: total + s) / F.lit(3.0 * _BIT_GROUPS)
        return F.greatest(F.lit(0.0), 1 - apart / n["both"])

    return F.when((a["n"] == b["n"]) & (a["lanes"] == b["lanes"]), F.lit(1.0)).when(
        a["n"] + b["n"] == 0, F.lit(1.0)).otherwise(
        let(F.struct((a["n"] - b["n"]).alias("more"), (a["n"] + b["n"]).alias("both")), estimate))


def as_text(fp: Column) -> Column:
    """The fingerprint as hexadecimal digits of fixed width."""
    def digits(values: Column, width: int) -> Column:
        return F.array_join(F.transform(values, lambda v: F.lower(F.lpad(F.hex(v.cast("long")), width, "0"))), "")

    return reduce(F.concat, [digits(F.array(fp["n"]), 16), digits(fp["lanes"], 13), digits(fp["bits"], 15)])
