"""Exact sums and means of decimal numbers held as doubles.

A double such as 2.8 stands for the decimal it is written as, not for the binary
value beside it.  Sums are taken over whole numbers, so they do not depend on the
order of rows, and a mean is rounded from the exact quotient: 1.7, 2.8, 3.1 and 4.5
average 3.03, because 3.025 is rounded half up.

Values up to 1,000 with at most six decimals, as ratings are, are summed as 64-bit
millionths.  Others up to 10**8 are summed to 18 decimals.  Beyond that, and for
NaN and infinity, arithmetic is in doubles.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLION = 10**6
_BILLION = 10**9
_UNIT = 10**18


def _number(value: int) -> Column:
    return F.lit(value).cast(f"decimal({len(str(value))},0)")


def exact_sums(value: Column, written: Column | None = None) -> tuple[Column, Column]:
    """Aggregates ``(units, rough)`` of the non-null values.

    ``units`` is their exact sum in units of 10**-18; ``rough`` is the sum of those
    that have none, or null.  ``written`` is the text that the values come from, if
    it may have more digits than a double holds.
    """
    millionths = F.rint(value * _MILLION)
    plain = (F.abs(value) <= 1000) & (millionths / _MILLION == value)
    if written is not None:
        plain = plain & (F.length(written) <= 15)
    fine = (value if written is None else written).try_cast("decimal(26,18)")
    # Sums of longs are far cheaper than sums of long decimals, so other values are cut in three.
    whole = fine.cast("long")
    digits = ((fine - whole.cast("decimal(8,0)")) * _number(_UNIT)).cast("long")
    parts = [
        (_UNIT // _MILLION, F.when(plain, millionths.cast("long"))),
        (_UNIT, F.when(~plain, whole)),
        (_BILLION, F.when(~plain, F.call_function("div", digits, F.lit(_BILLION)))),
        (1, F.when(~plain, digits % _BILLION)),
    ]
    units = functools.reduce(
        operator.add, (F.coalesce(F.sum(part), F.lit(0)).cast("decimal(19,0)") * _number(size) for size, part in parts)
    )
    return units, F.sum(F.when(~plain & fine.isNull(), value))


def exact_total(units: Column, rough: Column) -> Column:
    """The sum as a double."""
    return units.cast("double") / float(_UNIT) + F.coalesce(rough, F.lit(0.0))


def rounded_mean(units: Column, rough: Column, count: Column) -> Column:
    """The sum over ``count``, rounded half up to two decimals from the exact quotient."""
    n = count.cast("decimal(19,0)")
    twice = F.abs(units) * _number(200) + n * _number(_UNIT)
    hundredths = F.call_function("div", twice, n * _number(2 * _UNIT))
    exact = F.signum(units) * hundredths / 100.0
    return F.when(rough.isNull(), exact).otherwise(F.round(exact_total(units, rough) / count, 2))
