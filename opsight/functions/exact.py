"""Exact half-up rounding of ratios of integers.

Means and percentages are reported rounded half up. Rounding a floating-point
quotient misplaces values that sit exactly on a half (201/200 is 1.005, but the
double is slightly below it). These helpers keep numerator and denominator as
integers and round with integer division, so a half always rounds away from
zero.

Arithmetic runs on 64-bit longs with overflow-checked ``try_*`` operations;
only when a value would overflow does the same computation run again on
``decimal(38,0)``, which is exact but much slower per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _signed(q: Column, negative: Column, places: int) -> Column:
    value = F.when(negative, -q).otherwise(q).cast("double")
    return value / F.lit(float(10**places)) if places else value


def half_up_long(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half up on longs; NULL if an intermediate would overflow."""
    a = F.try_multiply(F.abs(num), F.lit(10**places).cast("long"))
    b = F.abs(den)
    q = F.call_function("div", F.try_add(F.try_multiply(a, F.lit(2).cast("long")), b), F.try_multiply(b, F.lit(2).cast("long")))
    return _signed(q, (num < 0) != (den < 0), places)


def _floor_div_decimal(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative decimal(38,0) values, exact and without a long result."""
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def half_up_decimal(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half up on decimal(38,0): exact while the values fit 38 digits."""
    num = num.cast(_INT)
    den = den.cast(_INT)
    a = F.abs(num) * F.lit(10**places).cast(_INT)
    b = F.abs(den)
    q = _floor_div_decimal(a * 2 + b, b * 2)
    return _signed(q, (num < 0) != (den < 0), places)


def ratio_half_up(num, den, places: int) -> Column:
    """num / den rounded half up (away from zero) to ``places`` decimals, as double.

    Both inputs must be integral. NULL if either is NULL or den is 0. The
    rounding is exact; the returned double equals the rounded value exactly
    while it has fewer than 2**53 units in its last place.
    """
    num = _col(num)
    den = _col(den)
    fast = half_up_long(num.try_cast("long"), den.try_cast("long"), places)
    return F.when(den != 0, F.coalesce(fast, half_up_decimal(num, den, places)))


def mean_half_up(total, count, places: int) -> Column:
    """Mean of integers (given their sum and count) rounded half up; NULL when count is 0."""
    return ratio_half_up(total, count, places)
