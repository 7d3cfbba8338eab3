"""Exact fixed-point arithmetic for money measures.

Money is stored in whole currency units. Sums are 64-bit integers; means
and ratios are decimals with four places, rounded half away from zero, so
the same figures come out on every engine and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_long(c: ColumnOrName) -> Column:
    """Sum of an integer column as a 64-bit integer (NULL over no values)."""
    return F.sum(_col(c).cast("bigint"))


def avg4(c: ColumnOrName) -> Column:
    """Mean of an integer column as decimal(14,4), rounded half away from zero.

    Averaging a decimal(10,0) makes Spark keep the sum exact and round the
    quotient once, half up, to four places.
    """
    return F.avg(_col(c).cast("decimal(10,0)"))


def div4(numerator: ColumnOrName, denominator: ColumnOrName, precision: int = 23) -> Column:
    """``numerator / denominator`` as decimal(precision,4), half away from zero.

    The numerator is widened to decimal(19,0) so Spark divides at a scale of
    19 before the single rounding step; NULL when the denominator is 0.
    """
    q = F.try_divide(_col(numerator).cast("decimal(19,0)"), _col(denominator).cast("decimal(20,0)"))
    return F.round(q, 4).cast(f"decimal({precision},4)")


def round_half_even(c: ColumnOrName, digits: int) -> Column:
    """Round a double to ``digits`` places, ties to even."""
    return F.bround(_col(c), digits)


def percent_text(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` as text with exactly two decimals and a ``%`` sign.

    The quotient is exact decimal arithmetic, rounded once half away from
    zero to two places, e.g. ``8.83%``. NULL when either side is NULL or the
    whole is 0.
    """
    ratio = F.try_divide(_col(part).cast("decimal(19,0)") * 100, _col(whole).cast("decimal(20,0)"))
    return F.concat(F.round(ratio, 2).cast("decimal(22,2)").cast("string"), F.lit("%"))
