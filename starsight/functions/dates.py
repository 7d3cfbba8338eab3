"""Calendar expressions.

Month and year differences count *completed* calendar periods, truncating
toward zero: from Jan 31 to Feb 28 is 0 months, from Jan 15 to Feb 15 is 1.
Spark's ``timestamp_diff`` implements exactly this rule on dates, so the
helpers stay JVM-side and inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Completed calendar months from ``start`` to ``end`` (negative if end < start)."""
    return F.timestamp_diff("MONTH", _col(start), _col(end))


def whole_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Completed calendar years from ``start`` to ``end``."""
    return F.timestamp_diff("YEAR", _col(start), _col(end))


def month_start(d: ColumnOrName) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(d), "month")


def year_start_text(d: ColumnOrName) -> Column:
    """The text ``YYYY-01-01`` for the year of a date."""
    return F.date_format(F.trunc(_col(d), "year"), "yyyy-MM-dd")
