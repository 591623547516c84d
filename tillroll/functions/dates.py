"""Date arithmetic and strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MONTH_YEAR = "dd-MM-yyyy"
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str, pattern: str = DAY_MONTH_YEAR, shape: str = DAY_MONTH_YEAR_PATTERN) -> Column:
    """Parse text that has exactly the shape of ``pattern``; other forms and impossible days give null."""
    col = _c(c)
    return F.when(col.rlike(shape), F.try_to_date(col, pattern))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, as a bigint (negative when end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
