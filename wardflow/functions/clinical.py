"""Clinical time arithmetic on zone-less timestamps, and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def age_at(ts, anchor_year, anchor_age) -> Column:
    """Age in the calendar year of ``ts``: year(ts) - anchor_year + anchor_age."""
    return (F.year(_c(ts)) - _c(anchor_year) + _c(anchor_age)).cast("int")


def hours_between(start, end) -> Column:
    """Fractional hours from start to end, exact to the microsecond
    (negative when end precedes start, NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / MICROS_PER_HOUR


def shifted(ts, interval: str, sign: int = 1) -> Column:
    """``ts`` plus (or minus) a SQL interval literal such as 'INTERVAL 7 DAYS'."""
    return _c(ts) + F.expr(interval) if sign >= 0 else _c(ts) - F.expr(interval)


def guarded_ratio(num, den, zero_value=0.0) -> Column:
    """num / den in double precision; ``zero_value`` where den is 0 or NULL."""
    num, den = _c(num).cast("double"), _c(den).cast("double")
    return F.coalesce(F.try_divide(num, den), F.lit(zero_value))
