"""Derived measures: elapsed time between two columns and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_days(start: Column, end: Column, fractional: bool) -> Column:
    """Signed days from ``start`` to ``end``: whole days for dates, fractional for zoneless timestamps.

    Clock readings are subtracted as they are, so the session's time zone and
    its clock changes play no part.
    """
    if not fractional:
        return F.datediff(end, start)
    second_of_day = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return (F.datediff(end, start) * 86400 + second_of_day(end) - second_of_day(start)) / F.lit(86400.0)


def guarded_ratio(num: Column, den: Column, positive_only: bool = False) -> Column:
    """``num / den`` as a double; NULL when the denominator is zero (or not positive)."""
    n, d = num.cast("double"), den.cast("double")
    ok = d > 0 if positive_only else d != 0
    return F.when(ok, n / d)
