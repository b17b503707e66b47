"""Calendar rows and calendar attributes of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weekday_sunday_zero(date: Column) -> Column:
    """Weekday as an integer, Sunday 0 to Saturday 6."""
    return F.dayofweek(date) - 1


def week_of_year_monday(date: Column) -> Column:
    """Two-digit week of the year, weeks starting Monday; days before the first Monday are week ``00``.

    ``floor((day of year + 6 - weekday) / 7)`` with the weekday counted from
    Monday 0, so 2023-01-01 (a Sunday) is week 00 and 2024-12-31 week 53.
    """
    week = F.floor((F.dayofyear(date) + 6 - F.weekday(date)) / 7)
    return F.lpad(week.cast("string"), 2, "0")


def calendar_fields(date: Column) -> dict[str, Column]:
    """Text calendar attributes of a date: full_date, year, month, week_of_year, day_of_week."""
    return {
        "full_date": F.date_format(date, "yyyy-MM-dd"),
        "year": F.date_format(date, "yyyy"),
        "month": F.date_format(date, "MM"),
        "week_of_year": week_of_year_monday(date),
        "day_of_week": weekday_sunday_zero(date).cast("string"),
    }


def add_calendar_fields(df: DataFrame, date_col: str) -> DataFrame:
    """Add the :func:`calendar_fields` of ``date_col``."""
    return df.withColumns(calendar_fields(F.col(date_col)))


def date_spine(bounds: DataFrame, start: str = "start", end: str = "end", out: str = "date_key") -> DataFrame:
    """One row per day between inclusive bounds, for each bounds row; NULL bounds give no rows.

    The number of days is set by the calendar span, not by data volume.
    """
    days = F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 DAY"))
    return bounds.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(F.explode(days).alias(out))
