"""Grouped measures: sums, trailing rates, event milestones and date bounds.

All of these are hash aggregates with a map-side partial step, so a key that
holds a large share of the rows is reduced inside each task before the
shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column | str]) -> DataFrame:
    """Grouped sums of one or more measures (NULLs skipped; all-NULL gives NULL)."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(name) for name, m in measures.items()])


def trailing_daily_rate(
    df: DataFrame, key: str, date_col: str, measure: str, as_of: dt.date, days: int = 30, out: str = "daily_rate",
) -> DataFrame:
    """Per key: the sum of ``measure`` on rows dated on or after ``as_of - days``, divided by ``days``.

    The window is open-ended (later rows count too) and NULL dates, keys and
    measures are skipped. The result is a double.
    """
    start = as_of - dt.timedelta(days=days)
    recent = df.where((F.col(date_col) >= F.lit(start)) & F.col(key).isNotNull())
    return recent.groupBy(key).agg((F.sum(measure).cast("double") / F.lit(float(days))).alias(out))


def event_milestones(
    events: DataFrame, key: str, milestones: Mapping[str, tuple[str, str]], type_col: str = "event_type",
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Pivot an event log to one row per ``key`` with the first or last time of chosen event types.

    ``milestones`` maps an output name to ``(event_type, "min" | "max")``; the
    type must match exactly. NULL times are skipped; a missing milestone is NULL.
    """
    aggs = []
    for name, (event_type, how) in milestones.items():
        value = F.when(F.col(type_col) == event_type, F.col(time_col))
        aggs.append((F.min(value) if how == "min" else F.max(value)).alias(name))
    return events.groupBy(key).agg(*aggs)


def date_bounds(sources: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """One row: the earliest and latest non-NULL date across several tables (``start``, ``end``).

    Each table contributes its own min and max (a partial aggregate) before the
    tiny union is reduced, so no rows are shuffled.
    """
    parts = [df.agg(F.min(c).alias("start"), F.max(c).alias("end")) for df, c in sources]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.agg(F.min("start").alias("start"), F.max("end").alias("end"))
