"""Keeping one row per key, and removing exact duplicates.

``keep_first`` is ``row_number() = 1`` over a window. Catalyst plans that
filter as a group limit on both sides of the shuffle: every map task keeps
only its best row per key before anything is exchanged, so a key holding a
third of all rows (or the single NULL-key group) sends at most one row per
task across the network instead of all of them.

The ordering always ends with every output column ascending, NULLs first,
so the winner is the same under any partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(cols: Sequence[str]) -> list[Column]:
    """Ascending sort keys, NULLs first, for a tie-break on whole rows."""
    return [F.col(c).asc_nulls_first() for c in cols]


def keep_first(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the first by ``order_by``, then by ``tie_break`` columns ascending.

    NULL keys form one group. ``tie_break`` defaults to every column of ``df``.
    """
    ties = list(tie_break) if tie_break else list(df.columns)
    window = Window.partitionBy(*keys).orderBy(*order_by, *ascending(ties))
    return df.withColumn("__row", F.row_number().over(window)).where(F.col("__row") == 1).drop("__row")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact duplicates removed (conflicting rows for one key both survive)."""
    return (df.select(*cols) if cols else df).distinct()
