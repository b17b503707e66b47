"""Generic data-quality checks: missing values and repeated keys.

Each returns a DataFrame of findings; nothing is raised, so a violation never
stops a build.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name and its NULL count, from a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.stack(F.lit(len(cols)), *[part for c in cols for part in (F.lit(c), F.col(c))])
    return counts.select(F.lit(table).alias("table_name"), stacked.alias("column_name", "null_rows"))


def check_unique(df: DataFrame, col: str | Column, as_text: Column | None = None) -> DataFrame:
    """Non-NULL values that occur more than once, as text, with their counts (``value``, ``occurrences``)."""
    c = F.col(col) if isinstance(col, str) else col
    value = as_text if as_text is not None else c.cast("string")
    return (df.where(c.isNotNull()).groupBy(value.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key tuples that occur more than once; NULL counts as a value equal to itself."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))
