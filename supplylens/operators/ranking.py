"""Ordered samples, top-k lists and competition ranks.

``top_n`` is an ordered limit, which Spark runs as a distributed top-k: each
task keeps its best ``n`` rows and only those are merged.

``rank_desc`` gives every row 1 plus the number of rows with a strictly
larger value, without funnelling the table through one task: values are
first reduced to distinct values with counts (so a value shared by a third
of the rows is one row), split into ranges of magnitude, ranked inside each
range, and offset by the counts of all higher ranges. Only one total per
range is broadcast, and the number of ranges is bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sorted_sample(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows sorted ascending by every column in order, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows by ``order_by`` with their position 1..n in ``rank_col``."""
    top = df.orderBy(*order_by).limit(n)
    # At most n rows reach this window.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def value_range(col: Column) -> Column:
    """A bounded integer that never decreases as the value grows: its range of magnitude.

    For ``|v| >= 1`` it combines the number of integer digits with the first
    two of them (so 1.5, 15 and 150 fall in different ranges); values between
    -1 and 1 share range 0, and negative values mirror positive ones. It is
    computed exactly on the decimal digits, so equal values always share a
    range and a larger value never lands in a lower one. There are at most a
    few thousand ranges.
    """
    whole = F.floor(F.abs(col))
    digits = whole.cast("decimal(38,0)").cast("string")
    size = F.length(digits) * 100 + F.substring(F.concat(digits, F.lit("0")), 1, 2).cast("int")
    magnitude = F.when(whole == 0, F.lit(0)).otherwise(size)
    return F.when(col < 0, -magnitude).otherwise(magnitude)


def rank_desc(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows whose ``value_col`` is strictly larger.

    Equal values share a rank. NULL values rank after every non-NULL value.
    """
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("__n"))
    # NULLs go in a range below every value.
    bucket = F.when(F.col(value_col).isNull(), F.lit(-(10 ** 6))).otherwise(value_range(F.col(value_col)))
    counts = counts.withColumn("__bucket", bucket)
    totals = counts.groupBy("__bucket").agg(F.sum("__n").alias("__total"))
    # One row per range (a bounded number): rows in all higher ranges.
    higher = Window.orderBy(F.col("__bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", F.coalesce(F.sum("__total").over(higher), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(F.col(value_col).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (counts.withColumn("__before", F.coalesce(F.sum("__n").over(within), F.lit(0)))
              .join(F.broadcast(offsets), "__bucket")
              .select(F.col(value_col).alias("__value"),
                      (F.lit(1) + F.col("__offset") + F.col("__before")).cast("int").alias(rank_col)))
    return df.join(ranked, F.col(value_col).eqNullSafe(F.col("__value")), "left").drop("__value")
