"""Matching two queues of quantities first in, first out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines of one key that are matched in one part of its queue, about.
PART_LINES = 256
POSITION = "decimal(28,4)"


def queue_positions(lines: DataFrame, key: str, date: str, order: Sequence[str], quantity: str, start: str, end: str) -> DataFrame:
    """Add where each line's units stand in the queue of its key: from ``start`` up to ``end``.

    The queue is ordered by ``date``, then ``order``. Daily totals are summed up
    first and lines only within their day, so a key with very many lines is never
    one sorted group.
    """
    days = lines.groupBy(key, date).agg(F.sum(quantity).alias("__day"))
    earlier = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, date, F.coalesce(F.sum("__day").over(earlier), F.lit(0)).alias("__earlier"))
    within = Window.partitionBy(key, date).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (F.col("__earlier") + F.sum(quantity).over(within)).cast(POSITION)
    return lines.join(days, [key, date]).withColumn(end, last).withColumn(start, (F.col(end) - F.col(quantity)).cast(POSITION)).drop("__earlier")


def match_queues(taken: DataFrame, given: DataFrame, key: str) -> DataFrame:
    """Lines of both queues that share units, one row a pair, with the shared ``units``.

    ``taken`` has columns ``taken_from`` and ``taken_to``, ``given`` has
    ``given_from`` and ``given_to``, as :func:`queue_positions` adds them. Units
    that are taken beyond what is given come out with NULL for the columns of
    ``given``.

    The queue of a key is cut into parts in proportion to its lines, and only
    lines that reach into the same part meet. A line meets a pair in the part
    where their shared units begin, so no pair comes out twice.
    """
    sizes = (taken.groupBy(key).agg(F.count("*").alias("lines"), F.max("taken_to").alias("units"))
             .unionByName(given.groupBy(key).agg(F.count("*").alias("lines"), F.max("given_to").alias("units")))
             .groupBy(key).agg(F.ceil(F.sum("lines") / PART_LINES).alias("__parts"), F.max("units").cast("double").alias("__units")))

    def part(position: Column) -> Column:
        return F.floor(position.cast("double") / F.col("__units") * F.col("__parts"))

    def in_parts(lines: DataFrame, first: str, last: str) -> DataFrame:
        return lines.join(sizes, key).withColumn("__part", F.explode(F.sequence(part(F.col(first)), part(F.col(last)))))

    begin, end = F.greatest("taken_from", "given_from"), F.least("taken_to", "given_to")
    pairs = (in_parts(taken, "taken_from", "taken_to")
             .join(in_parts(given, "given_from", "given_to").drop("__parts", "__units"), [key, "__part"])
             .where((end > begin) & (F.col("__part") == part(begin)))
             .withColumn("units", end - begin).drop("__parts", "__units", "__part"))
    supply = given.groupBy(key).agg(F.max("given_to").alias("__supply"))
    missing = F.col("taken_to") - F.greatest("taken_from", F.coalesce("__supply", F.lit(0)))
    short = taken.join(supply, key, "left").withColumn("units", missing).where("units > 0").drop("__supply")
    return pairs.unionByName(short, allowMissingColumns=True)
