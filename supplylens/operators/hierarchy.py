"""Following parent links through any number of levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.sources import cut_lineage


def ultimate_parents(links: DataFrame) -> DataFrame:
    """Where the parent links of each id end: ``id`` and ``root``.

    ``links`` has one row per ``id`` with its ``parent``, neither NULL. A path
    ends at the first id without a link. A path that runs into a cycle ends at
    the cycle's smallest id.

    Each round doubles the length of all jumps, so a chain of a thousand levels
    takes ten joins. ``low`` is the smallest id that a jump passes, its start
    included. Once a round ends no further path, the open ones all lead into
    cycles; jumps longer than there are open ids then land on a cycle and go
    round it at least once.
    """
    jumps = cut_lineage(links.select("id", F.col("parent").alias("to"), F.col("id").alias("low"), F.lit(False).alias("ended")))
    length, before = 1, None
    while True:
        onward = jumps.select(F.col("id").alias("to"), F.col("to").alias("__to"), F.col("low").alias("__low"), F.col("ended").alias("__ended"))
        joined = jumps.join(onward, "to", "left")
        moves = ~F.col("ended") & F.col("__to").isNotNull()
        jumps = cut_lineage(joined.select(
            "id", F.when(moves, F.col("__to")).otherwise(F.col("to")).alias("to"),
            F.when(moves, F.least("low", "__low")).otherwise(F.col("low")).alias("low"),
            (F.col("ended") | F.coalesce("__ended", F.lit(True))).alias("ended")))
        length *= 2
        still_open = jumps.where(~F.col("ended")).count()
        if not still_open or (still_open == before and length >= still_open):
            break
        before = still_open
    ended = jumps.where("ended").select("id", F.col("to").alias("root"))
    circling = jumps.where(~F.col("ended"))
    lowest = circling.select(F.col("id").alias("to"), F.col("low").alias("root"))
    return ended.unionByName(circling.select("id", "to").join(lowest, "to").select("id", "root"))
