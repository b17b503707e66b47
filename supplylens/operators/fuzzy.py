"""Approximate lookup of text labels without comparing every pair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.sources.sinks import cut_lineage

#: Characters at the end of a label that its keys are made from: whole codes, and where longer ones differ most.
KEY_LENGTH = 16


def shortened(side: DataFrame, text: str, times: int) -> DataFrame:
    """``side`` with a row for every ``__key`` that deleting up to ``times`` characters from the end of ``text`` leaves.

    The key is a hash. Characters are deleted from left to right, so each choice
    of them comes once; the place after the last character deletes none.
    """
    out = side.withColumns({"__rest": F.right(text, F.lit(KEY_LENGTH)), "__at": F.lit(1)})
    for _ in range(times):
        out = out.withColumn("__at", F.explode(F.sequence("__at", F.length("__rest") + 1)))
        out = out.withColumn("__rest", F.concat(F.left("__rest", F.col("__at") - 1), F.substring("__rest", F.col("__at") + 1, F.lit(KEY_LENGTH))))
    return out.withColumn("__key", F.xxhash64("__rest")).drop("__rest", "__at")


def nearest_values(labels: DataFrame, values: DataFrame, keys: list[str], max_distance: int) -> DataFrame:
    """Labels with their nearest values: those of ``values`` within ``max_distance`` edits, all ties.

    ``labels`` has ``label`` and ``values`` has ``value``, each distinct within
    ``keys``; only rows with equal ``keys`` are compared. Case and outer spaces
    do not count. Returns ``keys``, ``label``, ``value`` and ``distance``; labels
    without a near value are left out.

    Two texts within a few edits become equal when as many characters are deleted
    from each, so rows meet on such shortened texts and only those that meet are
    compared. Equal texts are looked for first, then those one edit apart, and so
    on; a label that has found its nearest values takes no part in wider searches,
    which would compare it with every code of a dense range.
    """
    def keyed(side: DataFrame, name: str, distance: int) -> DataFrame:
        return shortened(side.select(*keys, name, F.lower(F.trim(name)).alias(f"__{name}")), f"__{name}", distance)

    rounds, left = [], labels
    for distance in range(max_distance + 1):
        # The keys take many times the room of the texts that a size estimate sees, so neither side is broadcast.
        meeting = keyed(left, "label", distance).join(keyed(values, "value", distance).hint("shuffle_merge"), [*keys, "__key"])
        near = meeting.where(F.levenshtein("__label", "__value", distance) >= 0).select(*keys, "label", "value").distinct()
        rounds.append(cut_lineage(near.withColumn("distance", F.lit(distance))))
        left = left.join(rounds[-1], [*keys, "label"], "left_anti")
    return reduce(DataFrame.unionByName, rounds)
