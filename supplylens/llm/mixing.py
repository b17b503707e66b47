"""Mixing sources by temperature: small sources are repeated until the mix is even enough.

A source with the token share ``p`` gets a weight proportional to ``p ** a``.
The exponent ``a`` is bisected between 1 (as found) and 0 (all sources alike).
The weights become budgets, scaled so that every document is used at least
once, and the budgets are filled with whole blocks of documents: each pass
over a source takes its blocks in another order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.shared import durable, join_measured

#: Blocks that a source is dealt into; a budget is met to within one block.
BLOCKS = 1024
STEPS = 24


def fit_exponent(sources: DataFrame, target_entropy: float | None, max_passes: float | None) -> float:
    """The largest exponent that reaches the entropy or the limit of passes, whichever comes first.

    ``sources`` has one row for each source with its token ``share``. The
    entropy is a share of the highest possible one, from 0 to 1.
    """
    log = F.log("share")

    def reached(exponent: float) -> bool:
        row = sources.agg(
            F.count("*").alias("n"), F.sum(F.pow("share", F.lit(exponent))).alias("z"),
            F.sum(F.pow("share", F.lit(exponent)) * log).alias("s"), F.max(log).alias("top"), F.min(log).alias("low")).first()
        if row["n"] < 2:
            return True
        entropy = (math.log(row["z"]) - exponent * row["s"] / row["z"]) / math.log(row["n"])
        passes = math.exp((row["top"] - row["low"]) * (1 - exponent))
        return (target_entropy is not None and entropy >= target_entropy) or (max_passes is not None and passes >= max_passes)

    if reached(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if reached(middle) else (low, middle)
    return high  # just short of the limit, so that no source goes beyond it


def mix_sources(docs: DataFrame, target_entropy: float | None = 0.98, max_passes: float | None = 4.0, seed: int = 0) -> DataFrame:
    """Documents repeated by the weight of their source, with their place in the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns its columns with
    ``pass_no`` (from 0) and ``progress``, from 0 to 1: in the order of
    ``progress`` every part of the mix holds the sources at their weights.
    Columns of these names are replaced. A token counts as four bytes, and a
    text as one token at least, so null and empty texts are kept. Null is a
    source of its own.
    """
    tokens = F.ceil((F.coalesce(F.octet_length("text"), F.lit(0)) + 1) / 4)
    block = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(BLOCKS))
    blocks = durable(docs.groupBy(F.col("source").alias("_source"), block.alias("_block")).agg(F.sum(tokens).alias("tokens")))
    sizes = blocks.groupBy("_source").agg(F.sum("tokens").alias("size"))
    total = sizes.agg(F.sum("size"), F.max("size")).first()
    if total[0] is None:
        return docs.drop("pass_no", "progress").select("*", F.lit(0).alias("pass_no"), F.lit(0.0).alias("progress"))
    shares = durable(sizes.withColumn("share", F.col("size") / F.lit(total[0])))
    exponent = fit_exponent(shares, target_entropy, max_passes)
    # Weight over size, scaled to one pass over the largest source.
    budgets = shares.select(F.col("_source").alias("_owner"), "size", F.pow(F.lit(total[1]) / F.col("size"), F.lit(1 - exponent)).alias("passes"))
    order = Window.partitionBy("_source", "pass_no").orderBy(F.xxhash64("_block", "pass_no", F.lit(seed)), "_block")
    plan = (blocks.join(budgets, F.col("_source").eqNullSafe(F.col("_owner")))
            .withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.ceil(F.round("passes", 6)).cast("int") - 1)))
            .withColumn("done", F.col("pass_no") + (F.sum("tokens").over(order) - F.col("tokens")) / F.col("size"))
            .where("done < passes")
            .select("_source", "_block", "pass_no", (F.col("done") / F.col("passes")).alias("progress")))
    dealt = docs.drop("pass_no", "progress").withColumn("_at", block)
    return join_measured(dealt, durable(plan), dealt["source"].eqNullSafe(F.col("_source")) & (F.col("_at") == F.col("_block"))).drop(
        "_source", "_block", "_at")


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """The training mix of ``documents``: which document comes when, and in which pass over its source."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs.select("doc_id", "text", "source")).select("doc_id", "source", "pass_no", "progress")
