"""Helpers that several operators use: durable cuts of lineage, size-checked joins, connected components."""

from __future__ import annotations

import ctypes
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size up to which one side of a join is broadcast; beyond that the join is a shuffle join.
BROADCAST_BYTES = 64 << 20


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors can read.

    It comes from ``spark.checkpoint.dir``. A local session without one gets a
    temporary folder; a cluster session without one is an error, as a
    machine-local folder would lose data with its machine.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and cut from its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def giving_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a task; free memory goes back to the system after the last one.

    Python workers outlive their tasks, and would keep it while other tasks need it.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def join_measured(large: DataFrame, small: DataFrame, on, how: str = "inner", row_bytes: Column | int = 64) -> DataFrame:
    """Join that broadcasts ``small`` only after measuring that it has at most ``BROADCAST_BYTES``.

    ``row_bytes`` tells the size of a row, where rows hold lists or byte strings.
    """
    size = small.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return large.join(F.broadcast(small) if size <= BROADCAST_BYTES else small.hint("shuffle_merge"), on, how)


def repeated_ids(docs: DataFrame) -> DataFrame:
    """Every ``doc_id`` that several rows have; null is none."""
    return durable(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, by alternating large-star and small-star steps.

    ``edges`` has long columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node that has an edge to another one. Each step
    links nodes to the least neighbour, found by an aggregate that combines
    before the shuffle, so a node with very many edges is never gathered.
    """
    links = durable(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b")))
                 .where("a != b").distinct())
        new = durable(small)
        # A forest of stars is final: every node has one edge, and no centre has an edge itself.
        centres = new.select(F.col("b").alias("a")).distinct()
        repeated = new.groupBy("a").count().where("count > 1").select("a")
        if new.select("a").join(centres, "a", "left_semi").unionByName(repeated).isEmpty():
            return (new.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(centres.select(F.col("a").alias("node"), F.col("a").alias("component"))))
        links = new
