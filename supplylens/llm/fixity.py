"""Fixity audit of replicated web archives with Merkle trees.

Every record of an archive is hashed. The hashes of an offset range make one
node, a fixed number of neighbouring ranges make the node above, up to one root
for each archive. Two replicas are compared from the roots down, and only
branches that differ are followed, so sound archives cost one comparison each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.shared import durable

#: Bytes of an archive under one node of the lowest level, and children of each node above.
RANGE_BYTES = 1 << 20
FANOUT = 16
PAGES_PER_ARCHIVE = 1000


def warc_record(url: Column, body: Column) -> Column:
    """A WARC/1.1 response record as bytes."""
    body = F.coalesce(body.cast("binary"), F.lit(b""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def page_records(pages: DataFrame) -> DataFrame:
    """Hashed records of crawled pages: ``archive``, ``record_id``, ``n_bytes`` and ``digest``.

    Pages are filed by their id, ``PAGES_PER_ARCHIVE`` to an archive; null ids make an archive of their own.
    """
    record = warc_record(F.col("url"), F.col("html"))
    return pages.select(F.coalesce(F.floor(F.col("page_id") / PAGES_PER_ARCHIVE), F.lit(-1)).cast("long").alias("archive"),
                        F.col("page_id").alias("record_id"), record.alias("record")).select(
        "archive", "record_id", F.octet_length("record").cast("long").alias("n_bytes"), F.sha2("record", 256).alias("digest"))


def with_offsets(records: DataFrame) -> DataFrame:
    """Where each record starts when those of an archive follow one another by id."""
    order = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("n_bytes").over(order), F.lit(0)))


def merkle_levels(records: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes of every level, from the offset ranges up to the roots: ``archive``, ``node`` and ``digest``."""
    leaves = records.select("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("node"), F.struct("offset", "digest").alias("child"))
    out = []
    for _ in range(levels):
        children = F.to_json(F.sort_array(F.collect_list("child")))
        out.append(durable(leaves.groupBy("archive", "node").agg(F.sha2(children, 256).alias("digest"))))
        leaves = out[-1].select("archive", F.floor(F.col("node") / FANOUT).alias("node"), F.struct(F.col("node").alias("offset"), "digest").alias("child"))
    return out


def differing(ours: DataFrame, theirs: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose digest differs or that one side lacks."""
    left = ours.select(*key, F.col("digest").alias("ours"))
    right = theirs.select(*key, F.col("digest").alias("theirs"))
    return left.join(right, key, "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit_replica(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records in which the replica ``theirs`` differs from ``ours``.

    Both have ``archive``, ``record_id``, ``n_bytes``, ``digest`` and ``offset``,
    each side with the offsets of its own files. Returns ``archive``, the
    ``offset``, ``record_id`` and ``n_bytes`` of the copy that has the record (ours,
    if both have it), and ``damage``: ``changed``, ``missing`` (in the replica) or
    ``added``. A lost or longer record moves all that follow it; their ranges
    differ, too, but a record that only moved is no damage. Records that repeat an
    id are told apart by their order, those without an id by their content.
    """
    ours, theirs = durable(ours), durable(theirs)
    end = ours.select("offset").unionByName(theirs.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = 1
    while end // RANGE_BYTES >= FANOUT ** (levels - 1):
        levels += 1
    trees = merkle_levels(ours, levels), merkle_levels(theirs, levels)
    branches = None
    for left, right in zip(*map(reversed, trees)):
        if branches is not None:
            parents = branches.select("archive", F.col("node").alias("parent"))
            on = ["archive", "parent"]
            left, right = (side.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, on, "left_semi") for side in (left, right))
        branches = durable(differing(left, right, ["archive", "node"]).select("archive", "node"))

    key = ["archive", "known_id", "content", "place"]

    def suspects(side: DataFrame, name: str) -> DataFrame:
        # A record of a sound range is in the same range of the other side, so its counterpart is no suspect either.
        known = F.coalesce("record_id", F.lit(0))
        content = F.when(F.col("record_id").isNull(), F.col("digest")).otherwise("")
        place = F.row_number().over(Window.partitionBy("archive", "known_id", "content").orderBy("offset", "digest"))
        return (side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(branches, ["archive", "node"], "left_semi")
                .withColumns({"known_id": known, "content": content}).withColumn("place", place)
                .select(*key, F.struct("offset", "record_id", "n_bytes", "digest").alias(name)))

    both = suspects(ours, "a").join(suspects(theirs, "b"), key, "full")
    found = F.coalesce("a", "b")
    damage = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return both.where(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select(
        "archive", found["offset"].alias("offset"), found["record_id"].alias("record_id"), found["n_bytes"].alias("n_bytes"), damage.alias("damage"))
