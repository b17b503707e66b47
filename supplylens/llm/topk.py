"""Exact top-k search by integer inner product, with pruning of blocks.

The searched rows are split into groups of bounded size, similar rows together.
Within a group, rows are ordered alike and cut into blocks, and each block knows
the largest and smallest value of every term. Their sum for a query bounds every
score in the block. A query visits the blocks of a group in the order of these
bounds and stops when the next bound is below its kth score.

Each query first searches the group that it would belong to itself. Its kth score
there is a floor for all other groups, so that most of their blocks need no
scores if rows form clusters. Rows in random directions have no such blocks, and
every score is computed then.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.shared import durable

SCALE = 1024
#: Searched rows of a group, rows of a block and queries that are answered together.
GROUP_ROWS = 8192
BLOCK_ROWS = 64
QUERY_ROWS = 1024
#: Random planes that tell which rows are similar. The first ones choose the group.
PLANES = 48
GROUP_PLANES = 12
LOWEST = np.iinfo(np.int64).min


def scaled_matrix(table: pa.Table) -> np.ndarray:
    """Components as whole numbers, ``floor(1024 * x)``."""
    return np.floor(SCALE * np.array(table["vector"].to_pylist(), np.float64))


def sides(rows: np.ndarray, count: int) -> np.ndarray:
    """On which sides of the first ``count`` random planes each row lies, as one number."""
    planes = np.random.default_rng(rows.shape[1]).standard_normal((PLANES, rows.shape[1]))[:count]
    return (rows @ planes.T > 0) @ (1 << np.arange(count)[::-1])


def best_rows(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Query number, id and score of the best ``k`` rows of each query, and how many blocks were scored.

    Ties go to the smaller id. Rows below the query's floor are left out.
    """
    largest = float(np.abs(queries).max()) * float(np.abs(rows).max()) * rows.shape[1]
    if largest >= 2**53:  # beyond exact doubles
        queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    else:
        largest = 0
    order = np.argsort(sides(rows.astype(np.float64), PLANES), kind="stable")
    rows, ids = rows[order], ids[order]
    blocks = -(-len(rows) // BLOCK_ROWS)
    fill = blocks * BLOCK_ROWS - len(rows)
    real = np.append(np.ones(len(rows), bool), np.zeros(fill, bool)).reshape(blocks, BLOCK_ROWS)
    index = np.concatenate([rows, np.repeat(rows[-1:], fill, axis=0)]).reshape(blocks, BLOCK_ROWS, -1)
    block_ids = np.append(ids, np.repeat(ids[-1:], fill)).reshape(blocks, BLOCK_ROWS)
    bounds = np.maximum(queries, 0) @ index.max(axis=1).T + np.minimum(queries, 0) @ index.min(axis=1).T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    top = np.full((len(queries), k), LOWEST)
    top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active, scored = np.arange(len(queries)), 0
    for turn in range(blocks):
        block = visits[active, turn]
        # A bound equal to the kth score may still hold a smaller id.
        going = bounds[active, block] >= np.maximum(top[active, -1], floors[active])
        active, block = active[going], block[going]
        if not len(active):
            break
        scored += len(active)
        scores = np.matmul(index[block], queries[active][:, :, None])[:, :, 0].astype(np.int64)
        found = block_ids[block]
        scores[~real[block] | (found == query_ids[active][:, None])] = LOWEST
        all_ids = np.concatenate([top_ids[active], np.where(scores == LOWEST, np.iinfo(np.int64).max, found)], axis=1)
        all_scores = np.concatenate([top[active], scores], axis=1)
        first = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]  # ~x falls as x rises, without overflow
        top[active] = np.take_along_axis(all_scores, first, axis=1)
        top_ids[active] = np.take_along_axis(all_ids, first, axis=1)
    number, place = np.nonzero((top != LOWEST) & (top >= floors[:, None]))
    return number, top_ids[number, place], top[number, place], scored


def search_group(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Best rows of one group for one set of queries."""
    out = []
    query_sizes, row_sizes = (np.array([len(x) for x in t["vector"].to_pylist()], int) for t in (queries, rows))
    for size in set(query_sizes) & set(row_sizes) - {0}:  # only vectors of one length have a product
        some, among = queries.filter(pa.array(query_sizes == size)), rows.filter(pa.array(row_sizes == size))
        ids, floors = some["vec_id"].to_numpy(), some["floor"].to_numpy()
        number, found, score, _ = best_rows(scaled_matrix(some), ids, floors, scaled_matrix(among), among["vec_id"].to_numpy(), k)
        out.append(pa.table({"query_id": ids[number], "vec_id": found, "score": score}))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    return pa.concat_tables([schema.empty_table(), *out])


def with_sides(batches):
    """Add ``side``, by which rows are grouped."""
    for batch in batches:
        vectors = batch["vector"].to_pylist()
        sizes, side = np.array([len(x) for x in vectors], int), np.zeros(len(vectors), np.int32)
        for size in set(sizes) - {0}:
            side[sizes == size] = sides(np.array([x for x in vectors if len(x) == size]), GROUP_PLANES)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(side)], [*batch.schema.names, "side"])


def search_top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest integer inner products of each query with the other vectors.

    Both have ``vec_id`` and ``embedding``. Every component ``x`` counts as
    ``floor(1024 * x)``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``, and a query gets fewer rows if
    there are fewer others. Vectors that are null, empty or hold a null or non-finite
    component take no part, and rows that repeat a ``vec_id`` count once. Scores
    have to fit 64 bits.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite).dropDuplicates(["vec_id"]))

    asked, searched = (durable(usable(df).mapInArrow(with_sides, "vec_id long, vector array<double>, side int")) for df in (queries, vectors))
    members = np.zeros(1 << GROUP_PLANES, int)
    for side, count in searched.groupBy("side").count().collect():  # one row a side at most
        members[side] = count
    groups, sets = max(1, -(-int(members.sum()) // GROUP_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))
    layout = F.broadcast(queries.sparkSession.createDataFrame(
        list(zip(range(len(members)), (members.cumsum() - members).tolist(), np.maximum(members, 1).tolist())), "side int, before long, members long"))
    place = F.col("before") + F.pmod(F.xxhash64("vec_id"), "members")
    group = F.least(F.floor(place / GROUP_ROWS), F.lit(groups - 1)).cast("int").alias("group")
    searched = searched.join(layout, "side").select("vec_id", "vector", group)
    asked = asked.join(layout, "side").select("vec_id", "vector", group, F.pmod(F.xxhash64("vec_id"), F.lit(sets)).cast("int").alias("set"))

    def search(some: DataFrame) -> DataFrame:
        among = searched.join(some.select("set", "group").distinct(), "group").select(
            F.col("set").alias("to_set"), F.col("group").alias("of_group"), "vec_id", "vector")
        return some.groupBy("set", "group").cogroup(among.groupBy("to_set", "of_group")).applyInArrow(
            lambda a, b: search_group(a, b, k), "query_id long, vec_id long, score long")

    found = durable(search(asked.withColumn("floor", F.lit(LOWEST))))
    if groups > 1:
        floors = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") == k)
        others = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(groups - 1)), F.col("group"))).alias("group")
        found = found.unionByName(search(asked.join(floors, "vec_id", "left").select(
            "set", others, "vec_id", "vector", F.coalesce("floor", F.lit(LOWEST)).alias("floor"))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def closest_embeddings(spark, sf_dir: str) -> DataFrame:
    """For one in a hundred ``embeddings``, the ten others with the highest integer inner product."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return search_top_k(vectors.where("vec_id % 100 = 0"), vectors)
