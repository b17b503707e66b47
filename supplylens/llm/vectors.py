"""Near-duplicate vectors by spherical-cap filters from a random product code.

A filter direction joins one codeword for each half of the rotated space, so a
few codewords make a million directions; several rotations make up for vectors that
lie badly to one of them. Every vector is decoded to the list of
all directions whose inner product with it exceeds a threshold. Vectors that
are close exceed some direction together almost surely; those that share one
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.rolling import overlap_counts, reachable
from supplylens.llm.shared import connected_components, durable

COSINE = 0.98
#: Codewords of each half. Vectors of few dimensions have fewer, as they would all lie near the same ones.
CODEWORDS = 1024
ROTATIONS = 2
#: Filters of one rotation that a random vector exceeds on average; the threshold for each dimension follows from it.
FILTERS = 16
#: A vector also belongs to all filters that are nearly as good as its best one, so none is without a filter.
NEAR_BEST = 0.03
#: Vectors of one side of a compared block, and rows that are compared at once.
BLOCK_VECTORS = 1024
ROWS_AT_ONCE = 512


@lru_cache(maxsize=32)
def product_code(dimensions: int, number: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Unit codewords of both halves, in the coordinates of the vectors, and the threshold of their filters."""
    rng = np.random.default_rng([dimensions, number])
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    count = min(CODEWORDS, 4 << min(dimensions, 16))
    halves = []
    for axes in np.array_split(rotation, 2, axis=1):
        words = rng.standard_normal((count, axes.shape[1]))
        halves.append(words / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-12) @ axes.T)
    sample = rng.standard_normal((16, dimensions))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    products = ((sample @ halves[0].T)[:, :, None] + (sample @ halves[1].T)[:, None, :]).reshape(-1)
    place = max(0, len(products) - FILTERS * len(sample))
    return halves[0], halves[1], float(np.partition(products, place)[place])


def exceeded_filters(vectors: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every filter of one rotation that a unit vector exceeds, by list decoding.

    A codeword of the first half is followed only while the best codewords of
    the second half still lift it over the threshold.
    """
    first, second, threshold = product_code(vectors.shape[1], number)
    left, right = vectors @ first.T, vectors @ second.T
    limit = np.minimum(threshold, left.max(axis=1) + right.max(axis=1) - NEAR_BEST)
    order = np.argsort(-right, axis=1)
    right = np.take_along_axis(right, order, axis=1)
    row, word = np.nonzero(left + right[:, :1] >= limit[:, None])
    rows, filters = [row[:0]], [word[:0]]
    for place in range(len(second)):
        over = left[row, word] + right[row, place] >= limit[row]
        row, word = row[over], word[over]
        if not len(row):
            break
        rows.append(row)
        filters.append((number * CODEWORDS + word) * CODEWORDS + order[row, place])
    return np.concatenate(rows), np.concatenate(filters)


def unit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one, as bytes."""
    for batch in batches:
        units = []
        for values in batch.column("vector").to_pylist():
            vector = np.array(values, np.float64)
            vector /= max(np.abs(vector).max(), 5e-324)  # no overflow in the norm
            units.append((vector / np.linalg.norm(vector)).tobytes())
        yield batch.set_column(batch.schema.get_field_index("vector"), "vector", pa.array(units, pa.binary()))


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors with the sorted list of their filters."""
    for whole in batches:
        for low in range(0, whole.num_rows, 1024):
            part = whole.slice(low, 1024)
            units = part.column("vector").to_pylist()
            for size in {len(x) for x in units}:
                at = [i for i, x in enumerate(units) if len(x) == size]
                vectors = np.frombuffer(b"".join(units[i] for i in at), np.float64).reshape(len(at), -1)
                row, filters = (np.concatenate(x) for x in zip(*(exceeded_filters(vectors, n) for n in range(ROTATIONS))))
                order = np.lexsort((filters, row))
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(at))))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(filters[order].astype(np.int32)))
                yield part.take(pa.array(at)).append_column("filters", lists)


def compare_rows(table: pa.Table, cosine: float) -> pa.RecordBatch:
    """Links between the rows of equal ``bucket``: how many each vector has, and the first one that it reaches.

    All vectors have one length, and each stands for ``copies`` equal ones. A pair
    counts only in the first filter that both have, so no link counts twice.
    """
    ids, bucket, side = (table[c].to_numpy() for c in ("vec_id", "bucket", "side"))
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
    lists = table["filters"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
    filters = lists.flatten().to_numpy()
    near = (vectors @ vectors.T >= cosine) & (bucket[:, None] == bucket[None, :]) & (ids[:, None] != ids[None, :])
    # In a block of two different parts, pairs within a part belong to other blocks.
    near &= (side[:, None] != side[None, :]) | (side[:, None] < 0)
    earlier = filters < table["filter"].to_numpy()[owner]
    near &= overlap_counts(owner[earlier], filters[earlier], len(ids)) == 0
    count = near @ table["copies"].to_numpy()
    keep = count > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[keep]), pa.array(ids[reachable(near)][keep]), pa.array(count[keep].astype(np.int64))], names=["a", "b", "links"])


def compare_batches(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare sorted rows bucket by bucket; small buckets of vectors with one length go together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for whole in batches:
        bucket = whole.column("bucket").to_numpy()
        starts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
        for low, high in zip(starts, starts[1:]):
            piece = whole.slice(int(low), int(high - low))
            continues = held and low == 0 and held[-1].column("bucket")[-1].as_py() == bucket[0]
            other = held and len(held[-1].column("vector")[0].as_py()) != len(piece.column("vector")[0].as_py())
            if held and not continues and (other or size + len(piece) > ROWS_AT_ONCE):
                yield compare_rows(pa.Table.from_batches(held), cosine)
                held, size = [], 0
            held.append(piece)
            size += len(piece)
    if held:
        yield compare_rows(pa.Table.from_batches(held), cosine)


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Groups of vectors of one label that chain together at a cosine of ``cosine`` or more.

    ``embeddings`` has ``vec_id``, ``embedding`` (array of numbers) and
    ``label``. Returns for each ``vec_id`` the number of vectors linked
    directly (``n_links``), the smallest ``vec_id`` in reach
    (``component_id``), and ``kept``, true for that smallest one. Vectors that
    are null, zero or hold a null or non-finite component link with nothing,
    nor do those with a null label, and vectors of different lengths never link.
    Rows that repeat a ``vec_id`` count once. Of vectors with one direction only
    the first is compared, and stands for the others.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                             F.col("label").cast("long").alias("label")).dropDuplicates(["vec_id"])
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                        & finite & F.exists("vector", lambda x: x != 0))
    units = durable(usable.mapInArrow(unit_batches, "vec_id long, vector binary, label long").withColumn("direction", F.sha2("vector", 256)))
    same = ["label", "direction"]
    firsts = units.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    coded = durable(firsts.withColumnRenamed("first_id", "vec_id").mapInArrow(
        decode_batches, "label long, direction string, vec_id long, copies long, vector binary, filters array<int>"))

    key = ["label", "dimensions", "filter"]
    entries = coded.select("vec_id", "label", F.octet_length("vector").alias("dimensions"), F.explode("filters").alias("filter"))
    parts = F.ceil(F.col("size") / BLOCK_VECTORS).cast("int")
    shared = entries.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1").select(*key, parts.alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    blocks = (entries.join(shared, key).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("vec_id", "filter", F.xxhash64(*key, F.least("part", "other"), F.greatest("part", "other")).alias("bucket"),
                      F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")).alias("side")))
    links = durable(coded.select("vec_id", "copies", "vector", "filters").join(blocks, "vec_id").repartition("bucket").sortWithinPartitions("bucket")
                    .mapInArrow(lambda b: compare_batches(b, cosine), "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("others"))
    groups = connected_components(links.select("a", "b")).select(F.col("node").alias("vec_id"), "component")
    found = coded.select(*same, "vec_id", "copies").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        *same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    members = units.select("vec_id", *same).join(found, same).select("vec_id", "n_links", "component")
    return rows.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among ``embeddings`` at a cosine of 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
