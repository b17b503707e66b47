"""Near-duplicate documents by the Jaccard similarity of their word shingles: a grouped prefix join.

Shingles get one global order, rare ones first. Two sets that are similar
enough must then share several shingles within their first few, the prefix.
Documents with the same size and the same prefix collapse into one group.
Groups that agree in their most common prefix shingles live in one home, and a
group also visits every other home with which it shares enough of its prefix.
The documents of a home and its visitors are expanded and verified exactly, in
blocks of bounded size. So only groups that the prefixes make candidates meet,
and a large group of copies meets in its home instead of pair by pair.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.rolling import BYTE_CODES, mixed, overlap_counts, reachable
from supplylens.llm.shared import connected_components, durable, giving_back, join_measured

WORDS = 5
THRESHOLD = 80
#: Counters that estimate how common a shingle is; they only set the order of shingles, so collisions cost no result.
COUNTERS = 1 << 20
#: Prefix shingles that similar documents share at least, if their sets are that large.
SHARED = 4
SLICE = 1 << 14
#: Documents of one side of a verified block.
BLOCK_DOCS = 512
#: Bytes of text whose shingles are computed at once.
SLAB_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in one array, and how many belong to each text.

    Words are runs of bytes other than white space, with A-Z in lower case. A
    text with fewer than ``words`` words has one shingle, the whole sequence;
    one without words has none.
    """
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    space = IS_SPACE[data]
    start = np.flatnonzero(~space & np.append(True, space[:-1]))
    end = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])
    inside = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(data)]])))
    # Words beyond the table of powers mix their position in, so that order still counts.
    weight = POWERS[inside % len(POWERS)] + (inside // len(POWERS)).astype(np.uint64) * np.uint64(2)
    codes = BYTE_CODES[data] * weight
    codes[space] = 0
    word = mixed(np.add.reduceat(codes, start) + (end - start).astype(np.uint64))
    owner = np.searchsorted(begin, start, side="right") - 1
    count = np.bincount(owner, minlength=len(texts))
    value = word.copy()
    for i in range(1, words):
        following = np.zeros(len(word), np.uint64)
        following[: len(word) - i] = word[i:]
        following[np.arange(len(word)) + i >= np.cumsum(count)[owner]] = 0  # past the end of the text
        value = mixed(value * np.uint64(5) + following)
    place = np.arange(len(word)) - (np.cumsum(count) - count)[owner]
    keep = (place == 0) | (place <= count[owner] - words)
    value, owner = value[keep], owner[keep]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(texts))


def slabs(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch with about ``SLAB_BYTES`` of text each."""
    texts = [t or b"" for t in batch.column("text").to_pylist()]
    low, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLAB_BYTES or i == len(texts) - 1:
            yield batch.slice(low, i + 1 - low), texts[low: i + 1]
            low, size = i + 1, 0


def count_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """How many documents of this task fall on each counter, in slices."""
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, texts in slabs(batch):
            total += np.bincount((shingle_sets(texts, words)[0] & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
    yield pa.RecordBatch.from_pydict({
        "slice": np.arange(COUNTERS // SLICE), "counts": [x.tobytes() for x in total.reshape(-1, SLICE)]})


def add_slices(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()], axis=0)
    return pa.table({"slice": table["slice"][:1], "counts": [total.tobytes()]})


def shingle_counters(texts: DataFrame, words: int) -> np.ndarray:
    """Estimated number of documents for each shingle, by the low bits of its hash; a fixed 4 MB."""
    schema = "slice long, counts binary"
    slices = (texts.select("text").mapInArrow(lambda b: giving_back(count_batches(b, words)), schema)
              .groupBy("slice").applyInArrow(add_slices, schema).collect())
    out = np.zeros((COUNTERS // SLICE, SLICE), np.int64)
    for row in slices:
        out[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(out.reshape(-1), 2**32 - 1).astype(np.uint32)


def prefix_batches(batches: Iterator[pa.RecordBatch], counters, words: int, threshold: int) -> Iterator[pa.RecordBatch]:
    """Set size, set fingerprint and prefix of every document."""
    common = counters.value
    for batch in batches:
        for part, texts in slabs(batch):
            value, size = shingle_sets(texts, words)
            end = np.cumsum(size)
            owner = np.repeat(np.arange(len(texts)), size)
            prints = np.zeros((2, len(texts)), np.uint64)
            np.add.at(prints[0], owner, mixed(value + np.uint64(11)))
            np.add.at(prints[1], owner, mixed(value ^ np.uint64(0x5555555555555555)))
            order = np.lexsort((value, common[(value & np.uint64(COUNTERS - 1)).astype(np.int64)], owner))
            # Similar sets share n * threshold / 100 shingles or more; the first few of them lie within this length.
            length = np.minimum(size, size - -(-size * threshold // 100) + SHARED)
            place = np.arange(len(value)) - (end - size)[owner]
            prefix = value[order][place < length[owner]].view(np.int64)
            offsets = np.append(0, np.cumsum(length)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(prints[0].view(np.int64)),
                pa.array(prints[1].view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(prefix)),
            ], names=["doc_id", "n_shingles", "print_a", "print_b", "prefix"])


def set_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The whole shingle set of every document, as bytes."""
    for batch in batches:
        for part, texts in slabs(batch):
            value, size = shingle_sets(texts, words)
            out = [x.tobytes() for x in np.split(value, np.cumsum(size)[:-1])]
            yield part.drop_columns(["text"]).append_column("shingles", pa.array(out, pa.binary()))


def linked(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """For each set the first one that it can reach through pairs at or above the threshold."""
    size = np.array([len(s) for s in sets])
    common = overlap_counts(np.repeat(np.arange(len(sets)), size), np.concatenate(sets), len(sets))
    near = 100 * common.astype(np.int64) >= threshold * (size[:, None] + size[None, :] - common.astype(np.int64))
    return reachable(near)


def verify_block(table: pa.Table, threshold: int) -> pa.Table:
    """Links of the documents of one block, each to the first document that it reaches."""
    table = table.sort_by("doc_id")
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    ids = table["doc_id"].to_numpy()
    first = linked(sets, threshold)
    keep = first != np.arange(len(first))
    return pa.table({"a": ids[keep], "b": ids[first[keep]]})


def candidate_visits(groups: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """The home of every group that shares prefix shingles, and the other homes that may hold similar groups.

    ``groups`` has ``group_id``, ``size`` and ``prefix``. Returns ``group_id``
    with ``home`` twice: where groups live, and where they visit. Of two homes
    with candidates in both, the groups of the smaller one visit the larger.
    """
    entries = groups.select("group_id", "size", F.explode("prefix").alias("shingle"))
    common = entries.groupBy("shingle").agg(F.count("*").alias("groups")).where("groups > 1")
    entries = durable(entries.join(common, "shingle"))
    # Where a group lives decides only how much is compared: groups in one home share their most common shingles.
    most_common = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("groups")).alias("rank"), "shingle"))), 1, SHARED)
    homes = durable(entries.groupBy("group_id").agg(F.xxhash64(most_common["shingle"]).alias("home")))
    located = entries.join(homes.join(homes.groupBy("home").agg(F.count("*").alias("residents")), "home"), "group_id").select(
        "shingle", "group_id", "size", F.struct("residents", "home").alias("home"))
    lists = located.groupBy("shingle", F.col("home").alias("other")).agg(F.min("size").alias("least"), F.max("size").alias("most"))
    fits = (100 * F.col("most") >= threshold * F.col("size")) & (threshold * F.col("least") <= 100 * F.col("size"))
    visits = (located.join(lists, "shingle").where((F.col("other") > F.col("home")) & fits)
              .groupBy("group_id", "size", "other").agg(F.count("*").alias("shared"))
              .where(F.col("shared") >= F.least(F.lit(SHARED), F.ceil(F.col("size") * threshold / 100)))
              .select("group_id", F.col("other.home").alias("home")))
    return homes, visits


def meetings(members: DataFrame, groups: DataFrame, threshold: int) -> DataFrame:
    """Where each document is compared: ``doc_id`` and ``stops``, each with ``home``, ``block`` and ``others``.

    ``members`` has ``doc_id`` and ``group_id``. A home with its visitors is one
    block if it is small. Otherwise residents and visitors are dealt into
    blocks, and ``others`` tells with how many of them, from the first, a block
    is compared: residents with all blocks, visitors with those of residents.
    """
    homes, visits = candidate_visits(groups, threshold)
    # A group that shares nothing with others still has its own documents to compare.
    residents = members.join(homes, "group_id", "left").select("doc_id", F.coalesce("home", F.xxhash64("group_id")).alias("home"), F.lit(True).alias("lives"))
    visitors = members.join(visits, "group_id").select("doc_id", "home", F.lit(False).alias("lives"))
    present = durable(residents.unionByName(visitors))
    small = F.col("living") + F.col("visiting") <= BLOCK_DOCS
    sizes = (present.groupBy("home").agg(F.count_if("lives").alias("living"), F.count_if(~F.col("lives")).alias("visiting"))
             .where("living + visiting > 1")
             .select("home", F.when(small, 1).otherwise(F.ceil(F.col("living") / BLOCK_DOCS)).cast("int").alias("own"),
                     F.when(small, 0).otherwise(F.ceil(F.col("visiting") / BLOCK_DOCS)).cast("int").alias("guest")))
    dealt = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    guest = ~F.col("lives") & (F.col("guest") > 0)
    return (present.join(sizes, "home")
            .select("doc_id", F.struct("home", F.when(guest, F.col("own") + dealt("guest")).otherwise(dealt("own")).alias("block"),
                                       F.when(guest, F.col("own")).otherwise(F.col("own") + F.col("guest")).alias("others")).alias("stop"))
            .groupBy("doc_id").agg(F.collect_list("stop").alias("stops")))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Groups of documents whose shingle sets chain together at a Jaccard similarity of ``threshold`` percent.

    ``docs`` has ``doc_id`` (long) and ``text``. Returns for every row
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that the document can reach through similar documents, itself included.
    Texts that are null or hold no words have no shingles and are alone; a row
    without ``doc_id`` has no component. Rows that repeat a ``doc_id`` are one
    document.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counters = context.broadcast(shingle_counters(texts, words))
    prefixes = durable(texts.mapInArrow(
        lambda b: giving_back(prefix_batches(b, counters, words, threshold)),
        "doc_id long, n_shingles long, print_a long, print_b long, prefix array<long>"))

    same_set = ["n_shingles", "print_a", "print_b"]
    sets = (prefixes.where("doc_id is not null and n_shingles > 0")
            .groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.first("prefix").alias("prefix")))
    sets = durable(sets.withColumn("prefix_key", F.xxhash64("n_shingles", "prefix")))
    groups = sets.groupBy("prefix_key").agg(F.min("first_id").alias("group_id"), F.first("prefix").alias("prefix"),
                                            F.first("n_shingles").alias("size"))
    members = sets.select("prefix_key", F.col("first_id").alias("doc_id")).join(groups.select("prefix_key", "group_id"), "prefix_key")
    stops = durable(meetings(members.select("doc_id", "group_id"), groups, threshold))

    expanded = join_measured(texts, stops, "doc_id", row_bytes=32 + 16 * F.size("stops")).mapInArrow(
        lambda b: giving_back(set_batches(b, words)), "doc_id long, stops array<struct<home:long,block:int,others:int>>, shingles binary")
    links = (expanded.select("doc_id", "shingles", F.inline("stops"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
             .select("doc_id", "shingles", "home", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .groupBy("home", "i", "j").applyInArrow(lambda t: verify_block(t.select(["doc_id", "shingles"]), threshold), "a long, b long"))
    components = connected_components(links)

    first = sets.select(*same_set, "first_id").join(components, F.col("first_id") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id"))
    return (prefixes.select("doc_id", *same_set).join(first, same_set, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def similar_documents(spark, sf_dir: str) -> DataFrame:
    """Documents of which three-word shingles agree at 90 percent, with the first document of each group."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, threshold=90)
