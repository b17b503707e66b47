"""Spelling variants: rare words grouped with a much more frequent word that is one edit away.

The vocabulary is sorted, and each word is compared with the sorted list by
dynamic programming over a band of the edit matrix. Words that share a prefix
with the one before them share the rows of that prefix, so a row is computed
once for a whole range of the list, and a range is skipped as soon as its prefix
is more than one edit away.

Two words that are one edit apart share their first or their last half. The list
is therefore cut into ranges of words with one half in common, first from the
front and then, spelled backwards, from the end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.shared import durable

MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times more frequent than a variant its usual form is at least.
FACTOR = 5
#: Latin letters of the first two Unicode blocks.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Different words that a task holds before it passes their counts on.
HELD_WORDS = 500_000
#: Words that are compared with the list at once, and words of one list, unless more of them share a half.
BLOCK_WORDS = 8192
LIST_WORDS = 1 << 16


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in the texts of this task."""
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= MIN_LETTERS]
        lowered = [w.encode().lower().decode() for w in words]  # only A-Z change as bytes
        return pa.RecordBatch.from_pydict({"word": pa.array(lowered, pa.string()), "n": pa.array([counts[w] for w in words], pa.int64())})

    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(RUN.findall(text or ""))
            if len(counts) >= HELD_WORDS:
                yield passed_on()
                counts.clear()
    yield passed_on()


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of at least ``MIN_LETTERS`` letters that occur ``MIN_COUNT`` times or more in all texts, with A-Z in lower case.

    A word is a maximal run of Latin letters. Null and empty texts have none;
    every row counts, repeated ones too.
    """
    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count_batches, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def one_edit_apart(codes: np.ndarray, length: np.ndarray, shared: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``queries`` and of the words one edit away from them that start with the same ``shared`` letters.

    ``codes`` has one sorted, distinct word a row, filled up with at least two
    zeros. The matrix row of a prefix is kept as three cells: the distances to as
    many letters of the query less one, as many, and one more.
    """
    common = np.append(-1, (codes[1:] != codes[:-1]).argmax(axis=1))  # letters shared with the word before
    starts = np.flatnonzero(common < shared)
    query, node = queries, starts[np.searchsorted(starts, queries, side="right") - 1]
    less, same, more = (np.full(len(query), x, np.int8) for x in (1, 0, 1))
    found = []
    for at in range(shared, codes.shape[1] - 1):
        # A range of words with one prefix falls into ranges with one more letter in common.
        end = np.append(starts, len(codes))[np.searchsorted(starts, node, side="right")]
        starts = np.flatnonzero(common <= at)
        first, last = np.searchsorted(starts, node), np.searchsorted(starts, end)
        count = last - first
        parent = np.repeat(np.arange(len(query)), count)
        node = starts[np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + first[parent]]
        query, less, same, more = query[parent], less[parent], same[parent], more[parent]
        letter = codes[node, at]
        over = length[query] - at
        distance = np.select([over == -1, over == 0, over == 1], [less, same, more], 9)
        hit = (letter == 0) & (distance == 1)
        found.append((query[hit], node[hit]))
        less = np.minimum(less + (codes[query, at - 1] != letter), same + 1)
        same = np.minimum(np.minimum(same + (codes[query, at] != letter), more + 1), less + 1)
        more = np.minimum(more + (codes[query, at + 1] != letter), same + 1)
        near = (letter != 0) & (np.minimum(np.minimum(less, same), more) <= 1)
        query, node, less, same, more = query[near], node[near], less[near], same[near], more[near]
    return np.concatenate([q for q, _ in found]), np.concatenate([v for _, v in found])


def compare_list(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each word of a sorted list: how many others are one edit away, and the most frequent of them."""
    letters, backwards = table["letters"][0].as_py(), table["backwards"][0].as_py()
    half = letters // 2
    words, n = np.array(table["word"].to_pylist()), table["n"].to_numpy()
    codes = np.array(table["spelled"].to_pylist(), f"<U{letters + 3}").view(np.uint32).reshape(len(words), -1)
    length = np.char.str_len(words)
    begin = np.unique(words.astype(f"<U{half}"), return_inverse=True)[1]
    rank = np.argsort(np.argsort(words))
    for low in range(0, len(words), BLOCK_WORDS):
        query, other = one_edit_apart(codes, length, half, np.arange(low, min(low + BLOCK_WORDS, len(words))))
        # Each pair counts once: in the list for its shorter word, from the front if it shares that half.
        keep = np.minimum(length[query], length[other]) == letters
        if backwards:
            keep &= begin[query] != begin[other]
        query, other = query[keep], other[keep]
        order = np.lexsort((rank[other], -n[other], query))
        query, other = query[order], other[order]
        first = np.flatnonzero(np.append(True, query[1:] != query[:-1])[: len(query)])
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(words[query[first]].tolist(), pa.string()), "n_near": np.diff(np.append(first, len(query))),
            "near_n": n[other[first]], "near": pa.array(words[other[first]].tolist(), pa.string())})


def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each half; halves of one length and direction go together as one sorted list."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        key = np.array(whole.column("half").to_pylist())
        kind = whole.column("letters").to_numpy() * 2 + whole.column("backwards").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (kind[1:] != kind[:-1])))
        for low, high in zip(cuts, np.append(cuts[1:], whole.num_rows)):
            if held:
                last = tuple(held[-1].column(c)[-1].as_py() for c in ("letters", "backwards", "half"))
                here = tuple(whole.column(c)[int(low)].as_py() for c in ("letters", "backwards", "half"))
                if last[:2] != here[:2] or (last != here and sum(map(len, held)) >= LIST_WORDS):
                    yield from compare_list(pa.Table.from_batches(held))
                    held = []
            held.append(whole.slice(int(low), int(high - low)))
    if held:
        yield from compare_list(pa.Table.from_batches(held))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each word that has others one edit away: their number ``n_near``, and the most frequent one with its count.

    ``vocabulary`` has distinct words (``word``) with their counts (``n``). Ties
    go to the word that comes first in code-point order.
    """
    lists = vocabulary.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("letters")).where("letters > 1")
    sides = lists.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "spelled", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
    keyed = sides.withColumn("half", F.substring("spelled", F.lit(1), F.floor(F.col("letters") / 2).cast("int")))
    order = ["letters", "backwards", "half"]
    found = (keyed.repartition(*order).sortWithinPartitions(*order, "spelled")
             .mapInArrow(compare_batches, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def group_variants(vocabulary: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Each word with its usual form and the root of its group.

    ``vocabulary`` is as :func:`word_counts` returns it. The ``form`` of a word is
    the most frequent word that one inserted, deleted or replaced letter turns it
    into, if that one occurs ``factor`` times as often (``factor`` is above 1);
    else null. ``root`` is where following forms from word to word ends, the word
    itself without a form. ``n_near`` counts all words one edit away. An empty
    vocabulary gives an empty table.
    """
    vocabulary = durable(vocabulary.select("word", "n"))
    usual = F.col("near_n") >= factor * F.col("n")
    words = durable(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")))
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # counts grow by the factor with each step, so a few doublings reach every root
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = durable(roots.join(onward, "root", "left"))
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return words.join(roots, "word", "left").select(
                "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
