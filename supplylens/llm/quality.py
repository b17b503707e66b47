"""Document quality by the vote of the nearest labelled documents in a latent semantic space.

Terms are character triples in which capitals, digits and letters beyond ASCII
count as one character each, so the terms tell how a text is written in any
language; one more term counts words that repeat the word before them. A truncated singular value decomposition of a bounded labelled sample
gives the latent space. The labelled vectors are broadcast, every document is
compared with all of them exactly, in blocks, and the labels of the nearest
ones count by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.rolling import mixed
from supplylens.llm.shared import giving_back

#: Labelled documents of each class that the model keeps at most.
SAMPLE_PER_CLASS = 2048
TERMS = 4096
DIMENSIONS = 32
#: Weight of the repeated-word term against a character triple.
REPEAT_WEIGHT = 6
NEIGHBOURS = 15
SLAB_BYTES = 1 << 20

SHAPE = np.arange(256, dtype=np.uint64)
SHAPE[65:91], SHAPE[48:58], SHAPE[128:] = 65, 48, 128


class VotingModel(NamedTuple):
    """Inverse document frequencies, projection to the latent space, labelled unit vectors and their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Dampened counts of hashed character triples, one row for each text."""
    data = SHAPE[np.frombuffer(b"".join(t + b"\n\n\n" for t in texts), np.uint8)]
    code = mixed(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) & np.uint64(TERMS - 1)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 3 for t in texts])[:-2]
    counts = np.bincount(owner * TERMS + code.astype(np.int64), minlength=len(texts) * TERMS)
    out = np.log1p(counts.reshape(len(texts), TERMS)).astype(np.float32)
    start = np.flatnonzero((data[1:] > 32) & (data[:-1] <= 32)) + 1
    if len(start) > 1:
        word = np.add.reduceat(mixed(data + (np.arange(len(data), dtype=np.uint64) - np.repeat(
            np.append(0, start), np.diff(np.concatenate([[0], start, [len(data)]]))).astype(np.uint64)) * np.uint64(256)) * (data > 32), start)
        again = owner[start[1:][word[1:] == word[:-1]]]
        out[:, -1] = REPEAT_WEIGHT * np.log1p(np.bincount(again, minlength=len(texts)))
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit_votes(counts: np.ndarray, labels: np.ndarray) -> VotingModel:
    """Latent space and vectors of the labelled sample, by a randomised decomposition with a fixed seed."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    terms = unit(counts * weights)
    size = min(DIMENSIONS, len(terms))
    basis = np.random.default_rng(0).standard_normal((TERMS, size + 10)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    rotation = np.linalg.svd(terms @ basis, full_matrices=False)[2]
    projection = (basis @ rotation[:size].T).astype(np.float32)
    return VotingModel(weights, projection, unit(terms @ projection), labels.astype(np.float32))


def votes(counts: np.ndarray, model: VotingModel) -> np.ndarray:
    """Share of label 1 among the nearest labelled vectors, weighted by similarity."""
    near = unit(unit(counts * model.weights) @ model.projection) @ model.vectors.T
    size = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(-near, size - 1, axis=1)[:, :size]
    weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype(np.float64) ** 8
    return (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)


def slabs(batch: pa.RecordBatch, name: str = "_text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch with about ``SLAB_BYTES`` of text and at most 512 rows each."""
    texts = [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]
    low, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLAB_BYTES or i - low >= 511 or i == len(texts) - 1:
            yield batch.slice(low, i + 1 - low), texts[low: i + 1]
            low, size = i + 1, 0


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slabs(batch):
            rows = [x.tobytes() for x in term_counts(texts).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(rows, pa.binary())], names=["quality", "counts"])


def score_batches(batches: Iterator[pa.RecordBatch], model, name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slabs(batch, name):
            rest = part.drop_columns(["_text"]) if name == "_text" else part
            yield rest.append_column("score", pa.array(votes(term_counts(texts), model.value)))


def is_held_out(doc_id) -> F.Column:
    """Whether a document's label is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> VotingModel | None:
    """Fit the vote on at most ``per_class`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Held-out
    documents, null labels and labels without a document take no part. Returns
    None if no labelled document is left.
    """
    usable = labels.where("doc_id is not null").where(~is_held_out("doc_id")).select("doc_id", F.col("quality").cast("int").alias("quality"))
    parts = [usable.where(F.col("quality") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    chosen = parts[0].unionByName(parts[1])
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("_text"))
    rows = (texts.join(F.broadcast(chosen), "doc_id").mapInArrow(count_batches, "quality int, counts binary")
            .limit(2 * per_class).collect())  # a repeated doc_id must not exceed the bound
    if not rows:
        return None
    rows.sort()  # tasks end in any order, and the scores must not depend on it
    counts = np.stack([np.frombuffer(r["counts"], np.float16) for r in rows]).astype(np.float32)
    return fit_votes(counts, np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, model: VotingModel | None, keep: list[str]) -> DataFrame:
    """The columns named in ``keep`` with ``score``, from 0 (bad) to 1 (good), for every document.

    The whole text counts; null counts as empty. Without a model every score
    is 0.5. A ``score`` column among ``keep`` is replaced.
    """
    keep = [c for c in keep if c != "score"]
    if model is None:
        return docs.select(*keep, F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = "text" if "text" in keep else "_text"
    rows = docs.select(*keep) if name in keep else docs.select(*keep, F.col("text").alias(name))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.drop("_text").schema)
    return rows.mapInArrow(lambda b: giving_back(score_batches(b, shared, name)), schema + "score double")


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality score of every text in ``documents``, learned from ``labels``, and whether it passes at 0.3."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
