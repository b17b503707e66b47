"""Held-out accuracy of the quality vote, and its results on odd rows."""

from __future__ import annotations

import zlib

from supplylens.llm import quality
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality.document_quality(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    good = [r.predicted for r in held if labels[r.doc_id] == 1]
    bad = [r.predicted for r in held if labels[r.doc_id] == 0]
    assert sum(good) / len(good) > 0.98
    assert sum(bad) / len(bad) < 0.1


def test_odd_rows(spark):
    # Made-up texts: plain prose against shouting.
    rows = [(i, "a quiet line of plain prose " * (1 + i % 5) if i % 2 else "BUY!! NOW!! $$$ " * (1 + i % 5), "x") for i in range(60)]
    rows += [(100, None, "x"), (101, "", None), (None, "a quiet line of plain prose", "x"), (103, "q" * 3_000_000, "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(100, None), (None, 1), (1, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = quality.score_quality(docs, model, ["doc_id", "score"]).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scores if r.doc_id is not None and r.doc_id < 60)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_quality(docs, none) is None
    assert quality.score_quality(docs, None, ["doc_id"]).first().score == 0.5
    assert quality.score_quality(docs.limit(0), None, ["doc_id"]).count() == 0
