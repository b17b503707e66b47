"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"term{i}" for i in range(60))
    rows = [(1, text, 2), (1, text, 1), (1, text, 1), (2, text, 0), (2, text, 0), (3, other, 0), (4, None, 5), (4, None, 4), (None, other, 0), (None, other, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long").repartition(4)
    got = corpus_pipeline.keep_first_copies(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, text, 1), (3, other, 0), (4, None, 4), (None, other, 0), (None, other, 0)], key=str)


def test_cutting_changes_only_what_repeats(spark):
    passage = "".join(random.Random(3).choices("abcdefgh ", k=150))
    # Made-up texts: é and è share their first byte, é and ĩ their last one, and some hold a replacement character of their own.
    rows = [(1, f"\ufffdone é{passage}é", 159), (2, f"two\ufffd ĩ{passage}è", 159), (3, "short \ufffd", 7), (4, None, None), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {tuple(r) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {rows[0], (2, "two\ufffd ĩè", 7), *rows[2:]}


def test_all_stages_keep_odd_rows_and_columns(spark, scratch_dir):
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(60))
    passage = prose()
    texts = [prose() for _ in range(40)] + [None, "", f"{prose()} {passage}", f"{passage} {prose()}"] + ["one text twice and again here"] * 2
    names = ["kept", "score", "_text", "n_spans", "n_removed", "n_bytes", "pass_no", "progress", "missing", "extra_1"]
    rows = [(i, text, "en", f"source{i % 2}", None, *[f"{name} {i}" for name in names]) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in names)
    for number, given in enumerate((rows, [])):
        folder = os.path.join(scratch_dir, str(number))
        docs = spark.createDataFrame(given, schema)
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.schema.simpleString() == docs.sparkSession.createDataFrame([], schema).schema.simpleString()
        kept = {r.doc_id: r for r in docs.collect()}
        assert sorted(kept) == [i for i, r in enumerate(given) if i != len(given) - 1]
        assert all(r[name] == f"{name} {r.doc_id}" for r in kept.values() for name in names)
        assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(kept)
