"""Grouped prefix join against a comparison of all pairs, and the component search it uses."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplylens.llm import jaccard
from supplylens.llm.shared import connected_components


def closure(nodes, pairs):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i: i + words]) for i in range(len(found) - words + 1)} or {tuple(found)}


def made_up_rows():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeÉé", k=rng.randint(1, 6))) for _ in range(300)]
    rows = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([4, 12, 60, 200]))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 3, "\t".join(copy) if rng.random() < 0.2 else " ".join(copy)))
    rows += [(9001, None), (9002, " \n"), (9003, ""), (9004, "One"), (9005, "one"), (9006, "one two"), (9007, "x" * 9000), (9008, "x" * 9001)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("words", "threshold", "block", "ordered"), [(3, 90, 512, True), (5, 80, 4, True), (5, 80, 4, False)])
def test_components_match_all_pairs(spark, monkeypatch, words, threshold, block, ordered):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block)
    if not ordered:  # as in a corpus so large that the counters tell nothing
        monkeypatch.setattr(jaccard, "shingle_counters", lambda texts, words: np.zeros(jaccard.COUNTERS, np.uint32))
    rows = made_up_rows()
    sets = {i: shingles(t, words) for i, t in rows}
    pairs = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    expected = {i: (len(sets[i]), c) for i, c in closure(sets, pairs).items()}
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, rows[0], (None, "one")]], "doc_id long, text string, component long")
    got = jaccard.near_duplicate_groups(docs.repartition(4), words, threshold).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == expected
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_chained_groups_meet_only_where_they_are_candidates(spark):
    """Each group shares two prefix shingles with the next one, too few for a candidate; two groups agree in six."""
    chain = [(i, 50, list(range(8 * i, 8 * i + 10))) for i in range(300)]
    alike = [(1000, 50, [9000, *range(9001, 9007), 1]), (1001, 52, [9100, *range(9001, 9007), 2])]
    groups = spark.createDataFrame(chain + alike, "group_id long, size long, prefix array<long>")
    members = groups.select("group_id", F.col("group_id").alias("doc_id"))
    places = {}
    for row in jaccard.meetings(members, groups, 80).collect():
        for stop in row.stops:
            places.setdefault(stop.home, set()).add(row.doc_id)
    compared = {(a, b) for ids in places.values() for a in ids for b in ids if a < b}
    assert (1000, 1001) in compared and len(compared) < 10


def test_empty_table(spark):
    assert jaccard.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(500, 500 + i) for i in range(1, 50)]
    pairs += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)] + [(7, 7)]
    expected = closure({n for p in pairs for n in p if p[0] != p[1]}, [p for p in pairs if p[0] != p[1]])
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(got) == len(expected) and {r.node: r.component for r in got} == expected
