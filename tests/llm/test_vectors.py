"""Vector operators against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from supplylens.llm import topk, vectors


def made_up_vectors(count=900, size=64):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((count // 6, size))
    rows = [(i, (base[rng.integers(len(base))] + 0.1 * rng.standard_normal(size)).astype(np.float32).tolist(), int(rng.integers(2)))
            for i in range(count)]
    rows += [(5000 + i, (base[0] * 3 + 0.02 * rng.standard_normal(size)).tolist(), 1) for i in range(60)]
    good = rows[0][1]
    rows += [(6000, None, 1), (6001, [0.0] * size, 1), (6002, good[:-1] + [float("nan")], 1), (6003, good[:-1] + [None], 1),
             (6004, good, None), (6005, good[:-1] + [float("inf")], 1), (6006, good[:3], 1), (6100, good, rows[0][2]), (6200, good, rows[0][2])]
    return rows


def is_finite(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("block", [1024, 16])
def test_links_of_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, 0) for r in [*rows, rows[3]]], "vec_id long, embedding array<double>, label int, n_links int")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(df.repartition(4)).collect()}
    assert len(got) == len(rows)
    assert got[6006].n_links == 0  # of another length than all others
    use = [r for r in rows if r[2] is not None and is_finite(r[1]) and any(r[1]) and len(r[1]) == 64]
    m = np.array([r[1] for r in use])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    label, ids = np.array([r[2] for r in use]), np.array([r[0] for r in use])
    near = (m @ m.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(m), dtype=bool)
    links = dict(zip(ids.tolist(), near.sum(axis=1).tolist()))
    assert all(got[i].n_links <= links.get(i, 0) for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(links.values()) > 1000
    first = ids.copy()
    for _ in range(20):
        first = np.minimum(first, np.where(near, first[None, :], 10**9).min(axis=1))
    same = [got[i].component_id == c for i, c in zip(ids.tolist(), first.tolist())]
    assert np.mean(same) > 0.99
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


@pytest.mark.parametrize("size", [2, 3, 5, 8, 16, 24, 32, 64, 200])
def test_recall_of_the_filters(size):
    rng = np.random.default_rng(9)
    a = rng.standard_normal((1000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise = rng.standard_normal(a.shape)
    noise -= (noise * a).sum(axis=1, keepdims=True) * a
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    b = 0.981 * a + np.sqrt(1 - 0.981**2) * noise
    found, entries = np.zeros(len(a), bool), 0
    for number in range(vectors.ROTATIONS):
        sides = [{*zip(*map(np.ndarray.tolist, vectors.exceeded_filters(x, number)))} for x in (a, b)]
        found[[row for row, _ in sides[0] & sides[1]]] = True
        entries += len(sides[0])
    assert found.mean() > 0.98
    assert entries < 400 * len(a)


def test_equal_vectors_of_mixed_lengths_cost_one_comparison(spark):
    rng = np.random.default_rng(2)
    kinds = [rng.standard_normal(size).tolist() for size in (3, 16, 48, 64)]
    rows = [(i, kinds[i % 4], 1) for i in range(40_000)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {tuple(r) for r in got.groupBy("component_id", "n_links").count().collect()} == {(i, 9999, 10_000) for i in range(4)}


@pytest.mark.parametrize(("group", "k"), [(8192, 10), (100, 3)])
def test_top_k_is_exact(spark, monkeypatch, group, k):
    monkeypatch.setattr(topk, "GROUP_ROWS", group)
    monkeypatch.setattr(topk, "QUERY_ROWS", 40)
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, 0) for r in [*rows, rows[3]]], "vec_id long, embedding array<double>, label int, score int")
    got: dict[int, list] = {}
    for r in topk.search_top_k(df.where("vec_id % 10 = 0"), df, k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    use = {r[0]: [int(np.floor(1024 * x)) for x in r[1]] for r in rows if is_finite(r[1])}
    for q, v in use.items():
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in use.items() if i != q and len(w) == len(v))[:k]
            assert got.pop(q, []) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert not got


def test_blocks_without_close_rows_are_skipped():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((64, 64))
    rows = np.floor(1024 * (np.repeat(centres, 64, axis=0) + 0.02 * rng.standard_normal((4096, 64))))
    ids, asked = np.arange(len(rows)), rows[::64]
    floors = np.full(len(asked), topk.LOWEST)
    number, found, score, scored = topk.best_rows(asked, ids[::64], floors, rows, ids, 10)
    every = (asked @ rows.T).astype(np.int64)
    every[np.arange(len(asked)), ids[::64]] = topk.LOWEST
    assert score.tolist() == np.sort(every, axis=1)[:, :-11:-1].ravel().tolist()
    assert scored < 0.1 * len(asked) * len(rows) / topk.BLOCK_ROWS
    # With a floor from elsewhere that no row reaches, no block is scored at all.
    assert topk.best_rows(asked, ids[::64], floors * 0 + 10**12, rows, ids, 10)[3] == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicate_vectors(none).count() == 0
    assert topk.search_top_k(none, none).count() == 0
