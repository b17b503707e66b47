"""Removal of repeated strings against a brute-force search of every window."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from supplylens.llm import repeats


def brute_force(rows, length=100):
    seen, out = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            window = data[i: i + length]
            if window in seen:
                gone[i: i + length] = True
            seen.add(window)
        spans = int(np.sum(gone & ~np.append(False, gone[:-1])))
        out[doc_id] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


def made_up_rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé ñ", k=rng.randint(1, 7))) for _ in range(60)]
    passage = lambda n: " ".join(rng.choices(words, k=n))
    shared = [passage(40) for _ in range(4)]
    rows = []
    for i in range(120):
        parts = [passage(rng.randint(0, 60)) for _ in range(3)]
        parts.insert(rng.randint(0, 2), rng.choice(shared)[rng.randint(0, 30):])
        rows.append((i, " ".join(parts)))
    base = rows[7][1]
    rows += [(200 + i, base[:i * 11] + "X" + base[i * 11 + 1:]) for i in range(20)]
    rows += [(300, None), (301, ""), (302, "short"), (303, "ab" * 400), (304, "a" * 99), (305, "a" * 100), (306, "a" * 101),
             (307, base), (308, base + base), (None, base)]
    return rows


@pytest.mark.parametrize(("group_segments", "length"), [(4096, 100), (3, 100), (4096, repeats.MAX_LENGTH)])
def test_removes_exactly_the_bytes_of_earlier_strings(spark, monkeypatch, group_segments, length):
    monkeypatch.setattr(repeats, "GROUP_SEGMENTS", group_segments)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect()}
    whole = got.pop(None)
    assert whole[1:3] == (0, 0)
    assert got == brute_force(rows, length)
    with pytest.raises(ValueError, match="between"):
        repeats.remove_repeats(docs, repeats.MAX_LENGTH + 1)


@pytest.mark.parametrize("group_segments", [4096, 3])
def test_rows_that_repeat_an_id_are_one_document(spark, monkeypatch, group_segments):
    monkeypatch.setattr(repeats, "GROUP_SEGMENTS", group_segments)
    rows = made_up_rows()
    sent_again = [r for r in rows if r[0] in (0, 7, 205, 300, 308)]
    docs = spark.createDataFrame(rows + sent_again * 3, "doc_id long, text string").repartition(5)
    got = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).where("doc_id is not null").collect()}
    assert got == {(i, *r) for i, r in brute_force(rows).items()}


def test_different_texts_of_one_id_keep_one_copy(spark):
    rng = random.Random(8)
    passage = lambda: "".join(rng.choices("abcdefgh ", k=300))
    shared, heads = passage(), [passage() for _ in range(3)]
    rows = [(1, heads[0] + "0" + shared), (1, heads[1] + "1" + shared), (1, heads[1] + "1" + shared), (2, heads[2] + "2" + shared)]
    got = {(r.doc_id, bytes(r.kept).decode()) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first, second = (1, heads[0] + "0"), (1, heads[1] + "1")
    assert got in ({first, (1, second[1] + shared), (2, heads[2] + "2")}, {(1, first[1] + shared), second, (2, heads[2] + "2")})


def test_long_common_prefixes_match_direct_comparison():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(97, 99, 3000).astype(np.uint8), 255).astype(np.uint8)
    text[1000:1300] = text[200:500]
    order = repeats.suffix_order(text, 100)
    joined = repeats.long_common_prefixes(text, order, 100)
    data = text.tobytes()
    expected = [False] + [len(data[a:a + 100]) == 100 and data[a:a + 100] == data[b:b + 100] for a, b in zip(order, order[1:])]
    assert joined.tolist() == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).count() == 0


def test_comparison_works_on_little_at_a_time():
    rng = np.random.default_rng(2)
    texts = [x.tobytes() for x in rng.integers(97, 123, (12_000, 150), np.uint8)]
    number = np.arange(len(texts))
    rows = pa.RecordBatch.from_arrays([pa.array(number // 2), pa.array(number), pa.array(number * 0), pa.array(texts)], names=["anchor", "doc_id", "start", "text"])
    tracemalloc.start()
    assert sum(x.num_rows for x in repeats.compare_batches(iter([rows]), 100)) == 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
