"""Spelling variants against edit distances computed one by one, on made-up words."""

from __future__ import annotations

import random

import pytest

from supplylens.llm.spelling import group_variants, near_words, word_counts


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_words_agree_with_all_pairs(spark):
    rng = random.Random(5)
    counts = {}
    for length in (1, 2, 3, 6, 7, 8, 13):
        for _ in range(60):
            word = "".join(rng.choice("abé") for _ in range(length))
            counts[word] = rng.randint(1, 9)
            at = rng.randrange(length)
            counts[word[:at] + rng.choice(["", "ÿ", "ab"]) + word[at + 1:]] = rng.randint(1, 9)
    counts.pop("", None)
    counts["x" * 5000] = counts["x" * 5001] = 3  # a very long run of letters
    words = [w for w in counts if len(w) < 100]
    expected = {"x" * 5000: (1, 3, "x" * 5001), "x" * 5001: (1, 3, "x" * 5000)}
    for word in words:
        near = [w for w in words if abs(len(w) - len(word)) < 2 and distance(w, word) == 1 and max(len(w), len(word)) > 2]
        if near:
            best = min(near, key=lambda w: (-counts[w], w))
            expected[word] = len(near), counts[best], best
    vocabulary = spark.createDataFrame([(w, n) for w, n in counts.items() if len(w) > 1], "word string, n long")
    got = {r.word: (r.n_near, r.near_n, r.near) for r in near_words(vocabulary).collect()}
    short = {w for w in counts if len(w) == 1}
    expected = {w: x for w, x in expected.items() if w not in short and not any(distance(w, s) == 1 for s in short)}
    assert {w: got.get(w) for w in expected} == expected


def test_variants_follow_their_forms_to_the_root(spark):
    docs = spark.createDataFrame([
        (1, "Colour " * 150 + "colours " * 30 + "coloürs " * 5), (2, None), (3, ""), (4, "colour4colour " + "colomrs " * 4 + "abcde " * 9),
        (4, "Élans élanss " * 5)], "n_near long, text string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(word_counts(docs)).collect()}
    assert got == {
        "colour": (None, "colour", 152, 1, None), "colours": ("colour", "colour", 30, 2, 152),
        "coloürs": ("colours", "colour", 5, 1, 30), "élanss": (None, "élanss", 5, 0, None)}


@pytest.mark.parametrize("text", [None, "", "1 2 3"])
def test_texts_without_words_give_an_empty_table(spark, text):
    docs = spark.createDataFrame([(text,)], "text string")
    assert group_variants(word_counts(docs)).count() == 0
    assert group_variants(word_counts(docs.limit(0))).count() == 0
