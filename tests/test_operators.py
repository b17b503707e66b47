"""Table operators against brute-force versions computed in Python."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplylens.operators import (
    MappingRules,
    exclude_records,
    find_coverage_gaps,
    find_orphans,
    keep_first,
    map_values,
    rank_desc,
    sorted_sample,
    top_n,
    value_range,
)

values = st.one_of(st.none(), st.decimals(min_value=-10 ** 6, max_value=10 ** 6, places=2, allow_nan=False))


@settings(max_examples=15, deadline=None)
@given(st.lists(values, min_size=1, max_size=40))
def test_rank_is_one_plus_count_of_larger_values(spark, data):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(data)], "id int, v decimal(28,4)")
    got = {r.id: r.r for r in rank_desc(df, "v", "r").collect()}
    present = [v for v in data if v is not None]
    for i, v in enumerate(data):
        expected = 1 + (sum(1 for w in present if w > v) if v is not None else len(present))
        assert got[i] == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.decimals(min_value=-10 ** 9, max_value=10 ** 9, places=4, allow_nan=False), min_size=2,
                max_size=60))
def test_value_ranges_never_decrease(spark, data):
    df = spark.createDataFrame([(v,) for v in data], "v decimal(28,4)")
    pairs = sorted((r.v, r.b) for r in df.select("v", value_range(F.col("v")).alias("b")).collect())
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def test_keep_first_with_a_hot_key_and_null_keys(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.4 else (None if rng.random() < 0.1 else f"k{rng.randint(0, 30)}"),
             rng.randint(0, 1000), rng.choice(["a", "b", None])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, t string").repartition(13)
    got = {r.k: (r.v, r.t) for r in keep_first(df, ["k"], [F.col("v").desc()], ["k", "v", "t"]).collect()}
    best = {}
    for k, v, t in rows:
        cand = (-v, (t is not None, t or ""))
        if k not in best or cand < best[k][0]:
            best[k] = (cand, (v, t))
    assert got == {k: b[1] for k, b in best.items()}


def test_lookup_without_broadcast_gives_the_same_rows(spark):
    rules_df = spark.createDataFrame(
        [("uom", "ea", "EA"), ("uom", "ea", "EA"), ("uom", "cs", "CS"), ("region", "ea", "EAST")],
        "mapping_type string, raw_value string, standard_value string").withColumn("domain", F.lit("g"))
    df = spark.createDataFrame([("ea",), ("cs",), ("pk",), (None,)], "u string")
    small = MappingRules(rules_df)
    large = MappingRules(rules_df, broadcast_rows=1)
    a = sorted(map_values(df, small, "u", "uom", out="m").collect(), key=str)
    b = sorted(map_values(df, large, "u", "uom", out="m").collect(), key=str)
    assert a == b
    assert sorted((r.u, r.m) for r in a if r.u) == [("cs", "CS"), ("ea", "EA"), ("ea", "EA"), ("pk", "pk")]
    assert not large.fits_broadcast() and small.fits_broadcast()


def test_orphans_and_coverage_gaps(spark):
    fact = spark.createDataFrame([("A", 1), ("B", 2), (None, 3), ("A", 4)], "k string, x int")
    dim = spark.createDataFrame([("A",), ("A",), ("C",)], "k string")
    assert sorted(r.x for r in find_orphans(fact, dim, "k").collect()) == [2, 3]
    base = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3), (None, 4)], "k string, y int")
    other = spark.createDataFrame([("A",), ("C",), ("C",)], "k string")
    gaps = find_coverage_gaps(base, {"fact": fact, "other": other}, "k")
    assert sorted(r.y for r in gaps.collect()) == [2, 3, 4]


def test_orphans_without_broadcast_give_the_same_rows(spark):
    fact = spark.createDataFrame([("A", 1), ("B", 2), (None, 3), ("A", 4), ("B", 5)], "k string, x int")
    dim = spark.createDataFrame([("A",), ("A",), (None,), ("C",)], "k string")
    small = sorted(r.x for r in find_orphans(fact, dim, "k").collect())
    large = sorted(r.x for r in find_orphans(fact, dim, "k", broadcast_keys=1).collect())
    assert small == large == [2, 3, 5]


def test_exclude_records_follows_sql_not_semantics(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 2), (None, "x", 3), (None, "y", 4), ("b", None, 5), ("c", "z", 6)],
        "k string, v string, n int")
    # Row 3 compares NULL = 'a' and 'x' = 'x' (unknown): dropped; row 4 has 'y' = 'x' false: kept.
    assert sorted(r.n for r in exclude_records(df, [{"k": "a", "v": "x"}]).collect()) == [2, 4, 5, 6]
    # A one-column record also drops every NULL in that column.
    assert sorted(r.n for r in exclude_records(df, [{"k": "b"}]).collect()) == [1, 2, 6]
    both = exclude_records(df, [{"k": "a", "v": "x"}, {"k": "b"}])
    assert sorted(r.n for r in both.collect()) == [2, 6]
    assert exclude_records(df, []).count() == 6


def test_top_n_and_sorted_sample(spark):
    df = spark.createDataFrame([("b", Decimal(5)), ("a", Decimal(5)), ("c", Decimal(9)), ("d", None)],
                               "k string, v decimal(28,4)")
    top = top_n(df, [F.col("v").desc_nulls_last(), F.col("k")], 3, "pos").collect()
    assert [(r.k, r.pos) for r in top] == [("c", 1), ("a", 2), ("b", 3)]
    assert [r.k for r in sorted_sample(df, 2).collect()] == ["a", "b"]
