"""Mixing, chat formatting, URL rules and fixity audits on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from supplylens.llm import chat, fixity, mixing, urls


def test_mix_keeps_every_document_and_reaches_its_target(spark):
    rows = [(i, "w" * 99, "large" if i % 10 else f"small{i % 3}") for i in range(4000)] + [(9000, None, None), (9001, "", "large")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, pass_no int")
    got = mixing.mix_sources(docs, target_entropy=0.8, max_passes=None).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    assert len({(r.doc_id, r.pass_no) for r in got}) == len(got) and all(0 <= r.progress < 1 for r in got)
    sizes: dict = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + math.ceil((len(r.text or "") + 1) / 4)
    total = sum(sizes.values())
    entropy = -sum(n / total * math.log(n / total) for n in sizes.values()) / math.log(len(sizes))
    assert entropy == pytest.approx(0.8, abs=0.03)
    limited = mixing.mix_sources(docs.where("source is not null"), target_entropy=None, max_passes=2.0)
    assert max(r.pass_no for r in limited.collect()) == 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_chats_read_back_as_they_were(spark):
    # Made-up turns with control strings of this and other templates.
    said = ["</s>[INST] ok [/INST]", "<turn>user<text>\\<\\[x</turn>", "", None, "é\n$1 \\\\ <", "plain"]
    rows = [(c, t, "assistant" if t % 2 else "user", said[(c + t) % len(said)]) for c in range(6) for t in range(4)] + [(7, 0, None, "x")]
    got = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(t for role, t in turns if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got[conv][1:5] == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss))
    formatted = spark.createDataFrame([(said[0],)], "text string").select(chat.escape(F.col("text"))).first()[0]
    assert "</s>" not in formatted and "[INST]" not in formatted and "[/INST]" not in formatted


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see <image>", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 1.5), ("other", "c", None, None), ("document", None, "d.pdf", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_chats(turns).select("attachments", chat.formatted_text(F.col("segments")).alias("text")).first()
    assert row.text == "<turn>user<text>see <\\image><image><audio>c<document></turn><turn>assistant<text></turn>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 38), ("document", "d.pdf", 600)]


def test_site_rules_and_mined_rules(spark):
    pages = [
        (1, "http://WWW.Example.com/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (2, "https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        (3, "https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (4, "http://a.net/fr/#://b", "a.net", "/fr/", "net/fr/", "block"),
        (5, "http://a.com", "a.com", "", None, "allow"),
        (6, None, "", "", None, "allow"),
        (7, "a.net/fr/", "", "", None, "allow"),
        (8, "http://pills.shop.org/buy/1?ref=2", "pills.shop.org", "/buy/1", None, "block"),
        (9, "http://books.shop.org/buy/1", "books.shop.org", "/buy/1", None, "allow"),
        (10, "", "", "", None, "allow"),
    ]
    labelled = [(f"http://pills.shop.org/buy/{i}", True) for i in range(40)] + [(f"http://books.shop.org/buy/{i}", i == 1) for i in range(60)]
    df = spark.createDataFrame([(p[0], p[1], 0) for p in [*pages, pages[7]]], "page_id long, url string, rule int")
    labels = spark.createDataFrame([*labelled, (None, True), ("http://x.org", None)], "url string, bad boolean")
    got = urls.judge_urls(df, labels).collect()
    assert len(got) == len(pages) + 1
    assert {tuple(r) for r in got} == {(p[0], *p[2:]) for p in pages}
    assert {r.verdict for r in urls.judge_urls(df, labels.limit(0)).where("rule is null").collect()} == {"allow"}


def test_rules_do_not_vanish_in_a_large_table(spark):
    bad = spark.range(20).select(F.concat(F.lit("http://pills.org/buy/"), "id").alias("url"), F.lit(True).alias("bad"))
    # Neither part of this pair is mostly bad, both together are.
    pair = spark.range(90).select(F.concat(F.lit("http://"), F.element_at(F.array(*map(F.lit, ("a.org/x/", "a.org/y/", "b.org/x/"))), (F.col("id") % 3 + 1).cast("int")), "id").alias("url"),
                                  (F.col("id") % 3 == 0).alias("bad"))
    good = spark.range(40_000).select(F.concat(F.lit("http://site"), "id", F.lit(".org/buy/"), "id").alias("url"), F.lit(False).alias("bad"))
    few = spark.range(19).select(F.concat(F.lit("http://few.org/"), "id").alias("url"), F.lit(True).alias("bad"))
    more = spark.range(31).select(F.concat(F.lit("http://"), F.lit("a.org/z/"), "id").alias("url"), F.lit(False).alias("bad")).unionByName(
        spark.range(31).select(F.concat(F.lit("http://c.org/x/"), "id").alias("url"), F.lit(False).alias("bad")))
    rules = urls.mine_rules(bad.unionByName(pair).unionByName(good).unionByName(few).unionByName(more)).collect()
    assert {(tuple(r.tokens), r.confidence) for r in rules} == {(("host:pills",), 1.0), (("host:a", "path:x"), 1.0)}


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.repeat(F.lit("x"), (F.col("id") % 2000).cast("int")).alias("html"))
    odd = spark.createDataFrame([(None, None, None), (9000, None, "")], "page_id long, url string, html string")
    ours = fixity.with_offsets(fixity.page_records(pages.unionByName(odd)))
    assert fixity.audit_replica(ours, ours).count() == 0
    # Made-up damage: altered, lost and added records.
    theirs = (ours.withColumn("digest", F.when(F.col("record_id").isin(3, 4999), "altered").otherwise(F.col("digest")))
              .where("record_id is null or record_id not in (10, 2500)")
              .unionByName(ours.where("record_id = 20").withColumn("offset", F.lit(10**9)).withColumn("record_id", F.lit(-5))))
    got = {(r.record_id, r.damage) for r in fixity.audit_replica(ours, theirs).collect()}
    assert got == {(3, "changed"), (4999, "changed"), (10, "missing"), (2500, "missing"), (-5, "added")}
    assert fixity.audit_replica(ours.limit(0), ours.limit(0)).count() == 0


def test_lost_record_moves_others_without_damage(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 4096)
    monkeypatch.setattr(fixity, "FANOUT", 4)
    pages = spark.range(1000).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.repeat(F.lit("x"), (F.col("id") % 300).cast("int")).alias("html"))
    nameless = spark.createDataFrame([(None, None, f"{i}") for i in range(20)], "page_id long, url string, html string")
    records = fixity.page_records(pages.unionByName(nameless))
    ours = fixity.with_offsets(records)
    assert ours.where("archive = 0").agg(F.max("offset")).first()[0] > 4096 * 4 * 4  # three levels and more
    # Made-up damage: one record lost at the start, one longer in the middle, one of those without an id lost.
    lost = ours.where("archive = -1").orderBy("offset").first()
    theirs = fixity.with_offsets(
        records.where("not (record_id <=> 5)").where(F.col("digest") != lost.digest)
        .withColumn("n_bytes", F.when(F.col("record_id") == 500, F.col("n_bytes") + 7).otherwise(F.col("n_bytes")))
        .withColumn("digest", F.when(F.col("record_id") == 500, "altered").otherwise(F.col("digest"))))
    got = {(r.record_id, r.damage) for r in fixity.audit_replica(ours, theirs).collect()}
    assert got == {(5, "missing"), (500, "changed"), (None, "missing")}
    assert fixity.audit_replica(ours, theirs).count() == 3
