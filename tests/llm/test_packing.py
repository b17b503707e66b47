"""Packed pieces put together again are the documents as the tokenizer encodes them whole."""

from __future__ import annotations

import gc
import os
import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from supplylens.llm import packing
from tests.conftest import data_dir


def test_pieces_rebuild_the_encoded_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 3000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()]
    # Made-up odd texts: control strings, combining marks and unusual white space.
    rows += [(-1, None), (-2, ""), (-3, "<|endoftext|> it's a b é ́x\x1cy\x85z"), (-4, "a " * 70_000), (-5, "don't" * 900),
             (-6, "<|startoftext|><|endoftext|>x <|end oftext|>"), (-8, "J\u030c H\u0331 T\u0308 W\u030a Y\u030a Plain J\u030cA."), (-7, "﻿a ​b　c"), rows[0]]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, length int")
    got = packing.pack_documents(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    assert len({r.sequence_id for r in got}) == len(got)
    assert all(r.length & (r.length - 1) == 0 and 1 <= r.length <= 2048 and r.offset == 0 for r in got)
    joined: dict[int, list] = {}
    for r in sorted({(r.doc_id, r.start, r.doc_tokens, bytes(r.ids)) for r in got}):
        ids = joined.setdefault(r[0], [])
        assert len(ids) == r[1]
        ids.extend(np.frombuffer(r[3], "<u4").tolist())
        total = r[2]
        assert len(ids) <= total
    for doc_id, text in rows:
        assert joined[doc_id] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], doc_id


def test_words_are_encoded_many_at_a_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, calls = packing.WordIds(path), []

    class Counted:
        def __init__(self, inner):
            self.inner = inner

        def encode(self, text, **options):
            return self.inner.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return self.inner.encode_batch_fast(texts, **options)

    words = [*(f"Word{chr(97 + i % 26)}{chr(97 + i // 26)}".encode() for i in range(640)), b"a~b", b"~", b"", "\u00c9t\u00e9,".encode(), b"it's"]
    tokenizer, known.tokenizer, known.letters = known.tokenizer, Counted(known.tokenizer), Counted(known.letters)
    assert [np.frombuffer(x, "<u4").tolist() for x in known.of(words)] == [tokenizer.encode(w.decode(), add_special_tokens=False).ids for w in words]
    assert len(calls) < 20


def test_remembered_words_take_little_memory():
    known = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = pa.array([" ".join(f"{a}{b}{c}word" for b in letters for c in letters) for a in letters])
    tracemalloc.start()
    try:
        before = pa.total_allocated_bytes()
        packing.encoded(texts, known)
        gc.collect()
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 100 * len(letters) ** 3


def test_accented_words_are_encoded_once_for_all_capitals_and_punctuation(monkeypatch):
    known = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    asked, encode = [], known.of
    monkeypatch.setattr(known, "of", lambda words: asked.extend(words) or encode(words))
    packing.encoded(pa.array(["Forêt été, ÉTÉ... Été forêt!"]), known)
    assert sorted(asked) == ["", "!", ",", "...", "forêt", "été"]


def test_every_latin_character_is_encoded_as_in_the_whole_text():
    known = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [f"Aa{c}Zz, {c}. x{c}!? {c}́; {c}" for c in map(chr, range(0x250))]
    ids, tokens = packing.encoded(pa.array(texts), known)
    found = np.split(np.frombuffer(ids, "<u4")[:tokens.sum()], np.cumsum(tokens)[:-1])
    for text, got in zip(texts, found, strict=True):
        assert got.tolist() == [*known.tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID], text


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
