"""Personal data found in made-up texts; every name, number and address here is invented for the test."""

from __future__ import annotations

import random
import re

import pytest

from supplylens.llm.private_data import FORMATS, find_private_data

# The formats as their definition states them, without care for long runs.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def valid(kind: str, value: str) -> bool:
    count = sum(c.isdigit() for c in value)
    return {"email": True, "ip": all(int(x) < 256 for x in value.split(".") if x.isdigit()),
            "card": 14 <= count <= 19 and luhn(value), "phone": 10 <= count <= 15}[kind]


def plain_spans(text: str | None) -> list[tuple]:
    return sorted((m.start(), list(FORMATS).index(kind) + 1, kind, m.end()) for kind, pattern in PLAIN.items()
                  for m in re.finditer(pattern, text or "") if valid(kind, m[0]))


def found(spark, texts: list) -> dict:
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    return {r.doc_id: [tuple(s) for s in r.spans] for r in find_private_data(docs).collect()}


def test_formats_agree_with_their_plain_definition(spark):
    rng = random.Random(11)
    pieces = ["a@b.c", "@", ".", "_", "x.y", "é", "😀", " ", "-", "+1", "(555)", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255",
              "1.2.3.4.5.6", "007", "256", "12", "+44 20 7946 0958", "\n", "999.1.1.1"]
    texts = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(600))]
    got = found(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[2] in FORMATS] == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "a.b-" * 70_000, "+1 " + "(" * 300_000, "a@b." * 70_000])
def test_long_runs_are_searched_in_one_go(spark, text):
    spans = found(spark, [text])[0]
    assert all(s[2] == "email" for s in spans)


def test_patterns_before_known_data_lead_to_other_identifiers(spark):
    seeds = [f"Please write. Contact number: +1 555 010 {1000 + i} today." for i in range(6)]
    hidden = "We moved. Contact number: AB-77123x is new."
    member = [f"My member code {70000 + i} and contact number {70000 + i} agree." for i in range(4)]
    onward = "Her member code Q90210 counts."
    harmless = ["Release of version 2024.1234 and version 2024.1234 is out."] + ["The word of the day."] * 20
    texts = [*seeds, hidden, *member, onward, *harmless]
    got = found(spark, texts)
    named = {texts[i][s[0]: s[3]] for i, spans in got.items() for s in spans if s[2] == "identifier"}
    assert "AB-77123x" in named or "77123x" in named
    assert {"70000", "Q90210"} <= named  # the second pattern is learned from what the first one found
    assert not any("2024" in value for value in named)
