"""Repairs of chats, compared with a search over every possible list of edits. All chats are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from supplylens.llm import chat_repair
from supplylens.llm.chat_repair import lightest_repairs, repair_conversations, repair_report


def lightest_by_trying(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best edits, with at most two inserted turns in each place."""
    ways = []
    for initial, fault in turns:
        kept = 5 if fault == "truncated" else 0
        stays = [] if fault in ("blank", "duplicate") else [(kept, "K", initial), (kept + 1, "R", "u"), (kept + 1, "R", "a")]
        ways.append([(2, "D", ""), *stays])
    gaps = [(0, "", ""), (5, "I", "u"), (5, "I", "a")]
    steps = [x for way in ways for x in (gaps, way)] + [gaps]
    found = []
    for choice in itertools.product(*steps):
        if re.fullmatch("(s?(ua)+)?", "".join(x[2] for x in choice)):
            found.append((sum(x[0] for x in choice), "".join(x[1] for x in choice)))
    return min(found)


def test_agenda_finds_the_lightest_repair(spark):
    rng = random.Random(3)
    for _ in range(150):
        turns = [(rng.choice("suuaat"), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 4))]
        (cost, _, edits), = lightest_repairs(turns, {0: (0, 0)}, True).values()
        assert (cost, edits) == lightest_by_trying(turns), turns


def test_segments_do_not_change_a_repair(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["system", "user", "assistant", "assistant", "tool"]), rng.choice(["Yes.", "No", "Why?", "So. ", f"{t}."]))
            for c in range(40) for t in range(30)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examined = chat_repair.examined_turns(turns).orderBy("conv_id", "place").toArrow().to_batches()
    examined = [b.append_column("initial", b.column("role").cast("string")) for b in examined]
    examined = [b.set_column(b.schema.get_field_index("initial"), "initial", [r[:1] for r in b.column("role").to_pylist()]) for b in examined]
    whole = [b.to_pylist() for b in chat_repair.edit_batches(iter(examined))]
    monkeypatch.setattr(chat_repair, "SEGMENT_TURNS", 3)
    assert [b.to_pylist() for b in chat_repair.edit_batches(iter(examined))] == whole


def test_odd_turns_have_a_defined_repair(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Bye."),
        (2, None, None, None), (2, None, "user", "What"),
        (3, 5, "assistant", "Late?"), (3, 3, "user", "Early! \n"),
        (4, 0, "", "No role."), (None, 0, "user", "Nobody."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    edits = repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(edits).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 0, 1, 4, "KKDD", digest("user:Hi.", "assistant:Hello.")),
        2: (0, 1, 0, 1, 1, 4, "DD", digest()),
        3: (1, 0, 0, 0, 0, 0, "KK", digest("user:Early! \n", "assistant:Late?")),
        4: (0, 0, 0, 0, 0, 2, "D", digest())}
    said = [(r.new_role, r.new_text) for r in edits.where("conv_id = 3").orderBy("step").collect()]
    assert said == [("user", "Early! \n"), ("assistant", "Late?")]
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0
