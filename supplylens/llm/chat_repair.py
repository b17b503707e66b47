"""Repair of damaged chats at the least cost.

A repaired chat may open with one system turn; after that user and assistant
take turns, and the assistant has the last word. Every way to repair a chat is a
derivation: an item says how many turns are settled and who spoke last, and an
edit deduces the next item from it. Items wait in an agenda and are settled in
the order of their cost, then of the letters of their edits. Both only grow along
a derivation, so the first derivation to settle an item is its lightest, and the
work ends with the first complete chat.

Very long chats go through the agenda in segments. Between two segments only the
lightest derivation for each last speaker is carried on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.shared import durable

SPACE = " \t\n\x0b\x0c\r"
#: Cost of each edit, and of every truncated turn that stays.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: Who may speak next, and the state that follows: nobody yet, system, user, assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
SEGMENT_TURNS = 256

EDITS = "conv_id long, step long, edit string, new_role string, place long"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
          " repaired_sha256 string")


def deductions(turns: list[tuple[str, str | None]], place: int, state: int, last: bool):
    """Items that one edit deduces from an item: cost, letter, place and state."""
    if place < len(turns):
        initial, fault = turns[place]
        yield COSTS["D"], "D", place + 1, state
        if fault not in ("blank", "duplicate"):
            kept = TRUNCATED_COST if fault == "truncated" else 0
            for speaker, following in NEXT[state].items():
                if speaker == initial:
                    yield kept + COSTS["K"], "K", place + 1, following
                elif speaker in ROLES:
                    yield kept + COSTS["R"], "R", place + 1, following
    # What is inserted goes before a turn, or to the end of the chat, so that no repair is found twice.
    if place < len(turns) or last:
        for speaker, following in NEXT[state].items():
            if speaker in ROLES:
                yield COSTS["I"], "I", place, following


def lightest_repairs(turns: list, starts: dict[int, tuple[int, int]], last: bool) -> dict[int, tuple[int, int, str]]:
    """Lightest derivations over ``turns``: cost, rank of the start and edits, by the state they end in.

    ``starts`` has the cost and rank of each state to start from. For the last
    turns of a chat only the lightest complete one is returned.
    """
    agenda = [(cost, rank, "", 0, state) for state, (cost, rank) in starts.items()]
    heapify(agenda)
    settled, ends = set(), {}
    while agenda:
        cost, rank, edits, place, state = heappop(agenda)
        if (place, state) in settled:
            continue
        settled.add((place, state))
        if place == len(turns):
            if last and state in COMPLETE:
                return {state: (cost, rank, edits)}
            ends[state] = cost, rank, edits
        for more, edit, to_place, to_state in deductions(turns, place, state, last):
            if (to_place, to_state) not in settled:
                heappush(agenda, (cost + more, rank, edits + edit, to_place, to_state))
    return ends


def replayed(trail) -> Iterator[tuple[str, str | None, int | None]]:
    """The edits of a derivation with the new role and the place of the turn, if any."""
    parts = []
    while trail:
        trail, part = trail
        parts.append(part)
    state, place = 0, 0
    for edits, initials in reversed(parts):
        start = place
        for edit in edits:
            role = None
            if edit != "D":
                speaker = initials[place - start] if edit == "K" else "a" if state == 2 else "u"
                role = None if edit == "K" else ROLES[speaker]
                state = NEXT[state][speaker]
            yield edit, role, None if edit == "I" else place
            place += edit != "I"


def conversations(batches: Iterator[pa.RecordBatch], columns: list[str]):
    """Sorted rows as tuples, one lazy group for each ``conv_id``."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ["conv_id", *columns])))
    return groupby(rows, key=lambda row: row[0])


def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of the lightest repair of every chat; the input is sorted by chat and place."""
    out: list[tuple] = []

    def flushed() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        columns = [pa.array(values, kind) for values, kind in zip(zip(*out), kinds)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "step", "edit", "new_role", "place"])

    for conv_id, rows in conversations(batches, ["initial", "fault"]):
        starts, trails = {0: (0, 0)}, [None]
        segment: list[tuple[str, str | None]] = []

        def advance(last: bool):
            ends = sorted((rank, edits, cost, state) for state, (cost, rank, edits) in lightest_repairs(segment, starts, last).items())
            initials = [initial for initial, _ in segment]
            segment.clear()
            return ({state: (cost, i) for i, (_, _, cost, state) in enumerate(ends)},
                    [(trails[rank], (edits, initials)) for rank, edits, _, _ in ends])

        for _, initial, fault in rows:
            if len(segment) == SEGMENT_TURNS:
                starts, trails = advance(False)
            segment.append((initial, fault))
        _, (trail,) = advance(True)
        for step, (edit, role, place) in enumerate(replayed(trail)):
            out.append((conv_id, step, edit, role, place))
            if len(out) >= 10_000:
                yield flushed()
    if out:
        yield flushed()


def examined_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with the first fault that each has: ``blank``, ``duplicate``, ``truncated`` or null."""
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    by_turn = F.col("turn").asc_nulls_first()
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(by_turn, "role", "text")) - 1
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    # Dealt by chat once; both windows and the order of turns then need no other shuffle.
    return said.repartition("conv_id").withColumn("copy", copies).select(
        "conv_id", place.cast("long").alias("place"), "turn", "role", "text", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of the lightest repair of every chat, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by
    ``turn``, nulls first, ties by role and text. Returns for each chat the steps
    of its repair: ``edit`` is ``K`` (keep), ``R`` (change the role), ``D``
    (delete) or ``I`` (insert an empty turn); ``new_role`` and ``new_text`` are
    what the repaired chat says, null where a turn is deleted; ``turn``, ``role``
    and ``fault`` belong to the damaged turn. Blank turns and those that repeat an
    earlier one are always deleted. A null role or text counts as one space; rows
    without ``conv_id`` are left out.
    """
    examined = durable(examined_turns(turns))
    edits = (examined.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), "fault")
             .repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(edit_batches, EDITS))
    said = F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text"))
    return edits.join(examined, ["conv_id", "place"], "left").select(
        "conv_id", "step", "edit", F.coalesce("new_role", F.when(F.col("edit") == "K", F.col("role"))).alias("new_role"),
        said.alias("new_text"), "turn", "role", "fault")


def report_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chat; the input is sorted by chat and step. Texts are hashed as they pass by."""
    out: dict[str, list] = {name.split()[0]: [] for name in REPORT.split(", ")}
    columns = ["edit", "new_role", "new_text", "turn", "role", "fault"]
    for conv_id, rows in conversations(batches, columns):
        digest, joint, audit = hashlib.sha256(), "", []
        faults = {None: 0, "blank": 0, "duplicate": 0, "truncated": 0}
        first = before = initial = None
        turns = illegal = cost = 0
        for _, edit, new_role, new_text, turn, role, fault in rows:
            audit.append(edit)
            cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                digest.update(f"{joint}{new_role}:{new_text}".encode())
                joint = "\n"
            if edit != "I":
                faults[fault] += 1
                illegal += initial is not None and initial + role[:1] not in ("su", "ua", "au")
                initial = role[:1]
                if turn is not None:
                    first = turn if first is None else first
                    turns += turn != before
                    before = turn
        found = (conv_id, 0 if first is None else before - first + 1 - turns, faults["blank"], faults["duplicate"],
                 faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest())
        for values, value in zip(out.values(), found):
            values.append(value)
        if len(out["conv_id"]) >= 2000:
            yield pa.RecordBatch.from_pydict(out)
            out = {name: [] for name in out}
    if out["conv_id"]:
        yield pa.RecordBatch.from_pydict(out)


def repair_report(edits: DataFrame) -> DataFrame:
    """What was wrong with each chat and what its repair did, from the edits of :func:`repair_conversations`.

    ``gaps`` counts the turn numbers that are missing between the first and the
    last, ``blank``, ``duplicate`` and ``truncated`` the faulty turns, ``illegal``
    the neighbours that may not follow one another. ``audit`` has the letters of
    all edits, ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    """
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(report_batches, REPORT)
