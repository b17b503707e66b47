"""Removal of long byte strings that repeat anywhere in a corpus.

Every window of ``min_length`` bytes has an anchor: its 32-byte substring with
the least hash. Equal windows have equal anchors, so it is enough to compare
segments, the stretches of text whose windows share one anchor. Segments that
agree as a whole are settled by their hashes. Where segments share an anchor
but differ, only parts of them may repeat: a suffix array over their texts
gives a Burrows-Wheeler transform, and breadth-first backward extension on it
derives the common-prefix lengths in increasing order and stops at
``min_length``, which leaves exactly the windows that repeat.

Hashes have 64 bits; a segment counts as a copy when its anchor hash and its
own hash both agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.rolling import doubling_hashes, mixed, sliding_min
from supplylens.llm.shared import durable, giving_back, join_measured, repeated_ids

ANCHOR_BYTES = 32
MIN_LENGTH = 100
#: Longest length for which three hashes of 64 bytes leave no gap in a segment.
MAX_LENGTH = 106
#: Bytes of a text buffer that are hashed at once.
SLAB_BYTES = 1 << 17
#: Bytes of segment text in one suffix array.
CHUNK_BYTES = 1 << 18
#: Differing segments of one anchor up to which a suffix array compares them.
GROUP_SEGMENTS = 4096
#: Texts of one document lie so many powers of two apart, beyond the size of any text.
PART_BITS = 32

SEPARATOR = 255  # occurs in no UTF-8 text
SEGMENTS = "anchor long, segment long, doc_id long, start long, windows int, repeated boolean"
WINDOWS = "doc_id long, start long, windows int"


# --- anchors ---------------------------------------------------------------

def segments_of(data: np.ndarray, valid: np.ndarray, min_length: int):
    """Start, window count, anchor hash and segment hash of every segment of a byte buffer.

    ``valid`` marks the positions where a window may start.
    """
    hashes = doubling_hashes(data, 6)
    count = len(data) - min_length + 1
    tagged = (mixed(hashes[5]) & ~np.uint64(0xFFFFFF)) | np.arange(len(hashes[5]), dtype=np.uint64)
    least = sliding_min(tagged, min_length - ANCHOR_BYTES + 1)[:count]
    anchor = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    change = np.ones(count, bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:count] != valid[: count - 1])
    start = np.flatnonzero(change)
    windows = np.diff(np.append(start, count))
    keep = valid[start]
    start, windows = start[keep], windows[keep]
    length = windows + min_length - 1
    whole, last = hashes[6], start + length - 64
    # Three overlapping 64-byte hashes cover a segment, which has at most 2 * min_length - 32 bytes, 180 at MAX_LENGTH.
    text = mixed(whole[start] * np.uint64(3) + length.astype(np.uint64)
                 + mixed(whole[np.minimum(start + 52, last)]) * np.uint64(5) + mixed(whole[last] + np.uint64(1)))
    return start, windows, mixed(hashes[5][anchor[start]]), text


def merged_runs(doc: np.ndarray, start: np.ndarray, windows: np.ndarray):
    """Join neighbouring window runs of a document; the input is in order of document and start."""
    if not len(doc):
        return doc, start, windows
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + windows[:-1])
    first = np.flatnonzero(new)
    return doc[first], start[first], np.add.reduceat(windows, first)


def segment_batches(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """Segments of the texts, one row each; copies within a batch are settled here, before the shuffle."""
    for batch in batches:
        text = batch.column("text").cast(pa.large_binary())
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        base = batch.column("part").to_numpy(zero_copy_only=False) << PART_BITS
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset: text.offset + len(text) + 1]
        if not len(text) or ends[-1] - ends[0] < min_length:
            continue
        data = np.frombuffer(text.buffers()[2], np.uint8)[: ends[-1]]
        found = []
        for low in range(int(ends[0]), int(ends[-1]) - min_length + 1, SLAB_BYTES):
            piece = data[low: low + SLAB_BYTES + min_length - 1]
            count = len(piece) - min_length + 1
            at = np.arange(low, low + count)
            row = np.searchsorted(ends, at, side="right") - 1
            valid = at + min_length <= ends[row + 1]
            start, windows, anchor, segment = segments_of(piece, valid, min_length)
            found.append((row[start], start + low, windows, anchor, segment))
        row, start, windows, anchor, segment = (np.concatenate(x) for x in zip(*found))
        doc, start = ids[row], start - ends[row] + base[row]
        order = np.lexsort((start, doc, segment, anchor))
        same = np.zeros(len(order), bool)
        same[1:] = (anchor[order][1:] == anchor[order][:-1]) & (segment[order][1:] == segment[order][:-1])
        repeated = np.zeros(len(order), bool)
        repeated[order[same]] = True
        again = np.flatnonzero(repeated)
        again = again[np.lexsort((start[again], doc[again]))]
        r_doc, r_start, r_windows = merged_runs(doc[again], start[again], windows[again])
        rest = ~repeated
        # A settled run needs no partner: any well-spread key will do.
        spread = mixed(r_doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + r_start.astype(np.uint64))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([anchor[rest], spread]).view(np.int64)),
            pa.array(np.concatenate([segment[rest], np.zeros(len(r_doc), np.uint64)]).view(np.int64)),
            pa.array(np.concatenate([doc[rest], r_doc]).astype(np.int64)),
            pa.array(np.concatenate([start[rest], r_start]).astype(np.int64)),
            pa.array(np.concatenate([windows[rest], r_windows]).astype(np.int32)),
            pa.array(np.concatenate([np.zeros(rest.sum(), bool), np.ones(len(r_doc), bool)])),
        ], names=["anchor", "segment", "doc_id", "start", "windows", "repeated"])


def settle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle equal segments and pass on the first of each kind where an anchor has several kinds.

    The input is sorted by anchor, segment, document and start. Rows that come
    out with ``repeated`` are copies of an earlier segment; the others are to
    be compared with the other segments of their anchor. A segment that is
    alone with its anchor repeats nothing and is left out.
    """
    held, last, several = None, None, False
    for batch in batches:
        known = batch.column("repeated").to_numpy(zero_copy_only=False)
        if known.any():
            yield batch.filter(pa.array(known))
            batch = batch.filter(pa.array(~known))
        if not batch.num_rows:
            continue
        anchor, segment = batch.column("anchor").to_numpy(), batch.column("segment").to_numpy()
        new_anchor, new_segment = np.ones(len(anchor), bool), np.ones(len(anchor), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new_segment[1:] = new_anchor[1:] | (segment[1:] != segment[:-1])
        if last is not None:
            new_anchor[0] = anchor[0] != last[0]
            new_segment[0] = new_anchor[0] or segment[0] != last[1]
        copies = np.flatnonzero(~new_segment)
        if len(copies):
            out = batch.take(pa.array(copies))
            yield out.set_column(5, "repeated", pa.array(np.ones(len(copies), bool)))
        kinds = np.flatnonzero(new_segment)
        opens = new_anchor[kinds]
        followed = np.append(~opens[1:], False)
        if len(kinds) and not opens[0] and held is not None:
            yield held
            held = None
        compare = kinds[~opens | followed]
        if len(compare):
            yield batch.take(pa.array(compare))
        if len(kinds):
            held = batch.slice(int(kinds[-1]), 1) if opens[-1] else None
        last = (anchor[-1], segment[-1])


# --- comparison by backward extension --------------------------------------

def suffix_order(text: np.ndarray, min_length: int) -> np.ndarray:
    """Suffixes in the order of their first ``min_length`` bytes or more, by doubling the compared length."""
    size, span = len(text), 8
    packed = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | packed[i: i + size]
    while True:
        order = np.argsort(key, kind="stable")
        if span >= min_length + 1:
            return order
        ordered = key[order]
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        key = rank << np.uint64(32)
        key[: size - span] |= rank[span:] if size > span else rank[:0]
        span *= 2


def long_common_prefixes(text: np.ndarray, order: np.ndarray, min_length: int) -> np.ndarray:
    """Whether each suffix shares ``min_length`` bytes or more with the one before it in ``order``.

    Breadth-first backward extension: the intervals of all strings of length
    0, 1, 2, ... are extended by the byte before them. The first interval that
    ends at a boundary gives the common-prefix length there, so these lengths
    come out in increasing order, and boundaries without one after
    ``min_length`` rounds have a longer common prefix.
    """
    size = len(text)
    before = text[order - 1]  # the transform; the first suffix takes the last byte, a separator
    by_byte = np.argsort(before, kind="stable")
    step = np.empty(size, np.int64)
    step[by_byte] = np.arange(size)
    same = before[by_byte][1:] == before[by_byte][:-1]
    following, previous = np.full(size, size), np.full(size, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    unknown = np.ones(size + 1, bool)
    unknown[[0, size]] = False
    low, high = np.array([0]), np.array([size])
    for length in range(min_length):
        if not len(low):
            break
        sizes = high - low
        at = np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        first = at[previous[at] < np.repeat(low, sizes)]
        last = at[following[at] >= np.repeat(high, sizes)]
        low, high = np.sort(step[first]), np.sort(step[last]) + 1
        # The interval at the very end closes no boundary but has to be extended once for each length.
        fresh = unknown[high] | (high == size)
        low, high = low[fresh], high[fresh]
        unknown[high] = False
    return unknown[:size]


def repeated_windows(texts: list[bytes], doc: np.ndarray, start: np.ndarray, min_length: int):
    """Window runs of the segments that have an equal window earlier (smaller document, then start)."""
    text = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
    length = np.array([len(t) for t in texts])
    begin = np.cumsum(length + 1) - length - 1
    owner = np.repeat(np.arange(len(texts)), length + 1)
    inside = np.arange(len(text)) - begin[owner]
    is_window = inside <= length[owner] - min_length
    order = suffix_order(text, min_length)
    joined = long_common_prefixes(text, order, min_length)
    group = np.cumsum(~joined)
    keep = is_window[order]
    at, group = order[keep], group[keep]
    by = np.lexsort((start[owner[at]] + inside[at], doc[owner[at]], group))
    again = np.zeros(len(at), bool)
    again[1:] = group[by][1:] == group[by][:-1]
    hit = at[by][again]
    hit_doc, hit_start = doc[owner[hit]], start[owner[hit]] + inside[hit]
    by = np.lexsort((hit_start, hit_doc))
    return merged_runs(hit_doc[by], hit_start[by], np.ones(len(by), np.int64))


def compare_batches(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """Compare the segments of each anchor; the input is sorted by anchor."""
    held: list[pa.RecordBatch] = []

    def compared(parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts).combine_chunks()
        doc, start, windows = repeated_windows(
            table["text"].to_pylist(), table["doc_id"].to_numpy(), table["start"].to_numpy(), min_length)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(start), pa.array(windows.astype(np.int32))], names=["doc_id", "start", "windows"])

    size = 0
    for whole in batches:
        for low in range(0, whole.num_rows, 1024):
            batch = whole.slice(low, 1024)
            size += batch.num_rows * 2 * min_length
            anchor = batch.column("anchor").to_numpy()
            if size >= CHUNK_BYTES and anchor[0] != anchor[-1]:
                cut = int(np.searchsorted(anchor, anchor[-1]))  # sorted, so the last anchor starts here
                yield compared([*held, batch.slice(0, cut)])
                held, size = [batch.slice(cut)], (batch.num_rows - cut) * 2 * min_length
            else:
                held.append(batch)
    if held:
        yield compared(held)


# --- the operator ----------------------------------------------------------

def slice_segments(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """Texts of the listed segments, one row each."""
    for batch in batches:
        rows = {"anchor": [], "doc_id": [], "start": [], "text": []}
        for doc_id, part, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "text", "wanted"))):
            for x in wanted:
                start = x["start"] - (part << PART_BITS)
                rows["anchor"].append(x["anchor"])
                rows["doc_id"].append(doc_id)
                rows["start"].append(x["start"])
                rows["text"].append(text[start: start + x["windows"] + min_length - 1])
        yield pa.RecordBatch.from_pydict(rows, pa.schema(
            [("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("text", pa.binary())]))


def window_batches(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """Every window of the segments as a row keyed by its hash, for anchors with too many segments to compare."""
    for batch in batches:
        for low in range(0, batch.num_rows, 2048):
            part = batch.slice(low, 2048)
            texts = part.column("text").to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            length = np.array([len(t) for t in texts])
            count = length - min_length + 1
            owner = np.repeat(np.arange(len(texts)), count)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            at = (np.cumsum(length) - length)[owner] + inside
            hashes = doubling_hashes(data, 6)[6]
            head, tail = mixed(hashes[at]), mixed(hashes[at + min_length - 64] + np.uint64(1))
            yield pa.RecordBatch.from_arrays([
                pa.array(mixed(head + tail * np.uint64(3)).view(np.int64)), pa.array((head ^ tail).view(np.int64)),
                pa.array(part.column("doc_id").to_numpy()[owner]), pa.array(part.column("start").to_numpy()[owner] + inside),
                pa.array(np.ones(len(at), np.int32)), pa.array(np.zeros(len(at), bool)),
            ], names=["anchor", "segment", "doc_id", "start", "windows", "repeated"])


def settled(segments: DataFrame) -> DataFrame:
    """Bring the segments of each anchor together and settle those that are equal."""
    return (segments.repartition("anchor").sortWithinPartitions("anchor", "segment", "doc_id", "start")
            .mapInArrow(lambda b: giving_back(settle_batches(b)), SEGMENTS))


def numbered_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` with a ``part``, and the same with one row for each ``doc_id`` and ``part``.

    The part is 0, unless rows repeat a ``doc_id`` with another text: different
    texts of one document are numbered in the order of their hashes.
    """
    again = repeated_ids(texts)
    if again.isEmpty():
        single = texts.withColumn("part", F.lit(0).cast("long"))
        return single, single
    hashed = texts.withColumn("_hash", F.xxhash64("text"))
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("_hash")) - 1
    parts = durable(join_measured(hashed, again, "doc_id", "left_semi").select("doc_id", "_hash").distinct()
                    .select("doc_id", "_hash", number.cast("long").alias("_part")))
    rows = join_measured(hashed, parts, ["doc_id", "_hash"], "left").withColumn("part", F.coalesce("_part", F.lit(0).cast("long")))
    once = (rows.where("_part is null").select("doc_id", "text", "part")
            .unionByName(rows.where("_part is not null").select("doc_id", "text", "part").dropDuplicates(["doc_id", "part"])))
    return rows.drop("_hash", "_part"), once


def find_repeats(texts: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Runs of windows of ``min_length`` bytes that also start earlier in the corpus.

    ``texts`` has ``doc_id`` (long), ``part`` (long) and ``text`` (binary), with
    one row for each ``doc_id`` and ``part``. Returns ``doc_id``, ``start`` and
    ``windows``: the byte strings starting at ``start``, ``start + 1``, ...
    (``windows`` of them) all have an equal one in a document with a smaller id,
    or earlier in the same document, where part ``n`` starts at
    ``n << PART_BITS``. Rows without id or text have none.
    """
    if not MIN_LENGTH <= min_length <= MAX_LENGTH:
        raise ValueError(f"min_length must be between {MIN_LENGTH} and {MAX_LENGTH} bytes")
    texts = texts.where("doc_id is not null and text is not null").select("doc_id", "part", "text")
    found = durable(settled(texts.mapInArrow(lambda b: giving_back(segment_batches(b, min_length)), SEGMENTS)))
    copies, open_ = found.where("repeated"), found.where("not repeated")
    wanted = durable(open_.groupBy("doc_id", F.shiftright("start", PART_BITS).alias("part")).agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted")))
    sliced = durable(join_measured(texts, wanted, ["doc_id", "part"], row_bytes=F.size("wanted") * 40 + 64).mapInArrow(
        lambda b: giving_back(slice_segments(b, min_length)), "anchor long, doc_id long, start long, text binary"))
    crowded = sliced.groupBy("anchor").count().where(F.col("count") > GROUP_SEGMENTS).select("anchor")
    compared = (sliced.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(lambda b: giving_back(compare_batches(b, min_length)), WINDOWS))
    windows = sliced.join(crowded, "anchor", "left_semi").mapInArrow(lambda b: giving_back(window_batches(b, min_length)), SEGMENTS)
    return (copies.select("doc_id", "start", "windows").unionByName(compared)
            .unionByName(settled(windows).where("repeated").select("doc_id", "start", "windows")))


def span_batches(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """Maximal spans that the windows of a text cover: starts and ends as 64-bit integers."""
    for batch in batches:
        spans = []
        for runs in batch.column("runs").to_pylist():
            found: list[int] = []
            for run in runs:
                end = run["start"] + run["windows"] + min_length - 1
                if found and run["start"] <= found[-1]:
                    found[-1] = max(found[-1], end)
                else:
                    found += run["start"], end
            spans.append(np.array(found, np.int64).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(spans, pa.binary())], names=["doc_id", "part", "_spans"])


def whole_characters(text: bytes, edges: list[int]) -> list[int]:
    """Span edges moved inwards to the borders of UTF-8 characters, so that one shared in part stays."""
    moved = []
    for place, edge in enumerate(edges):
        for _ in range(3):  # a character has three continuation bytes at most
            if edge < len(text) and text[edge] & 0xC0 == 0x80:
                edge += -1 if place % 2 else 1
        moved.append(edge)
    return moved


def cut_batches(batches: Iterator[pa.RecordBatch], characters: bool) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of their texts, or only the whole characters in them."""
    for batch in batches:
        kept, removed, count = [], [], []
        for text, spans in zip(batch.column("_text").to_pylist(), batch.column("_spans").to_pylist()):
            text = text or b""
            edges = np.frombuffer(spans or b"", np.int64).tolist()
            if characters:
                edges = whole_characters(text, edges)
            kept.append(b"".join(text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)])))
            removed.append(len(text) - len(kept[-1]))
            count.append(len(edges) // 2)
        out = batch.drop_columns(["_spans", "_text"])
        for name, values, kind in (("kept", kept, pa.binary()), ("n_removed", removed, pa.int64()), ("n_spans", count, pa.int64())):
            out = out.append_column(name, pa.array(values, kind))
        yield out


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH, keep: list[str] | None = None, characters: bool = False) -> DataFrame:
    """Cut out every byte that belongs to a string of ``min_length`` bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the
    same document. Returns the columns named in ``keep`` (default ``doc_id``)
    with ``n_bytes``, ``kept`` (the remaining bytes), ``n_removed`` and
    ``n_spans`` (maximal removed runs). A null text counts as empty, texts
    shorter than ``min_length`` stay whole, and so do rows without a
    ``doc_id``. Rows that repeat a ``doc_id`` are one document: equal texts
    count once and all get the same cuts, while a different text comes before or
    after them in a fixed order, so one copy of every string stays.
    With ``characters``, a character of which only some bytes repeat stays whole.
    """
    keep = keep or ["doc_id"]
    texts, once = numbered_texts(docs.select(
        F.struct(*[c for c in keep if c != "n_bytes"]).alias("_row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text")))
    offset = F.col("start") - F.shiftleft("part", PART_BITS)
    spans = durable(find_repeats(once, min_length).withColumn("part", F.shiftright("start", PART_BITS)).groupBy("doc_id", "part")
                    .agg(F.sort_array(F.collect_set(F.struct(offset.alias("start"), "windows"))).alias("runs"))
                    .mapInArrow(lambda b: giving_back(span_batches(b, min_length)), "doc_id long, part long, _spans binary"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    joined = join_measured(texts, spans, ["doc_id", "part"], "left", F.octet_length("_spans") + 64).select(
        "_row.*", size.alias("n_bytes"), F.col("text").alias("_text"), "_spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.drop("_spans", "_text").schema)
    return joined.mapInArrow(lambda b: giving_back(cut_batches(b, characters)), f"{schema}, kept binary, n_removed long, n_spans long")


def removed_repeats(spark, sf_dir: str) -> DataFrame:
    """Repeated 100-byte strings cut from ``documents``: sizes and digest of what is left of each text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
