"""Training sequences without padding: documents split into pieces whose lengths are powers of two.

The token count of a document is a sum of powers of two, and so is its list of
pieces. Each piece is a sequence of its own, bucketed with the others of equal
length, so no sequence crosses documents and none needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.shared import giving_back

MAX_TOKENS = 2048
END_ID = 1
#: Word parts whose ids a Python worker remembers; beyond that it starts afresh, which costs time but no result.
REMEMBERED_WORDS = 600_000
#: Documents whose words are looked up together.
SLICE_ROWS = 1024
#: Lines of 64 words each that are encoded together.
BATCH_LINES = 256
PUNCTUATION = "!\"#$%&()*+,-./:;=?@[]^_`{|}~"


#: A word with one id, which only words that contain it can have.
MARK = "~"


def ids_of(encoding) -> np.ndarray:
    return np.array(encoding.ids, "<u4")


def cut_words(words: pa.LargeStringArray) -> pa.LargeStringArray:
    """Two parts of each word, one after the other: its stem and the punctuation at its end, which may be empty.

    Latin words come in lower case, unless they may hold control strings. Other words keep their
    capitals: a small letter may compose with the mark after it where the capital does not.
    """
    free = pc.invert(pc.match_substring(words, "<|"))
    latin = pc.match_substring_regex(words, r"^[\x00-\x{FF}]*$")
    plain = pa.concat_arrays([pc.if_else(pc.and_(free, latin), pc.utf8_lower(words), words)])
    stems = pc.ascii_rtrim(plain, PUNCTUATION)
    apart = pc.and_(free, pc.match_substring_regex(stems, r"[A-Za-z0-9\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]$"))
    edges = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset: plain.offset + len(plain) + 1]
    cuts = np.where(apart.to_numpy(zero_copy_only=False), edges[:-1] + pc.binary_length(stems).to_numpy(), edges[1:])
    inner = np.append(np.column_stack([edges[:-1], cuts]).ravel(), edges[-1:])
    return pa.LargeStringArray.from_buffers(2 * len(plain), pa.py_buffer(inner), plain.buffers()[2])


class WordIds:
    """Token ids of words as little-endian bytes; each part of a word is encoded once and remembered.

    Right for tokenizers that drop white space and case, and never join letters
    or digits with the punctuation after them: the ids of a text are then those
    of its parts one after another.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        # Small ASCII letters need no cleaning and no splitting but at white space.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = WhitespaceSplit()
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.parts, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def look_up(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of each word."""
        cut = cut_words(words).dictionary_encode()
        at = self.places(cut.dictionary)
        if len(self.parts) + np.count_nonzero(at < 0) > REMEMBERED_WORDS:
            self.forget()
            at[:] = -1
        new = cut.dictionary.filter(pa.array(at < 0))
        at[at < 0] = len(self.parts) + np.arange(len(new))
        self.parts = pa.concat_arrays([self.parts, new])
        self.ids = pa.concat_arrays([self.ids, pa.array(self.of(new.to_pylist()), pa.large_binary())])
        ids = self.ids.take(pa.array(at[cut.indices.to_numpy()]))
        edges = np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1: 2].copy()
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(edges), ids.buffers()[2]])

    def places(self, parts: pa.LargeStringArray) -> np.ndarray:
        """Where each of the distinct parts is remembered, or -1."""
        found = pc.index_in(self.parts, parts).fill_null(-1).to_numpy()
        known = np.flatnonzero(found >= 0)
        at = np.full(len(parts), -1)
        at[found[known]] = known
        return at

    def of(self, words: list[str | bytes]) -> list[bytes]:
        """The ids of each word, encoded anew."""
        words = [w if isinstance(w, str) else w.decode() for w in words]
        kinds: dict[bool, list[str]] = {True: [], False: []}
        for word in words:
            kinds[word.isascii() and word.isalpha() and word.islower()].append(word)
        ids = self.encoded(kinds[True], self.letters) | self.encoded(kinds[False], self.tokenizer)
        return [ids[w] for w in words]

    def encoded(self, words: list[str], tokenizer) -> dict[str, bytes]:
        """Ids of the words, encoded many at a time with a mark between them that none of them contains."""
        ids = {w: ids_of(tokenizer.encode(w, add_special_tokens=False)).tobytes() for w in words if MARK in w}
        words = [w for w in words if MARK not in w]
        for first in range(0, len(words), 64 * BATCH_LINES):
            some = words[first: first + 64 * BATCH_LINES]
            lines = [f" {MARK} ".join([*some[i: i + 64], ""]) for i in range(0, len(some), 64)]
            found = np.concatenate([ids_of(x) for x in tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
            joined, low = found.tobytes(), 0
            for word, high in zip(some, (4 * np.flatnonzero(found == self.mark)).tolist(), strict=True):
                ids[word] = joined[low:high]
                low = high + 4
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The words that this Python worker has met, kept from one task to the next."""
    return WordIds(path)


def piece_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first, none above ``longest``."""
    return [longest] * (tokens // longest) + [
        1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if tokens % longest >> bit & 1]


def encoded(texts: pa.Array, known: WordIds) -> tuple[pa.Buffer, np.ndarray]:
    """Token ids of all texts one after another, each text with its end id, and how many each text has.

    Words are parted at ASCII white space, and only the distinct ones are looked up.
    """
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = split.flatten().dictionary_encode()
    ids = known.look_up(words.dictionary)
    after = np.cumsum(split.value_lengths().to_numpy())
    codes = np.insert(words.indices.to_numpy(), after, len(ids))
    end = pa.array([np.array([END_ID], "<u4").tobytes()], pa.large_binary())
    joined = pa.concat_arrays([ids, end]).take(pa.array(codes))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[after + np.arange(1, len(after) + 1)]
    return joined.buffers()[2], np.diff(ends, prepend=0) // 4


def piece_batches(batches: Iterator[pa.RecordBatch], path: str, longest: int) -> Iterator[pa.RecordBatch]:
    """One row for each piece of each document."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    known = word_ids(path)
    for whole in batches:
        for low in range(0, whole.num_rows, SLICE_ROWS):
            part = whole.slice(low, SLICE_ROWS)
            ids, tokens = encoded(part.column("text"), known)
            lengths = [piece_lengths(n, longest) for n in tokens.tolist()]
            owner = np.repeat(np.arange(len(lengths)), [len(x) for x in lengths])
            edges = np.cumsum([0, *chain.from_iterable(lengths)])
            pieces = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer((4 * edges).astype(np.int32)), ids])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), pa.array(edges[:-1] - (np.cumsum(tokens) - tokens)[owner]),
                 pa.array(tokens[owner]), pieces], names=["doc_id", "start", "doc_tokens", "ids"])


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = MAX_TOKENS) -> DataFrame:
    """Split the documents into sequences of 1, 2, 4, ... ``longest`` tokens; each ends with the end id.

    Returns one row for each sequence: ``doc_id``, ``start`` (tokens of the
    document before it), ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers), ``length``, ``sequence_id`` and ``offset`` (always 0). Batches of
    one shape come from filtering on ``length``. A null or empty text is one
    sequence that holds the end id; repeated rows are packed each.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    pieces = texts.mapInArrow(lambda b: giving_back(piece_batches(b, tokenizer_path, longest)),
                              "doc_id long, start long, doc_tokens long, ids binary")
    return pieces.select("*", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def packed_pieces(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences packed from every text in ``documents``, with a checksum of their ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
