"""Chat turns formatted as training examples, with typed content parts and a loss mask.

A turn reads ``<turn>role<text>content</turn>``. In roles and texts a backslash
follows every ``<``, ``[`` and backslash, so no control string of this or a
common other template can come from a text, and the original can be restored.
Attachments appear as placeholders in their order, such as ``<image>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}
PART = "struct<kind: string, text: string, reference: string, units: double>"


def escape(text: Column) -> Column:
    """``text`` with a backslash after every character that could open a control string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\<\[])", r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def text_parts(text: Column) -> Column:
    """A content that is one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("double").alias("units")).cast(PART))


def visit(part: Column) -> Column:
    """A part as it stands in the example: escaped text, or the placeholder of an attachment."""
    return (F.when(part["kind"].isin(*UNIT_TOKENS), F.concat(F.lit("<"), part["kind"], F.lit(">")))
            .otherwise(escape(part["text"])))


def attachment(part: Column) -> Column:
    """Reference and expanded token count of an attachment."""
    rate = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    return F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"),
                    F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate[part["kind"]]).alias("tokens"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training example for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    :data:`PART`, see :func:`text_parts`). Returns ``conv_id``, ``segments``
    (stretches of the example in order, with ``loss`` true on what the assistant
    says), and ``attachments`` in the order of their placeholders. Equal turn
    numbers are ordered by role and content. Null roles and texts count as
    empty, and parts of an unknown kind as text. A conversation is one example,
    so its text has to fit one row.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    each = turns.select(
        "conv_id", F.struct(
            F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
            F.array_join(F.transform(parts, visit), "").alias("content"),
            F.transform(F.filter(parts, lambda p: p["kind"].isin(*UNIT_TOKENS)), attachment).alias("attachments")).alias("said"))
    chats = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def segments(said: Column) -> Column:
        opening = F.concat(F.lit(TURN), escape(said["role"]), F.lit(TEXT))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
            (opening, F.lit(False)), (said["content"], said["role"] == "assistant"), (F.lit(END), F.lit(False)))])

    return chats.select("conv_id", F.flatten(F.transform("said", segments)).alias("segments"),
                        F.flatten(F.transform("said", lambda s: s["attachments"])).alias("attachments"))


def formatted_text(segments: Column) -> Column:
    """The whole example as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Roles and texts read back from a formatted example."""
    pieces = F.filter(F.split(formatted, END), lambda p: p != "")

    def turn(piece: Column) -> Column:
        sides = F.split(F.substring(piece, len(TURN) + 1, 2**31 - 1), TEXT)
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(pieces, turn)


def loss_text(segments: Column) -> Column:
    """What the assistant says, read back from under the loss mask."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format rows of plain chat turns and describe each example by what reads back from it."""
    made = format_chats(turns.withColumn("parts", text_parts(F.col("text")))).withColumn("formatted", formatted_text(F.col("segments")))
    back = made.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
