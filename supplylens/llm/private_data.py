"""Personal data in texts: known formats, and identifiers that stand where such data usually stands.

Addresses, card and phone numbers have formats of their own. They are the seeds
of a search for other identifiers: the two words before a seed are a lexical
pattern. A pattern is trusted as far as trusted identifiers follow it, among all
places where its words occur; an identifier is trusted as far as the best pattern
before it. Both are scored in turns over the graph of patterns and identifiers,
and what follows a trusted pattern is personal data too.

All work is done by built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.shared import durable, join_measured

#: Formats of personal data. Quantifiers are possessive and runs are entered at their start only, so long runs cost no more than their length.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything that looks like an identifier: letters and digits, in parts, with a digit in the first one that is not all letters.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9]++(?:[-./_][A-Za-z0-9]++)*+"
#: What every match has at least one of.
HINT = "[0-9@]"
LEARNED = "identifier"
MIN_DIGITS = 4

#: Different trusted identifiers that a pattern needs, and the share of its places where one follows.
MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.5
ROUNDS = 3
#: Characters before an identifier among which its pattern is looked for.
CONTEXT = 64


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the last digit of a card number fits the others."""
    backwards = F.split(F.reverse(number), "")

    def weighed(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return value - F.when(value > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.filter(backwards, lambda d: d != ""), weighed), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """What a format alone cannot tell: parts of an address, check digits and the count of digits."""
    number = digits(value)
    count = F.length(number)
    parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return (F.when(kind == "ip", F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))
            .when(kind == "card", F.when(count.between(14, 19), passes_luhn(number)).otherwise(False))
            .when(kind == "phone", count.between(10, 15))
            .when(kind == LEARNED, count >= MIN_DIGITS)
            .otherwise(True))


def matches(kind: str, pattern: str) -> Column:
    """All matches of a pattern in ``text``, each with the number of characters since the one before and the last of them."""
    values, gaps = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
    pairs = F.zip_with(values, gaps, lambda value, gap: F.struct(
        F.lit(kind).alias("kind"), value.alias("value"), F.length(gap).alias("gap"),
        F.right(F.concat(F.lit(" "), gap), F.lit(CONTEXT)).alias("before")))
    return F.filter(pairs, lambda x: x["value"].isNotNull())


def find_mentions(docs: DataFrame) -> DataFrame:
    """Valid matches of every format and all else that looks like an identifier: ``kind``, ``start``, ``end``, ``value``, ``pattern``.

    Every row of ``docs`` gets a ``row`` number and has at least one row here,
    where ``kind`` is null if nothing was found.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    every = F.concat(*[matches(kind, pattern) for kind, pattern in {**FORMATS, LEARNED: IDENTIFIER}.items()])
    found = texts.select("row", "doc_id", F.posexplode_outer(F.when(F.col("text").rlike(HINT), every)).alias("place", "match"))
    # Matches and the text between them add up to the place of each match.
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row", "kind").orderBy("place"))
    placed = found.select("row", "doc_id", "place", "match.*").repartition("row").withColumn("end", end).select(
        "row", "doc_id", F.when(is_valid(F.col("kind"), F.col("value")), F.col("kind")).alias("kind"),
        (F.col("end") - F.length("value")).alias("start"), "end", "value", "before")
    # An identifier that overlaps a known format is part of it. Both windows run towards the row, which takes one pass each.
    known, row = F.col("kind") != LEARNED, Window.partitionBy("row")
    reached = F.max(F.when(known, F.col("end"))).over(row.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.min(F.when(known, F.col("start"))).over(
        row.orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    words = F.regexp_extract(F.lower("before"), r"[^\p{L}](\p{L}+[^\p{L}]+\p{L}+)[^\p{L}]*\z", 1)
    apart = known | (F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(following >= F.col("end"), F.lit(True)))
    return placed.withColumn("apart", apart).select(
        "row", "doc_id", F.when(F.col("apart"), F.col("kind")).alias("kind"), "start", "end", "value",
        F.when(words != "", F.regexp_replace(words, r"[^\p{L}]+", " ")).alias("pattern"))


def count_patterns(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often the two words of each pattern stand next to each other in all texts (``uses``)."""
    words = docs.select(F.split(F.col("text").cast("string"), r"\P{L}+").alias("words"))
    following = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = words.select(F.explode(F.zip_with("words", following, lambda a, b: F.lower(F.concat(a, F.lit(" "), b)))).alias("pattern"))
    return join_measured(pairs, patterns, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("uses"))


def trusted_patterns(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Patterns that identifiers follow often enough, by scoring patterns and identifiers in turns."""
    pairs = durable(mentions.where("kind is not null and pattern is not null").groupBy("pattern", "value").agg(
        F.count("*").alias("n"), F.max(F.col("kind") != LEARNED).alias("seed")))
    total = F.sum("n").alias("total")
    supported = durable(pairs.groupBy("pattern").agg(F.count("*").alias("values"), total).where(F.col("values") >= MIN_SUPPORT))
    # Common words occur too often already in the texts that have identifiers, so their other places need no count.
    seen = count_patterns(docs.where(F.col("text").rlike(HINT)), supported)
    possible = durable(supported.join(seen, "pattern").where(F.col("total") >= MIN_CONFIDENCE * F.col("uses")).select("pattern"))
    graph = durable(pairs.join(count_patterns(docs, possible), "pattern").withColumn("score", F.col("seed").cast("double")))
    for left in reversed(range(ROUNDS)):
        confidence = F.sum(F.col("n") * F.col("score")) / F.first("uses")
        trusted = graph.groupBy("pattern").agg(confidence.alias("confidence"), F.count_if(F.col("score") >= MIN_CONFIDENCE).alias("support")).where(
            (F.col("support") >= MIN_SUPPORT) & (F.col("confidence") >= MIN_CONFIDENCE)).select("pattern", "confidence")
        if left:
            best = graph.join(trusted, "pattern").groupBy("value").agg(F.max("confidence").alias("best"))
            score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
            graph = durable(graph.join(best, "value", "left").select("pattern", "value", "n", "seed", "uses", score.alias("score")))
    return durable(trusted.select("pattern"))


def find_private_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text, as an array of ``start``, ``rank``, ``kind`` and ``end`` in order.

    ``docs`` has ``doc_id`` and ``text``; each of its rows gives one row, also
    where rows repeat. Kinds are those of ``FORMATS``, in that order where two
    start together, and ``identifier`` for what a trusted pattern led to. Places
    count characters from 0, ends are exclusive. Matches of one format do not
    overlap, and a match that is not valid is dropped without trying a shorter
    one. Null and empty texts have no spans.
    """
    mentions = durable(find_mentions(docs))
    patterns = trusted_patterns(docs, mentions).withColumn("trusted", F.lit(True))
    rank = F.array_position(F.array(*[F.lit(k) for k in [*FORMATS, LEARNED]]), F.col("kind"))
    span = F.when((F.col("kind") != LEARNED) | F.col("trusted"), F.struct("start", rank.alias("rank"), "kind", "end"))
    return (join_measured(mentions, patterns, "pattern", "left").groupBy("row", "doc_id")
            .agg(F.sort_array(F.collect_list(span)).alias("spans")).drop("row"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_report(spark, sf_dir: str) -> DataFrame:
    """Personal data in ``documents``: counts by format, a digest of the known formats, and all spans."""
    found = find_private_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    known = F.filter("spans", lambda s: s["kind"] != LEARNED)
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
