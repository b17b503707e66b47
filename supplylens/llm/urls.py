"""URL filtering: written rules first, then rules mined from labelled URLs.

Frequent-pattern growth finds combinations of URL tokens that mostly occur on
bad pages. Rules with enough support and confidence are kept, unless a part of
their tokens is a rule already, and matched through an index from token to rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.shared import durable, join_measured

MIN_CONFIDENCE = 0.5
#: Bad URLs that a rule has to rest on at least, however many labelled ones there are.
MIN_URLS = 20
BAD = "=bad"  # no URL token starts with an equals sign
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class SiteRule(NamedTuple):
    """A verdict for a host with all its subdomains, and for all paths that start alike."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct parts of host, path, file ending and query names, marked by where they stand."""
    host = F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    path = F.transform(F.split(url_path(url), r"[/.]"), lambda x: F.concat(F.lit("path:"), x))
    query = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda x: F.concat(F.lit("query:"), x))
    return F.array_distinct(F.filter(F.concat(host, path, query), lambda x: ~x.endswith(":")))


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations of bad URLs: ``rule_id``, ``tokens``, ``confidence`` and ``support``.

    ``labelled`` has ``url`` and ``bad`` (boolean). Rows with a null take no
    part. A rule needs ``min_urls`` bad URLs, however many others there are.
    """
    urls = durable(labelled.where("url is not null and bad is not null").select(
        F.monotonically_increasing_id().alias("row"), "bad", url_tokens(F.col("url")).alias("tokens")))
    total = urls.count()
    # A token on fewer bad URLs is in no rule, and one that is a rule by itself makes all its combinations spare.
    counts = durable(urls.select("bad", F.explode("tokens").alias("token")).groupBy("token")
                     .agg(F.count("*").alias("urls"), F.count_if("bad").alias("bad_urls")).where(F.col("bad_urls") >= min_urls)
                     .select("token", (F.col("bad_urls") / F.col("urls")).alias("confidence"), (F.col("bad_urls") / total).alias("support")))
    single = counts.where(F.col("confidence") >= min_confidence).select(F.array("token").alias("tokens"), "confidence", "support")
    open_ = counts.where(F.col("confidence") < min_confidence).select("token")
    items = durable(join_measured(urls.select("row", "bad", F.explode("tokens").alias("token")), open_, "token")
                    .groupBy("row", "bad").agg(F.collect_list("token").alias("items"))
                    .select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")))
    mined = items.count()
    rules = single
    if mined:
        # Half a URL less, so that rounding never asks for one more.
        model = FPGrowth(itemsCol="items", minSupport=(min_urls - 0.5) / mined, minConfidence=min_confidence).fit(items)
        rules = single.unionByName(model.associationRules.where((F.col("consequent")[0] == BAD) & (F.size("antecedent") > 1)).select(
            F.array_sort("antecedent").alias("tokens"), "confidence", (F.col("support") * mined / total).alias("support")))
    rules = durable(rules.withColumn("rule_id", F.xxhash64("tokens")))
    # A rule is spare if one token fewer already is a rule.
    shorter = rules.where(F.size("tokens") > 1).select("rule_id", F.explode("tokens").alias("left_out"), "tokens").select(
        "rule_id", F.xxhash64(F.array_except("tokens", F.array("left_out"))).alias("shorter"))
    spare = shorter.join(rules.select(F.col("rule_id").alias("shorter")), "shorter").select("rule_id")
    return rules.join(spare, "rule_id", "left_anti").select("rule_id", "tokens", "confidence", "support")


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that hold all tokens of some rule."""
    index = rules.select("rule_id", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    tokens = urls.select("url").where("url is not null").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    return (join_measured(tokens, durable(index), "token").groupBy("url", "rule_id", "needed").count()
            .where("count = needed").select("url").distinct())


def judge_urls(pages: DataFrame, labelled: DataFrame, site_rules: tuple[SiteRule, ...] = SITE_RULES) -> DataFrame:
    """A verdict for the URL of every page.

    The longest site rule that fits decides; without one, a mined rule blocks.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (the site rule, or null)
    and ``verdict``. A null URL, or one without ``://``, fits no site rule.
    """
    host, path = F.col("host"), F.col("path")
    fits = lambda r: (F.concat(F.lit("."), host).endswith("." + r.host)) & path.startswith(r.path)
    by_length = sorted(site_rules, key=lambda r: -len(r.host + r.path))
    rule = F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), r.host + r.path) for r in by_length])
    written = F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), r.verdict) for r in by_length])
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).select(
        "*", rule.alias("rule"), written.alias("written"))
    blocked = durable(matched_urls(judged.where("written is null"), mine_rules(labelled))).withColumn("mined", F.lit("block"))
    return join_measured(judged, blocked, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("written", "mined", F.lit("allow")).alias("verdict"))
