"""Enrichment and reconciliation joins between facts and dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(df: DataFrame, other: DataFrame, on: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Attach ``cols`` of ``other`` by key, keeping unmatched rows.

    Repeated keys on the right multiply rows, as a left join does.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(other.select(*keys, *cols), keys, "left")


def combine_rollups(
    base: DataFrame, rollups: Sequence[DataFrame], key: str, measures: Sequence[str], decimal_type: str,
) -> DataFrame:
    """Join per-key aggregates onto ``base`` and fill missing measures with 0.

    Each rollup must have one row per ``key``, so no base row is repeated;
    a NULL base key matches nothing and gets zeros.
    """
    out = base
    for rollup in rollups:
        out = out.join(rollup, key, "left")
    zero = F.lit(0).cast(decimal_type)
    return out.withColumns({m: F.coalesce(F.col(m), zero).cast(decimal_type) for m in measures})


# Distinct dimension keys above this many rows are not broadcast.
DEFAULT_BROADCAST_KEYS = 1_000_000


def find_orphans(fact: DataFrame, dim: DataFrame, key: str, broadcast_keys: int = DEFAULT_BROADCAST_KEYS) -> DataFrame:
    """Fact rows whose key has no dimension row; NULL keys are always orphans.

    An anti join against the dimension's distinct non-NULL keys, so repeated
    dimension rows never repeat fact rows. When a bounded count shows at most
    ``broadcast_keys`` keys, they are broadcast and the fact is never
    shuffled, so a hot key (or the NULL-key group) costs nothing extra;
    beyond that it is a shuffle join that adaptive execution can split on
    skewed keys.
    """
    keys = dim.where(F.col(key).isNotNull()).select(F.col(key).alias("__dim_key")).distinct()
    if keys.limit(broadcast_keys + 1).count() <= broadcast_keys:
        keys = F.broadcast(keys)
    return fact.join(keys, F.col(key) == F.col("__dim_key"), "left_anti")


def find_coverage_gaps(base: DataFrame, facts: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Base rows whose key is missing from at least one fact; each base row at most once.

    Each fact is reduced to its distinct keys (a partial aggregate, so hot keys
    shrink before the shuffle) and left-joined with a presence marker.
    """
    out = base
    markers = []
    for i, fact in enumerate(facts.values()):
        marker, fk = f"__has_{i}", f"__key_{i}"
        keys = fact.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(fk)).agg(F.max(F.lit(True)).alias(marker))
        out = out.join(keys, F.col(key) == F.col(fk), "left").drop(fk)
        markers.append(marker)
    missing = F.lit(False)
    for marker in markers:
        missing = missing | F.col(marker).isNull()
    return out.where(missing).drop(*markers)
