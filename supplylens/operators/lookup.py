"""Mapping-table lookups: rewrite raw labels to standard values held as data.

Rules are ``(mapping_type, raw_value) -> standard_value`` rows. A lookup is a
left equi-join, so a value with no rule keeps its raw spelling and a value
matched by several rules yields one row per rule (repeated rules multiply
rows; deduplication downstream decides what survives).

The rule table is small in practice, but nothing guarantees it. Its size is
checked once (a bounded count) before any lookup: under the limit the rules
are broadcast, so the large side is never shuffled for a lookup and hot keys
cost nothing; over it the lookup is a plain shuffle join, which adaptive
execution can still split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules above this many rows are not broadcast (about 100 MB of short strings).
DEFAULT_BROADCAST_ROWS = 500_000


class MappingRules:
    """Active, trimmed mapping rules with a size-checked broadcast decision."""

    def __init__(self, rules: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.rules = rules
        self.broadcast_rows = broadcast_rows
        self._fits: bool | None = None

    def fits_broadcast(self) -> bool:
        """Whether the rules are within the broadcast limit (counted once, stops early)."""
        if self._fits is None:
            self._fits = self.rules.limit(self.broadcast_rows + 1).count() <= self.broadcast_rows
        return self._fits

    def _side(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.fits_broadcast() else df

    def of_type(self, mapping_type: str, domain: str | None = None) -> DataFrame:
        rules = self.rules.where(F.col("mapping_type") == mapping_type)
        if domain is not None:
            rules = rules.where(F.col("domain") == domain)
        return rules.select("raw_value", "standard_value")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def map_values(df: DataFrame, rules: MappingRules, col: str, mapping_type: str, out: str | None = None) -> DataFrame:
    """Exact-match lookup of ``col`` among rules of ``mapping_type``; a miss keeps the raw value.

    Adds (or replaces) column ``out`` (default ``col``). Use
    :func:`map_values_flagged` to also learn whether a rule matched.
    """
    return map_values_flagged(df, rules, col, mapping_type, out=out, flag=None)


def map_values_flagged(
    df: DataFrame, rules: MappingRules, col: str, mapping_type: str, out: str | None = None, flag: str | None = None,
) -> DataFrame:
    """As :func:`map_values`; when ``flag`` is given, also adds whether a rule matched."""
    out = out or col
    key, value = f"__{out}_rule_raw", f"__{out}_rule_std"
    side = rules.of_type(mapping_type).select(F.col("raw_value").alias(key), F.col("standard_value").alias(value))
    joined = df.join(rules._side(side), F.col(col) == F.col(key), "left")
    cols = {out: F.coalesce(F.col(value), F.col(col))}
    if flag:
        cols[flag] = F.col(key).isNotNull()
    return joined.withColumns(cols).drop(key, value)


def map_values_scoped(
    df: DataFrame, rules: MappingRules, col: str, mapping_type: str, domain: str, out: str | None = None,
) -> DataFrame:
    """Case-insensitive lookup within one domain; a miss gives the upper-cased raw value.

    Rules that differ only in case all match, one output row each.
    """
    out = out or col
    key, value = f"__{out}_rule_raw", f"__{out}_rule_std"
    side = rules.of_type(mapping_type, domain).select(
        F.lower(F.col("raw_value")).alias(key), F.col("standard_value").alias(value)
    )
    joined = df.join(rules._side(side), F.lower(F.col(col)) == F.col(key), "left")
    return joined.withColumn(out, F.coalesce(F.col(value), F.upper(F.col(col)))).drop(key, value)
