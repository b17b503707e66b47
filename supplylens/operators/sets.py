"""Appending feeds that describe the same thing into one table, and dropping known-bad records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_sources(
    sources: Mapping[str, tuple[DataFrame, Mapping[str, Column | str]]], tag_col: str = "source_type",
) -> DataFrame:
    """Align each feed to one schema, tag its origin, and append them all (duplicates kept).

    ``sources`` maps a tag to ``(df, {output column: expression})``; every
    feed must produce the same output columns, which come out in the order
    of the first feed with the tag column second.
    """
    parts = []
    for tag, (df, cols) in sources.items():
        exprs = [(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in cols.items()]
        parts.append(df.select(*exprs[:1], F.lit(tag).alias(tag_col), *exprs[1:]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def exclude_records(df: DataFrame, records: Sequence[Mapping[str, str]]) -> DataFrame:
    """Drop known-bad records; each record is a set of column equalities that must all hold.

    A row is kept only where "not (all equalities hold)" is true, as in SQL:
    a NULL in a compared column leaves the test unknown and drops the row
    unless another of the record's equalities is false.
    """
    for record in records:
        match = F.lit(True)
        for col, value in record.items():
            match = match & (F.col(col) == F.lit(value))
        df = df.where(~match)
    return df
