"""Reading the raw feeds with their declared all-text schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.sources.schemas import RAW_COLUMNS, RAW_TABLES


class MissingColumnsError(ValueError):
    """A raw feed lacks one or more of its declared columns."""


def raw_path(location: str, name: str) -> str:
    """Where a named feed lives inside a source folder (``<location>/<name>.parquet``)."""
    return os.path.join(location, f"{name}.parquet") if "://" not in location else f"{location.rstrip('/')}/{name}.parquet"


def load_source(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Full scan of one raw feed, with exactly its declared columns as nullable strings.

    A feed that lacks a declared column fails with an error naming the table
    and the columns, on every load, as feeds are replaced in place; extra
    columns are ignored. Values are neither trimmed nor re-cased and ``''``
    stays distinct from NULL.
    """
    if name not in RAW_COLUMNS:
        raise KeyError(f"unknown raw table {name!r}; known: {', '.join(RAW_TABLES)}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return declared_columns(reader.load(raw_path(location, name) if fmt == "parquet" else location), name)


def load_named_source(spark: SparkSession, name: str, database: str) -> DataFrame:
    """A raw feed that is a table or view of ``database``, under the same rules as :func:`load_source`."""
    return declared_columns(spark.table(f"`{database}`.`{name}`"), name)


def register_feeds(spark: SparkSession, location: str, database: str) -> None:
    """Make every feed file of a source folder a view of ``database``, replacing earlier views of their names."""
    spark.sql(f"create database if not exists `{database}`")
    for name in RAW_COLUMNS:
        spark.sql(f"create or replace view `{database}`.`{name}` as select * from parquet.`{raw_path(location, name)}`")


def declared_columns(feed: DataFrame, name: str) -> DataFrame:
    """Exactly the declared columns of a feed as text; an error names those that it lacks."""
    missing = [c for c in RAW_COLUMNS[name] if c not in feed.columns]
    if missing:
        raise MissingColumnsError(f"raw table {name} lacks declared column(s): {', '.join(missing)}")
    return feed.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[name]])


def load_raw_tables(spark: SparkSession, location: str, tables: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """Every raw feed in ``tables`` from one source folder, keyed by table name."""
    return {name: load_source(spark, name, location) for name in tables}


def raw_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per raw table: table_name and row_count (exact repeats counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in raw.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a feed as they are now: ``file``, ``size`` and ``modified``; their contents are not read."""
    return spark.read.format("binaryFile").load(path).select(
        F.col("path").alias("file"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
