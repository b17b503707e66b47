"""Writing results as named Parquet tables and resolving where they go.

Outputs go to an explicit folder when one is given. Otherwise they go under
the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster names shared storage, and failing that under the SQL warehouse
folder. Writes always replace earlier contents, so a rerun after a failure
yields the same tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def storage_root(spark: SparkSession, location: str | None = None, source: str = "") -> str:
    """The folder that holds written tables for this run.

    Without a ``location`` each source has a folder of its own, named by a
    digest of its path, so tables built from one source never replace those of
    another. A cluster session has to name a shared ``spark.checkpoint.dir``.
    """
    if location:
        return location.rstrip("/")
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not shared and not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or give a location")
    base = (shared or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    return f"{base}/supplylens/{hashlib.sha1(source.encode('utf-8')).hexdigest()[:16]}"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def state_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """A folder for incremental state (stream checkpoints, merge targets) tied to one source."""
    return table_path(storage_root(spark, source=source), purpose)


def fresh_if_changed(spark: SparkSession, files: DataFrame, root: str) -> str:
    """The folder under ``root`` for state that was built from ``files`` or from a part of them.

    Files are remembered with size and modification time. While feeds only gain
    files, the folder stays the same and work resumes; once a file that was
    read has changed or gone, the state is void and a new folder is returned.
    """
    log = table_path(root, "files")
    try:
        seen = spark.read.parquet(log)
        generation = seen.agg(F.max("generation")).first()[0]
        seen = seen.where(F.col("generation") == generation).drop("generation")
    except AnalysisException:
        seen, generation = files.limit(0), 1
    if not seen.exceptAll(files).isEmpty():
        seen, generation = files.limit(0), generation + 1
    new = files.exceptAll(seen).withColumn("generation", F.lit(generation))
    if not new.isEmpty():
        new.write.mode("append").parquet(log)
    return table_path(root, f"generation-{generation}")


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever was there."""
    df.write.mode("overwrite").parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, so that what follows starts from files."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(table_path(storage_root(spark), "checkpoints"))
    return df.checkpoint()
