"""Upserting arriving batches of the sales order feed into the cleaned order-line table.

A merge cleans the batch exactly as the order-line cleaning job does, adds
it to the current target, and keeps one row per (order_id, order_line_id)
by the cleaning job's own rule (greatest raw order-date text, then every
output column). That rule is a total order, so the winner over all rows
equals the winner over earlier winners plus new rows: any split of the feed,
in any order, ends in the same table as cleaning the whole feed at once, and
re-applying a batch changes nothing.

The target keeps the raw order-date text beside the cleaned columns because
later batches are ranked against it. Its lines lie in buckets by a hash of their
key. A merge writes new versions of the buckets that its batch touches, and only
then appends one row to a small log that names them, so a merge stopped half-way
leaves the table as it was and is simply run again. All other buckets keep their
files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from supplylens.operators import MappingRules
from supplylens.plans import columns as C
from supplylens.plans import staging
from supplylens.sources import declared_columns, feed_files, fresh_if_changed, load_source, raw_path, state_folder, table_path

#: Buckets of a new table. A table keeps the number it was made with.
BUCKETS = 64
LOG = "version int, buckets int, batches array<string>, touched array<int>"


class OrderLineTarget:
    """A bucketed order-line table under ``root`` with an append-only log of its merges."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = table_path(self.root, "merges")
        self.new_buckets = buckets

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG)

    def applied_batches(self) -> DataFrame:
        """The ids of all merged batches, as ``batch``."""
        return self._log().select(F.explode("batches").alias("batch")).distinct()

    def bucket_paths(self) -> dict[int, str]:
        """The folder with the current version of each bucket that has lines."""
        latest = self._log().select("version", F.explode("touched").alias("bucket")).groupBy("bucket").agg(F.max("version").alias("version"))
        return {r.bucket: table_path(self.root, f"data/version={r.version}/bucket={r.bucket}") for r in latest.collect()}

    def merge(self, batch_ids: str | Sequence[str], raw_batch: DataFrame, rules: MappingRules) -> None:
        """Upsert raw rows, known as one or several batches; merging them again leaves the table unchanged."""
        last = self._log().agg(F.max("version").alias("version"), F.max("buckets").alias("buckets")).first()
        version, buckets = (last.version or 0) + 1, last.buckets or self.new_buckets
        bucket = F.pmod(F.xxhash64("order_id", "order_line_id"), F.lit(buckets)).cast("int")
        touched = [r[0] for r in raw_batch.select(bucket).distinct().collect()]
        rows = staging.sales_order_versions(raw_batch, rules)
        current = [path for number, path in self.bucket_paths().items() if number in touched]
        if current:
            rows = rows.unionByName(self.spark.read.parquet(*current))
        if touched:
            (staging.latest_order_versions(rows).withColumn("bucket", bucket).hint("rebalance", "bucket")
             .write.mode("overwrite").partitionBy("bucket").parquet(table_path(self.root, f"data/version={version}")))
        ids = [batch_ids] if isinstance(batch_ids, str) else list(batch_ids)
        self.spark.createDataFrame([(version, buckets, ids, touched)], LOG).coalesce(1).write.mode("append").parquet(self.log_path)

    def table(self) -> DataFrame:
        """The order lines as the cleaning job defines them (without the raw order date)."""
        paths = self.bucket_paths()
        if not paths:
            raise ValueError(f"no order lines merged into {self.root}")
        return self.spark.read.parquet(*paths.values()).select(*C.SALES_ORDERS)


def merge_batches(
    target: OrderLineTarget, batches: Iterable[tuple[str, DataFrame]], rules: MappingRules,
    skip_applied: bool = True,
) -> DataFrame:
    """Merge each ``(batch_id, raw_batch)`` in order and return the resulting order lines.

    With ``skip_applied`` a batch id already in the log is not merged again
    (merging it again would not change the result either).
    """
    for batch_id, raw_batch in batches:
        if not skip_applied or target.applied_batches().where(F.col("batch") == batch_id).isEmpty():
            target.merge(batch_id, raw_batch, rules)
    return target.table()


def merge_sales_order_batches(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Merge the files of the sales order feed that are new since the last run into the cleaned order-line table.

    When a file that was merged before has been replaced or removed, the table
    starts afresh.
    """
    files = feed_files(spark, raw_path(source_dir, "sales_orders_raw"))
    target = OrderLineTarget(spark, fresh_if_changed(spark, files, location or state_folder(spark, "merges/order_lines", source_dir)))
    new = [r.file for r in files.join(target.applied_batches(), F.col("file") == F.col("batch"), "left_anti").select("file").collect()]
    if new:
        rules = staging.mapping_rules(staging.clean_taxonomy(load_source(spark, "taxonomy_lookup_raw", source_dir)))
        target.merge(new, declared_columns(spark.read.parquet(*new), "sales_orders_raw"), rules)
    return target.table()
