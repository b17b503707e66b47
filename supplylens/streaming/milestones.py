"""Shipment milestones maintained from the event feed read as a stream.

The feed is read with Structured Streaming and aggregated per shipment
(first pickup, last delivery, row count) in the stream's state store, so
late and out-of-order events simply update their shipment's row. The query
runs in update mode: each micro-batch writes only the shipments it changed,
into a folder named after the batch id. A replayed batch (after a stop)
rewrites its own folder, and the checkpoint makes a restart resume after the
last committed batch, so nothing is counted twice. The current result is,
per shipment, the row from the latest batch that touched it.

No watermark is set, because a shipment's milestones must stay correct
however late its events arrive; state therefore holds one small row per
shipment. For very large feeds, run the session with the RocksDB state
store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from supplylens import config
from supplylens.functions import parse_timestamp
from supplylens.sources import feed_files, fresh_if_changed, raw_path, raw_schema, state_folder, table_path


def milestone_aggregate(events: DataFrame) -> DataFrame:
    """Per shipment id as given (NULL one group): first pickup, last delivery, all rows.

    Works on a batch or a streaming DataFrame of raw events.
    """
    ts = parse_timestamp("event_timestamp")
    kind = F.col("event_type")
    return events.groupBy("shipment_id").agg(
        F.min(F.when(kind == config.PICKUP_EVENT, ts)).alias("picked_up_ts"),
        F.max(F.when(kind == config.DELIVERY_EVENT, ts)).alias("delivered_ts"),
        F.count(F.lit(1)).alias("event_rows"),
    )


def _write_batch(updates_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_root}/batch={batch_id}")
    return write


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per shipment, its row from the latest batch that changed it."""
    latest = Window.partitionBy("shipment_id").orderBy(F.col("batch").desc())
    return updates.withColumn("__row", F.row_number().over(latest)).where(F.col("__row") == 1).drop("__row", "batch")


def run_event_stream(
    spark: SparkSession, events_path: str, root: str, aggregate: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every event file at ``events_path`` and return what ``aggregate`` keeps for each shipment.

    ``events_path`` is one Parquet file or a folder of them. ``root`` holds the
    stream's checkpoint and its per-batch updates; reuse it to resume after a
    stop, or to pick up files added since the last run. When a file that was
    read has been replaced or removed, the stream starts afresh.
    """
    root = fresh_if_changed(spark, feed_files(spark, events_path), root)
    reader = spark.readStream.schema(raw_schema("shipment_events_raw"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # File streams take folders or patterns: a pattern that only this very path fits works for a file, too.
    path = events_path.rstrip("/")
    events = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    updates_root = table_path(root, "updates")
    query = (aggregate(events).writeStream
             .outputMode("update")
             .option("checkpointLocation", table_path(root, "checkpoint"))
             .foreachBatch(_write_batch(updates_root))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    try:
        return latest_updates(spark.read.parquet(updates_root))
    except AnalysisException:
        return aggregate(spark.createDataFrame([], raw_schema("shipment_events_raw"))).limit(0)


def run_milestone_stream(
    spark: SparkSession, events_path: str, root: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The current milestones of every shipment; see :func:`run_event_stream`."""
    return run_event_stream(spark, events_path, root, milestone_aggregate, max_files_per_trigger)


def stream_shipment_milestones(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """First pickup and last delivery per shipment, maintained from the event feed read as a stream."""
    root = location or state_folder(spark, "streams/shipment_milestones", source_dir)
    return run_milestone_stream(spark, raw_path(source_dir, "shipment_events_raw"), root)
