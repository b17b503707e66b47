"""Shipments that were picked up but not delivered in time, watched in the event feed read as a stream.

The stream keeps three times for each shipment, and updates them however late its
events arrive. Whether a shipment is stalled also depends on the clock, which is
the latest event time of the whole feed: a shipment without any further event
becomes stalled when others move on. It is therefore decided when the report is
read. A shipment has one row there however often the stream is restarted, and the
row goes when a late event shows that the shipment was delivered in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens import config
from supplylens.functions import parse_timestamp
from supplylens.sources import raw_path, state_folder
from supplylens.streaming.milestones import run_event_stream


def delivery_times(events: DataFrame) -> DataFrame:
    """Per shipment: first pickup, latest event of any type and first delivery."""
    time, kind = parse_timestamp("event_timestamp"), F.col("event_type")
    return events.groupBy("shipment_id").agg(
        F.min(F.when(kind == config.PICKUP_EVENT, time)).alias("picked_up_ts"), F.max(time).alias("last_event_ts"),
        F.min(F.when(kind == config.DELIVERY_EVENT, time)).alias("delivered_ts"))


def stalled_shipments(times: DataFrame, days: int = config.SLOW_FULFILLMENT_DAYS) -> DataFrame:
    """Rows of :func:`delivery_times` without a delivery up to ``days`` after pickup, once that time has passed."""
    deadline = F.col("picked_up_ts") + F.make_dt_interval(F.lit(days))
    now = times.agg(F.max("last_event_ts")).scalar()
    late = F.col("delivered_ts").isNull() | (F.col("delivered_ts") > deadline)
    return times.where(late & (deadline < now))


def stream_stalled_shipments(
    spark: SparkSession, source_dir: str, location: str | None = None, days: int = config.SLOW_FULFILLMENT_DAYS,
) -> DataFrame:
    """Shipments picked up but not delivered within ``days``, from the event feed read as a stream."""
    root = location or state_folder(spark, "streams/stalled_shipments", source_dir)
    return stalled_shipments(run_event_stream(spark, raw_path(source_dir, "shipment_events_raw"), root, delivery_times), days)
