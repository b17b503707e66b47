"""The milestone stream and the order-line merge against whole-table results."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from supplylens import jobs
from supplylens.plans import staging
from supplylens.streaming import (
    OrderLineTarget,
    merge_batches,
    merge_sales_order_batches,
    milestone_aggregate,
    run_milestone_stream,
    stream_shipment_milestones,
)
from supplylens.sources import MissingColumnsError, load_source, storage_root, table_path, write_table
from tests.conftest import data_dir
from tests.rows import raw, rules

EVENTS = [
    {"shipment_id": "SHP-1", "event_type": "PICKED_UP", "event_timestamp": "2024-02-04 12:00:00"},
    {"shipment_id": "SHP-1", "event_type": "DELIVERED", "event_timestamp": "2024-02-05T10:00:00+02:00"},
    {"shipment_id": "SHP-2", "event_type": "picked_up", "event_timestamp": "2024-02-01 12:00:00"},
    {"shipment_id": "SHP-1", "event_type": "PICKED_UP", "event_timestamp": "2024-02-01 12:00"},
    {"shipment_id": "SHP-2", "event_type": "DELIVERED", "event_timestamp": "junk"},
    {"shipment_id": "SHP-3", "event_type": "CREATED", "event_timestamp": None},
    {"shipment_id": "SHP-1", "event_type": "DELIVERED", "event_timestamp": "2024-01-30 09:00:00"},
]


def test_stream_resumes_without_double_counting(spark, scratch_dir):
    feed, state = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "state")
    first, later = EVENTS[:3], EVENTS[3:] + EVENTS[:1]
    raw(spark, "shipment_events_raw", *first).coalesce(1).write.parquet(feed)
    partial = run_milestone_stream(spark, feed, state)
    assert {tuple(r) for r in partial.collect()} == {
        tuple(r) for r in milestone_aggregate(raw(spark, "shipment_events_raw", *first)).collect()}
    # Later files, with an exact repeat and events older than those already seen.
    raw(spark, "shipment_events_raw", *later).coalesce(1).write.mode("append").parquet(feed)
    expected = {tuple(r) for r in milestone_aggregate(raw(spark, "shipment_events_raw", *first, *later)).collect()}
    assert {tuple(r) for r in run_milestone_stream(spark, feed, state).collect()} == expected
    # Running again with nothing new changes nothing.
    assert {tuple(r) for r in run_milestone_stream(spark, feed, state).collect()} == expected
    assert ("SHP-1",) == tuple(r[0] for r in expected if r[3] == 5)


def test_merge_in_any_split_equals_cleaning_the_whole_feed(spark, scratch_dir):
    source = data_dir("odd")
    tax = staging.mapping_rules(staging.clean_taxonomy(load_source(spark, "taxonomy_lookup_raw", source)))
    orders = load_source(spark, "sales_orders_raw", source)
    expected = sorted(staging.clean_sales_orders(orders, tax).collect(), key=str)
    salted = orders.withColumn("__part", (F.rand(11) * 4).cast("int"))
    parts = [salted.where(F.col("__part") == i).drop("__part") for i in range(4)]
    random.Random(3).shuffle(parts)
    target = OrderLineTarget(spark, os.path.join(scratch_dir, "target"))
    batches = [(f"b{i}", p) for i, p in enumerate(parts)]
    merged = merge_batches(target, batches, tax)
    assert sorted(merged.collect(), key=str) == expected
    # The same batch applied again changes nothing.
    target.merge("b0-again", parts[0], tax)
    assert sorted(target.table().collect(), key=str) == expected
    # A restart with the same batch list skips what was applied.
    assert sorted(merge_batches(target, batches, tax).collect(), key=str) == expected


def test_merge_keeps_the_raw_text_rule(spark, scratch_dir):
    tax = rules(spark)
    old = raw(spark, "sales_orders_raw", {"order_id": "SO-1", "order_line_id": "1", "order_date": "2024-01-05",
                                          "ordered_units": "1"})
    new = raw(spark, "sales_orders_raw", {"order_id": "SO-1", "order_line_id": "1", "order_date": "02/01/2024",
                                          "ordered_units": "2"})
    target = OrderLineTarget(spark, os.path.join(scratch_dir, "t"))
    merged = merge_batches(target, [("old", old), ("new", new)], tax).collect()
    assert [str(r.order_date) for r in merged] == ["2024-01-05"]


def shifted(spark, name, source, folder, keep):
    """Write a part of a feed in place of what ``folder`` holds under its name."""
    load_source(spark, name, source).where(keep).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_replaced_feeds_give_fresh_results(spark, scratch_dir):
    source, feeds, state = data_dir("odd"), os.path.join(scratch_dir, "feeds"), os.path.join(scratch_dir, "state")
    shifted(spark, "taxonomy_lookup_raw", source, feeds, "true")
    for keep in ("hash(*) % 4 = 0", "hash(*) % 4 <> 0"):
        shifted(spark, "sales_orders_raw", source, feeds, keep)
        shifted(spark, "shipment_events_raw", source, feeds, keep)
        # A neighbour whose name starts alike is not a part of the feed.
        shifted(spark, "shipment_events_raw", source, os.path.join(feeds, "shipment_events_raw.parquet.bak"), "true")
        events = milestone_aggregate(load_source(spark, "shipment_events_raw", feeds))
        orders = jobs.clean_sales_orders(spark, feeds)
        for _ in range(2):  # the second run resumes and counts nothing twice
            streamed = stream_shipment_milestones(spark, feeds, os.path.join(state, "stream"))
            assert sorted(streamed.collect(), key=str) == sorted(events.collect(), key=str)
            merged = merge_sales_order_batches(spark, feeds, os.path.join(state, "merge"))
            assert sorted(merged.collect(), key=str) == sorted(orders.collect(), key=str)


def test_columns_are_checked_on_every_load(spark, scratch_dir):
    path = os.path.join(scratch_dir, "customers_raw.parquet")
    raw(spark, "customers_raw", {"customer_id": "CUST-1"}).write.parquet(path)
    assert load_source(spark, "customers_raw", scratch_dir).count() == 1
    raw(spark, "customers_raw", {"customer_id": "CUST-1"}).drop("tier").write.mode("overwrite").parquet(path)
    with pytest.raises(MissingColumnsError, match="tier"):
        load_source(spark, "customers_raw", scratch_dir)


def test_sources_have_separate_output_folders(spark, scratch_dir):
    built = []
    for name, ids in (("a", ["CAR-1"]), ("b", ["CAR-1", "CAR-2"])):
        folder = os.path.join(scratch_dir, name)
        raw(spark, "taxonomy_lookup_raw", {"mapping_type": "x"}).write.parquet(os.path.join(folder, "taxonomy_lookup_raw.parquet"))
        built.append(storage_root(spark, source=folder))
        write_table(spark.createDataFrame([(i,) for i in ids], "id string"), table_path(built[-1], "carriers"))
    assert [spark.read.parquet(table_path(root, "carriers")).count() for root in built] == [1, 2]
