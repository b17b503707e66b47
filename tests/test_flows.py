"""Stock flows, costs, parent customers, limits and label suggestions on small tables built here."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from decimal import Decimal

from pyspark.sql import functions as F

from supplylens.operators.fuzzy import nearest_values
from supplylens.operators.hierarchy import ultimate_parents
from supplylens.operators.queues import match_queues, queue_positions
from supplylens.plans import flows, labels, staging
from supplylens.sources import RAW_COLUMNS
from supplylens.streaming import OrderLineTarget, delivery_times, run_event_stream, stalled_shipments
from tests.rows import raw, rules

SALES = "product_sku string, transaction_date date, units decimal(18,4)"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_only_the_thirty_days_before_a_snapshot_count(spark):
    inventory = staging.clean_inventory(raw(
        spark, "inventory_snapshots_raw", *[{"snapshot_date": d, "warehouse_id": w, "product_sku": s, "available_qty": "70"} for d, w, s in (
            ("2024-01-31", "A", "SKU-1"), ("2024-01-31", "B", "SKU-1"), ("2024-03-30", "A", "SKU-1"), ("soon", "A", "SKU-1"),
            ("2024-01-31", "A", "SKU-2"))]), rules(spark))
    sales = spark.createDataFrame([("SKU-1", day(d), n and Decimal(n)) for d, n in (
        ("2023-12-31", 1000), ("2024-01-01", 20), ("2024-01-30", 10), ("2024-01-30", None), ("2024-01-31", 5000))], SALES)
    got = {(str(r.snapshot_date), r.warehouse_id, r.product_sku): (r.avg_daily_sales, r.weeks_of_supply)
           for r in flows.rolling_weeks_of_supply(inventory, sales).collect()}
    assert got == {("2024-01-31", "A", "SKU-1"): (1.0, 10.0), ("2024-01-31", "B", "SKU-1"): (1.0, 10.0),
                   ("2024-03-30", "A", "SKU-1"): (0.0, None), ("None", "A", "SKU-1"): (0.0, None), ("2024-01-31", "A", "SKU-2"): (0.0, None)}


def test_ledger_restarts_at_each_snapshot(spark):
    place = "warehouse_id string, product_sku string, "
    stock = spark.createDataFrame([("W", "S", day(d), Decimal(n)) for d, n in (
        ("2024-01-07", 100), ("2024-01-14", 95), ("2024-01-14", 99), ("2024-01-21", 90))] + [(None, "S", day("2024-01-14"), Decimal(1))],
        place + "snapshot_date date, on_hand_qty decimal(18,4)")
    received = spark.createDataFrame([("W", "S", day(d), Decimal(n)) for d, n in (
        ("2024-01-07", 1000), ("2024-01-08", 10), ("2024-01-14", 5), ("2024-02-01", 7))], place + "received_date date, received_qty decimal(18,4)")
    shipped = spark.createDataFrame([("W", "S", day("2024-01-15"), Decimal(2)), ("V", "S", day("2024-01-15"), Decimal(50))],
                                    place + "ship_date date, shipped_units decimal(18,4)")
    got = [tuple(r)[2:] for r in flows.stock_ledger(stock, received, shipped).orderBy("snapshot_date").collect()]
    assert got == [(day("2024-01-07"), day("2024-01-14"), Decimal(100), Decimal(15), Decimal(0), Decimal(95), Decimal(-20)),
                   (day("2024-01-14"), day("2024-01-21"), Decimal(95), Decimal(0), Decimal(2), Decimal(90), Decimal(-3))]


def test_queues_match_unit_by_unit(spark, monkeypatch):
    monkeypatch.setattr("supplylens.operators.queues.PART_LINES", 3)
    rng = random.Random(8)
    lines = {side: [(key, day("2024-01-01") + dt.timedelta(rng.randrange(9)), f"{side}{i:03}", rng.choice([1, 2, 3, 40]))
                    for key in ("hot", "hot", "cold", f"only-{side}") for i in rng.sample(range(1000), 40)] for side in "og"}
    lines = {side: list({(r[0], r[2]): r for r in rows}.values()) for side, rows in lines.items()}
    frames = {side: spark.createDataFrame([(k, d, i, Decimal(n)) for k, d, i, n in rows], f"key string, date date, {side} string, {side}_qty decimal(18,4)")
              for side, rows in lines.items()}
    taken = queue_positions(frames["o"], "key", "date", ["o"], "o_qty", "taken_from", "taken_to")
    given = queue_positions(frames["g"], "key", "date", ["g"], "g_qty", "given_from", "given_to").drop("date")
    got = sorted(((r.key, r.o, r.g or "", int(r.units)) for r in match_queues(taken, given, "key").collect()))
    expected: dict = {}
    for key in {r[0] for r in lines["o"]}:
        units = {side: [r[2] for r in sorted(lines[side], key=lambda r: r[1:3]) if r[0] == key for _ in range(r[3])] for side in "og"}
        for place, line in enumerate(units["o"]):
            pair = key, line, units["g"][place] if place < len(units["g"]) else ""
            expected[pair] = expected.get(pair, 0) + 1
    assert got == sorted((*pair, n) for pair, n in expected.items())


def test_products_without_lead_time_take_that_of_all_lines(spark):
    stock = spark.createDataFrame([(s, Decimal(10), Decimal(40)) for s in ("SKU-1", "SKU-2", "SKU-3")],
                                  "product_sku string, available_qty decimal(18,4), safety_stock_qty decimal(18,4)")
    inbound = spark.createDataFrame([(s, day("2024-01-10"), received and day(received), Decimal(9), Decimal(2), status) for s, received, status in (
        ("SKU-1", "2024-01-14", "RECEIVED"), ("SKU-1", "2024-01-16", "PARTIALLY_RECEIVED"), ("SKU-1", "2024-01-01", "OPEN"),
        ("SKU-2", "2024-01-05", "RECEIVED"), ("SKU-2", None, "OPEN"), (None, "2024-01-18", "RECEIVED"))],
        "product_sku string, po_create_date date, received_date date, ordered_qty decimal(18,4), received_qty decimal(18,4), po_status string")
    sales = spark.createDataFrame([("SKU-2", day("2024-01-30"), Decimal(60))], SALES)
    got = {r.product_sku: (float(r.on_order_qty), r.lead_days, r.reorder_qty) for r in flows.reorder_plan(stock, inbound, sales, day("2024-02-01")).collect()}
    assert got == {"SKU-1": (14, 5.0, 16.0), "SKU-2": (7, 6.0, 35.0), "SKU-3": (0, 6.0, 30.0)}


def test_parents_of_long_chains_and_cycles(spark):
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(300)]  # ends at c300, which has no link
    links += [("x3", "x1"), ("x1", "x2"), ("x2", "x3"), ("a0", "a1"), ("a1", "x2"), ("self", "self"), ("b", "self")]
    got = {r.id: r.root for r in ultimate_parents(spark.createDataFrame(links, "id string, parent string")).collect()}
    assert got == {**{f"c{i:03}": "c300" for i in range(300)}, "x1": "x1", "x2": "x1", "x3": "x1", "a0": "x1", "a1": "x1", "self": "self", "b": "self"}
    assert ultimate_parents(spark.createDataFrame([], "id string, parent string")).count() == 0


def test_limits_stay_within_their_error(spark):
    rng = random.Random(2)
    groups = {"small": [float(i) for i in range(90)], "big": [round(rng.gauss(0, 50), 1) for _ in range(20_000)], None: [1.0] * 300 + [9.0]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    positions = spark.createDataFrame(rows, "warehouse_id string, weeks_of_supply double").repartition(7)
    marketing = spark.createDataFrame([("P", Decimal(0), Decimal(5)), ("P", Decimal(2), Decimal(5))], "platform string, spend decimal(18,4), revenue decimal(18,4)")
    none = spark.createDataFrame([("C", None)], "carrier_id string, fulfillment_duration_days double")
    got = {(r.measure, r.group_id): r for r in flows.learn_outlier_limits(positions, marketing, none).collect()}
    assert len(got) == 4 and got["roi", "P"].lower_limit == got["roi", "P"].upper_limit == 2.5
    for group, values in groups.items():
        r = got["weeks_of_supply", group]
        assert r.values_measured == len(values) and r.outliers == sum(v < r.lower_limit or v > r.upper_limit for v in values)
        for share, limit in ((0.01, r.lower_limit), (0.99, r.upper_limit)):
            assert sum(v < limit for v in values) <= (share + 0.001) * len(values)
            assert sum(v <= limit for v in values) >= (share - 0.001) * len(values)


def test_nearest_values_miss_no_pair(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("ab-") for _ in range(rng.choice([1, 2, 3, 5, 9, 10, 11, 12, 14])))
    left, right = ({word() for _ in range(70)} for _ in "lr")

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    expected = set()
    for a in left:
        least = min(edits(a, b) for b in right)
        expected |= {(a, b, least) for b in right if least <= 2 and edits(a, b) == least}
    frames = [spark.createDataFrame([(w,) for w in words], f"{name} string").withColumn("kind", F.lit("k")) for words, name in ((left, "label"), (right, "value"))]
    assert {tuple(r)[1:] for r in nearest_values(*frames, ["kind"], 2).collect()} == expected


def test_dense_codes_are_compared_only_as_far_as_needed(spark):
    codes = spark.range(1_000_000, 1_060_000).select(F.concat(F.lit("SKU-"), "id").alias("value"), F.lit("k").alias("kind"))
    spelled = codes.select("kind", F.concat(F.lit("sku"), F.substring("value", 5, 7)).alias("label"))
    began = time.monotonic()
    near = nearest_values(spelled, codes, ["kind"], 2)
    assert near.where("distance = 1 and substring(label, 4) = substring(value, 5)").count() == near.count() == 60_000
    assert time.monotonic() - began < 60  # comparing every two codes that are two edits apart takes many minutes


def test_uncovered_labels_get_suggestions(spark):
    feeds = {feed: raw(spark, feed) for feed in RAW_COLUMNS}
    feeds["customers_raw"] = raw(spark, "customers_raw", *[{"customer_id": "C", "channel": c} for c in ("Retial", "Retial", "retail", "Online", "???", " ", None, "RTL")])
    feeds["purchase_orders_raw"] = raw(spark, "purchase_orders_raw", {"po_status": "RCVD", "product_sku": "SKU-12"}, {"po_status": "Opne", "product_sku": "SKU12"})
    taxonomy = staging.clean_taxonomy(raw(spark, "taxonomy_lookup_raw", *[
        {"mapping_type": t, "raw_value": r, "standard_value": s, "domain": d, "active_flag": "Y"} for t, r, s, d in (
            ("channel", "RTL", "Retail", "commercial"), ("channel", "RTL", "Retail", "commercial"), ("channel", "web", "Online", "commercial"),
            ("status", "rcvd", "RECEIVED", "supply_chain"), ("status", "o", "OPEN", "supply_chain"), ("status", "Opne", "X", "global"))]))
    got = {tuple(r) for r in labels.suggest_taxonomy_rules(feeds, taxonomy).collect()}
    assert got == {("channel", "Retial", 2, "Retail", 2), ("channel", "retail", 1, "Retail", 0), ("channel", "???", 1, None, None),
                   ("status", "Opne", 1, "OPEN", 2), ("sku_normalization", "SKU12", 1, "SKU-12", 1)}


def test_stalled_report_is_withdrawn_and_survives_restarts(spark, scratch_dir):
    feed, state = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "state")

    def arrive(*events):
        raw(spark, "shipment_events_raw", *[{"shipment_id": i, "event_type": k, "event_timestamp": t} for i, k, t in events]).coalesce(1).write.mode("append").parquet(feed)
        return [sorted(tuple(r)[0] for r in stalled_shipments(run_event_stream(spark, feed, state, delivery_times)).collect()) for _ in range(2)]

    first = arrive(("late", "PICKED_UP", "2024-01-01 00:00:00"), ("just", "PICKED_UP", "2024-01-01 00:00:00"), ("just", "DELIVERED", "2024-01-31 00:00:00"),
                   ("gone", "PICKED_UP", "2024-01-01 00:00:00"), ("open", "PICKED_UP", "2024-01-01 00:00:01"))
    assert first == [[], []]  # the clock stands exactly at the deadline
    assert arrive(("other", "CREATED", "2024-01-31 00:00:01")) == [["gone", "late"]] * 2  # no event of their own
    assert arrive(("gone", "DELIVERED", "2024-01-05 00:00:00"), ("late", "DELIVERED", "2024-02-05 00:00:00")) == [["late", "open"]] * 2


def test_small_batch_leaves_other_buckets_alone(spark, scratch_dir):
    tax = rules(spark)
    target = OrderLineTarget(spark, os.path.join(scratch_dir, "t"), buckets=8)
    line = lambda i, units: {"order_id": f"SO-{i}", "order_line_id": "1", "order_date": "2024-01-05", "ordered_units": units}
    target.merge("all", raw(spark, "sales_orders_raw", *[line(i, "5") for i in range(100)]), tax)
    before = target.bucket_paths()
    target.merge("one", raw(spark, "sales_orders_raw", {**line(7, "6"), "order_date": "2024-02-01"}), tax)
    target.merge("none", raw(spark, "sales_orders_raw").limit(0), tax)
    after = target.bucket_paths()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert {r.order_id: int(r.ordered_units) for r in target.table().collect()} == {f"SO-{i}": 6 if i == 7 else 5 for i in range(100)}
