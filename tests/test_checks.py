"""Each business-rule check on rows just inside and just outside its limit."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from supplylens.operators.validation import check_unique, check_unique_combination
from supplylens.plans import checks, reports

EARLY, LATE = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
STOCK = "on_hand_qty decimal(18,4), allocated_qty decimal(18,4), available_qty decimal(18,4)"
ROW_CHECKS = {
    "check_inventory_balance": (STOCK, [(10, 3, "7.0001"), (10, 3, -7)], [(10, 3, 7), (10, None, 5), (-2, 1, -3)]),
    "check_inventory_negatives": (STOCK, [("-0.0001", 0, 0), (0, -1, None), (None, 5, -1)], [(0, 0, 0), (None, None, None)]),
    "check_campaign_dates": ("campaign_start_date date, campaign_end_date date", [(LATE, EARLY)], [(EARLY, EARLY), (EARLY, LATE), (LATE, None)]),
    "check_pos_negatives": ("pos_units decimal(18,4), pos_sales decimal(18,4)", [(-1, 5), (5, "-0.01"), (None, -1)], [(0, 0), (None, 3)]),
    "check_po_receipt_order": ("received_date date, po_create_date date", [(EARLY, LATE)], [(EARLY, EARLY), (LATE, EARLY), (None, EARLY)]),
    "check_inbound_receipt_order": ("received_date date, po_create_date date", [(EARLY, LATE)], [(EARLY, EARLY), (LATE, EARLY), (EARLY, None)]),
    "check_tracking_number": ("tracking_number string, shipment_status string", [(None, "DELIVERED"), ("", "CREATED")], [(" ", "DELIVERED"), ("1Z", None)]),
    "check_negative_available": ("available_qty decimal(18,4)", [("-0.0001",)], [(0,), (None,)]),
    "check_supply_outliers": ("weeks_of_supply double", [(730.001,), (-365.001,)], [(730.0,), (-365.0,), (None,)]),
    "check_spend_click_mismatch": ("spend decimal(18,4), clicks decimal(18,4)", [(1, 0), (0, 1)], [(1, 1), (0, 0), (None, 1), (1, None), (0, -1)]),
    "check_slow_fulfillment": ("fulfillment_duration_days double", [(30.00001,)], [(30.0,), (-40.0,), (None,)]),
}


@pytest.mark.parametrize("name", ROW_CHECKS)
def test_only_rows_beyond_the_limit_are_flagged(spark, name):
    schema, flagged, passing = ROW_CHECKS[name]

    def typed(row):
        return tuple(Decimal(x) if kind.split()[1].startswith("decimal") and x is not None else x for x, kind in zip(row, schema.split(", ")))

    rows = spark.createDataFrame([typed(r) for r in [*passing, *flagged]], schema)
    got = getattr(checks, name)(rows).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(tuple(r)) for r in spark.createDataFrame([typed(r) for r in flagged], schema).collect())


def test_repeated_values_and_combinations(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 3), (None, 3)], "key string, part int")
    assert [tuple(r) for r in check_unique(rows, "key").collect()] == [("a", 2)]  # NULL repeats no value
    assert [tuple(r) for r in check_unique_combination(rows, ["key", "part"]).collect()] == [(None, 3, 2)]


def test_best_sellers_and_campaign_leaders(spark):
    scores = spark.createDataFrame(
        [(s, Decimal(u), None if m is None else Decimal(m)) for s, u, m in (("B", 30, 4), ("A", 30, 0), ("C", 90, None), ("C", 90, None), ("D", 5, 1), (None, 99, 1))],
        "product_sku string, total_units_sold decimal(28,4), total_marketing_spend decimal(28,4)")
    top = [(r.sales_rank, r.product_sku, r.units_per_spend) for r in reports.top_products(scores, 3).collect()]
    assert sorted(top) == [(1, "C", None), (2, "A", None), (3, "B", 7.5)]
    metrics = spark.createDataFrame([(c, Decimal(n), Decimal(2)) for c, n in (("C1", 5), ("C1", 4), ("C2", 10), ("C3", 1), (None, 50))],
                                    "campaign_id string, conversions decimal(18,4), spend decimal(18,4)")
    campaigns = spark.createDataFrame([("C1",), ("C1",), ("C2",)], "campaign_id string")  # C1 was sent twice, so it counts twice
    leaders = reports.campaign_leaders(reports.campaign_totals(metrics, campaigns), 2).collect()
    assert sorted((r.conversion_rank, r.campaign_id, int(r.total_conversions), int(r.total_spend)) for r in leaders) == [(1, "C1", 18, 8), (2, "C2", 10, 2)]
