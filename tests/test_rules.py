"""The cleaning, mart and check rules on small feeds built here, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from supplylens.plans import checks, dimensions, marts, staging
from tests.rows import raw, rules


def test_lookup_trims_rules_not_values_and_skips_inactive(spark):
    taxonomy = raw(spark, "taxonomy_lookup_raw",
                   {"mapping_type": "warehouse_normalization", "raw_value": " WH12 ", "standard_value": " WH-12 ",
                    "active_flag": "Y"},
                   {"mapping_type": "warehouse_normalization", "raw_value": "WH13", "standard_value": "WH-13",
                    "active_flag": "y"})
    r = staging.mapping_rules(staging.clean_taxonomy(taxonomy))
    inv = raw(spark, "inventory_snapshots_raw",
              {"snapshot_date": "2024-01-07", "warehouse_id": "WH12", "product_sku": "SKU-1"},
              {"snapshot_date": "2024-01-07", "warehouse_id": " WH12 ", "product_sku": "SKU-1"},
              {"snapshot_date": "2024-01-07", "warehouse_id": "WH13", "product_sku": "SKU-1"})
    got = sorted(row.warehouse_id for row in staging.clean_inventory(inv, r).collect())
    assert got == [" WH12 ", "WH-12", "WH13"]


def test_repeated_rules_multiply_rows_where_nothing_deduplicates(spark):
    r = rules(spark, ("sku_normalization", "sku7", "SKU-7"), ("sku_normalization", "sku7", "SKU-7"))
    camp = raw(spark, "marketing_campaigns_raw", {"campaign_id": "C1", "campaign_start_date": "2024-01-01",
                                                  "product_sku": "sku7"})
    assert [row.product_sku for row in staging.clean_campaigns(camp, r).collect()] == ["SKU-7", "SKU-7"]


def test_order_versions_compare_raw_date_text(spark):
    orders = raw(spark, "sales_orders_raw",
                 {"order_id": "SO-1", "order_line_id": "1", "order_date": "2024-01-05", "ordered_units": "1"},
                 {"order_id": "SO-1", "order_line_id": "1", "order_date": "02/01/2024", "ordered_units": "2"},
                 {"order_id": "SO-1", "order_line_id": "01", "order_date": None, "ordered_units": "3"})
    r = rules(spark)
    by_raw = {(x.order_line_id, x.order_date) for x in staging.clean_sales_orders(orders, r).collect()}
    by_date = {(x.order_line_id, x.order_date) for x in staging.clean_sales_orders(orders, r, "clean").collect()}
    assert by_raw == {("1", dt.date(2024, 1, 5)), ("01", None)}
    assert by_date == {("1", dt.date(2024, 2, 1)), ("01", None)}


def test_snapshots_group_on_raw_warehouse_text(spark):
    r = rules(spark, ("warehouse_normalization", "WH001", "WH-001"))
    inv = raw(spark, "inventory_snapshots_raw",
              {"snapshot_date": "2024-01-07", "warehouse_id": "WH001", "product_sku": "SKU-1", "on_hand_qty": "5"},
              {"snapshot_date": "2024-01-07", "warehouse_id": "WH-001", "product_sku": "SKU-1", "on_hand_qty": "6"})
    assert staging.clean_inventory(inv, r).count() == 2


def test_ties_have_the_same_winner_under_any_partitioning(spark):
    rows = [{"retailer_id": "CUST-1", "week_start_date": "2024-01-01", "product_sku": "SKU-1", "pos_units": str(u)}
            for u in (7, 3, 5)]
    rows.append({"retailer_id": "CUST-1", "week_start_date": "01/01/2024", "product_sku": "SKU-1", "pos_units": "1"})
    r = rules(spark)
    pos = raw(spark, "retail_pos_raw", *rows)
    expected = staging.clean_retail_pos(pos, r).collect()
    assert [x.pos_units for x in expected] == [Decimal(1)]
    for parts in (1, 3, 7):
        shuffled = raw(spark, "retail_pos_raw", *reversed(rows)).repartition(parts)
        assert staging.clean_retail_pos(shuffled, r).collect() == expected


def test_excluded_first_name_loses_the_customer(spark):
    # Made-up customer names for the test.
    cust = raw(spark, "customers_raw",
               {"customer_id": "CUST-006", "customer_name": "Riverside Marketplace", "tier": "Tier 1"},
               {"customer_id": "CUST-006", "customer_name": "Riverside Market Place", "tier": "T 1"},
               {"customer_id": "CUST-007", "customer_name": None},
               {"customer_id": "CUST-008", "customer_name": "Acme", "tier": "Tier-2"})
    r = rules(spark)
    default = {(x.customer_id, x.tier) for x in staging.clean_customers(cust, r).collect()}
    repaired = {(x.customer_id, x.customer_name) for x in staging.clean_customers(cust, r, exclude_first=True).collect()}
    assert default == {("CUST-008", "TIER-2")}
    assert repaired == {("CUST-006", "Riverside Marketplace"), ("CUST-007", None), ("CUST-008", "Acme")}


def _scorecard_inputs(spark, dedupe: bool):
    r = rules(spark)
    products = staging.clean_products(raw(spark, "products_raw", {"product_sku": "SKU-1"}, {"product_sku": "SKU-2"}), r)
    hierarchy = staging.clean_product_hierarchy(raw(spark, "product_hierarchy_raw", {"product_sku": "SKU-1"}), r)
    campaigns = staging.clean_campaigns(raw(
        spark, "marketing_campaigns_raw",
        {"campaign_id": "CMP-1", "campaign_start_date": "2024-01-01", "product_sku": "SKU-1", "budget": "10"},
        {"campaign_id": "CMP-1", "campaign_start_date": "2024-01-01", "product_sku": "SKU-1", "budget": "20"},
        {"campaign_id": "CMP-2", "campaign_start_date": "2024-01-01", "product_sku": "SKU-2"}), r, dedupe=dedupe)
    metrics = staging.clean_marketing_metrics(raw(
        spark, "marketing_performance_raw",
        {"performance_date": "2024-01-02", "campaign_id": "CMP-1", "platform": "Meta Ads", "spend": "100",
         "clicks": "4", "conversions": "1"},
        {"performance_date": "2024-01-02", "campaign_id": "CMP-9", "platform": "x", "spend": "5"}))
    inventory = staging.clean_inventory(raw(
        spark, "inventory_snapshots_raw",
        {"snapshot_date": "2024-01-07", "warehouse_id": "WH-11", "product_sku": "SKU-1", "available_qty": "10"},
        {"snapshot_date": "2024-01-14", "warehouse_id": "WH-11", "product_sku": "SKU-1", "available_qty": "20"}), r)
    empty_orders = staging.clean_sales_orders(raw(spark, "sales_orders_raw", {"order_id": "x", "order_line_id": "1"})
                                              .where("false"), r)
    empty_pos = staging.clean_retail_pos(raw(spark, "retail_pos_raw", {"retailer_id": "x", "product_sku": "y"})
                                         .where("false"), r)
    shipments = staging.clean_shipments(raw(spark, "shipments_raw", {"shipment_id": "SHP-1", "order_id": "SO-1",
                                                                     "product_sku": "SKU-2", "shipped_units": "3"}), r)
    return (dimensions.dim_products(products, hierarchy), marts.commercial_sales(empty_orders, empty_pos), inventory,
            shipments, metrics, campaigns)


def test_resent_campaign_counts_squared_unless_deduplicated(spark):
    dim, sales, inventory, shipments, metrics, campaigns = _scorecard_inputs(spark, dedupe=False)
    assert marts.marketing_performance(metrics, campaigns).where("campaign_id = 'CMP-1'").count() == 2
    card = {x.product_sku: x for x in marts.product_performance(dim, sales, inventory, shipments, metrics,
                                                                campaigns).collect()}
    assert card["SKU-1"].total_marketing_spend == Decimal(400)
    assert card["SKU-1"].total_marketing_clicks == Decimal(16)
    assert card["SKU-1"].total_inventory_available == Decimal(30)
    assert card["SKU-2"].total_units_shipped == Decimal(3)
    assert card["SKU-2"].total_marketing_spend == Decimal(0)
    dim, sales, inventory, shipments, metrics, campaigns = _scorecard_inputs(spark, dedupe=True)
    card = {x.product_sku: x for x in marts.product_performance(dim, sales, inventory, shipments, metrics,
                                                                campaigns).collect()}
    assert card["SKU-1"].total_marketing_spend == Decimal(100)


def test_weeks_of_supply_from_trailing_demand(spark):
    r = rules(spark)
    inventory = staging.clean_inventory(raw(
        spark, "inventory_snapshots_raw",
        {"snapshot_date": "2024-03-31", "warehouse_id": "WH-11", "product_sku": "SKU-1", "available_qty": "140"},
        {"snapshot_date": "2024-03-31", "warehouse_id": "WH-11", "product_sku": "SKU-2", "available_qty": "50"},
        {"snapshot_date": "2024-03-31", "warehouse_id": "WH-11", "product_sku": "SKU-3", "available_qty": "50"}), r)
    orders = staging.clean_sales_orders(raw(
        spark, "sales_orders_raw",
        {"order_id": "SO-1", "order_line_id": "1", "product_sku": "SKU-1", "order_date": "2024-03-01",
         "ordered_units": "60"},
        {"order_id": "SO-2", "order_line_id": "1", "product_sku": "SKU-1", "order_date": "2024-02-29",
         "ordered_units": "999"},
        {"order_id": "SO-3", "order_line_id": "1", "product_sku": "SKU-3", "order_date": "2024-03-20",
         "ordered_units": "abc", "shipped_units": "-30"}), r)
    pos = staging.clean_retail_pos(raw(spark, "retail_pos_raw", {"retailer_id": "x", "product_sku": "y"})
                                   .where("false"), r)
    sales = marts.commercial_sales(orders, pos)
    got = {x.product_sku: (x.avg_daily_sales, x.weeks_of_supply)
           for x in marts.inventory_position(inventory, sales, dt.date(2024, 3, 31)).collect()}
    assert got == {"SKU-1": (2.0, 10.0), "SKU-2": (0.0, None), "SKU-3": (-1.0, None)}


def test_first_pickup_for_duration_latest_pickup_for_sequence(spark):
    r = rules(spark)
    shipments = staging.clean_shipments(raw(spark, "shipments_raw", {"shipment_id": "SHP-1", "order_id": "SO-1"}), r)
    events = staging.clean_shipment_events(raw(
        spark, "shipment_events_raw",
        {"shipment_id": "SHP-1", "event_type": "PICKED_UP", "event_timestamp": "2024-02-01 12:00:00"},
        {"shipment_id": "SHP-1", "event_type": "PICKED_UP", "event_timestamp": "2024-02-04 12:00:00"},
        {"shipment_id": "SHP-1", "event_type": "DELIVERED", "event_timestamp": "2024-02-03 12:00:00"},
        {"shipment_id": "SHP-1", "event_type": "delivered", "event_timestamp": "2024-02-09 12:00:00"},
        {"shipment_id": "SHP-2", "event_type": "DELIVERED", "event_timestamp": "junk"}))
    fulfillment = marts.shipment_fulfillment(shipments, events)
    assert [x.fulfillment_duration_days for x in fulfillment.collect()] == [2.0]
    assert [x.shipment_id for x in checks.check_event_sequence(events).collect()] == ["SHP-1"]
    assert checks.check_negative_duration(fulfillment).count() == 0
    assert [x.shipment_id for x in checks.check_milestone_timestamps(events).collect()] == ["SHP-2"]


def test_negative_fractional_duration(spark):
    r = rules(spark)
    shipments = staging.clean_shipments(raw(spark, "shipments_raw", {"shipment_id": "SHP-9003", "order_id": "SO"}), r)
    events = staging.clean_shipment_events(raw(
        spark, "shipment_events_raw",
        {"shipment_id": "SHP-9003", "event_type": "PICKED_UP", "event_timestamp": "2024-02-28 12:00"},
        {"shipment_id": "SHP-9003", "event_type": "DELIVERED", "event_timestamp": "2024-02-28 08:00"}))
    fulfillment = marts.shipment_fulfillment(shipments, events)
    assert abs(fulfillment.first().fulfillment_duration_days + 1 / 6) < 1e-12
    assert checks.check_negative_duration(fulfillment).count() == 1


def test_thresholds_are_inclusive_only_for_ship_lag(spark):
    r = rules(spark)
    orders = staging.clean_sales_orders(raw(
        spark, "sales_orders_raw",
        {"order_id": "SO-1", "order_line_id": "1", "requested_ship_date": "2024-01-01", "ship_date": "2024-01-08"},
        {"order_id": "SO-2", "order_line_id": "1", "requested_ship_date": "2024-01-01", "ship_date": "2024-01-07"}), r)
    assert [x.order_id for x in checks.check_ship_lag(orders).collect()] == ["SO-1"]
    po = marts.inbound_supply(staging.clean_purchase_orders(raw(
        spark, "purchase_orders_raw", {"po_id": "PO-1", "po_line_id": "1", "ordered_qty": "10", "received_qty": "30"},
        {"po_id": "PO-2", "po_line_id": "1", "ordered_qty": "10", "received_qty": "31"}), r))
    assert [x.po_id for x in checks.check_over_receipt(po).collect()] == ["PO-2"]


def test_roi_uses_exact_division_and_skips_zero_spend(spark):
    metrics = staging.clean_marketing_metrics(raw(
        spark, "marketing_performance_raw",
        {"performance_date": "2024-01-01", "campaign_id": "C1", "platform": "p", "revenue": "101", "spend": "2"},
        {"performance_date": "2024-01-01", "campaign_id": "C2", "platform": "p", "revenue": "5", "spend": "0"},
        {"performance_date": "2024-01-01", "campaign_id": "C3", "platform": "p", "revenue": "100", "spend": "2"}))
    assert [x.campaign_id for x in checks.check_roi_outliers(metrics).collect()] == ["C1"]


def test_funnel_flags_all_zero_rows(spark):
    metrics = staging.clean_marketing_metrics(raw(
        spark, "marketing_performance_raw",
        {"performance_date": "2024-01-01", "campaign_id": "C1", "platform": "p", "impressions": "0", "clicks": "0",
         "conversions": "0", "video_views": "0"},
        {"performance_date": "2024-01-01", "campaign_id": "C2", "platform": "p", "impressions": "100", "clicks": "10",
         "conversions": "1", "video_views": "50"},
        {"performance_date": "2024-01-01", "campaign_id": "C3", "platform": "p", "impressions": "100", "clicks": "-10",
         "conversions": "1", "video_views": None}))
    assert sorted(x.campaign_id for x in checks.check_marketing_funnel(metrics).collect()) == ["C1", "C3"]


def test_calendar_weeks_start_monday_and_empty_input_gives_no_days(spark):
    r = rules(spark)
    orders = staging.clean_sales_orders(raw(
        spark, "sales_orders_raw",
        {"order_id": "SO-1", "order_line_id": "1", "order_date": "2023-01-01"},
        {"order_id": "SO-2", "order_line_id": "1", "order_date": "12/31/2024"}), r)
    pos = staging.clean_retail_pos(raw(spark, "retail_pos_raw", {"retailer_id": "x", "product_sku": "y",
                                                                 "week_start_date": "2024-01-01"}), r)
    days = {x.date_key: x for x in dimensions.dim_dates(orders, pos).collect()}
    assert len(days) == 731
    assert (days[dt.date(2023, 1, 1)].week_of_year, days[dt.date(2023, 1, 1)].day_of_week) == ("00", "0")
    assert (days[dt.date(2024, 1, 1)].week_of_year, days[dt.date(2024, 1, 1)].day_of_week) == ("01", "1")
    assert (days[dt.date(2024, 12, 31)].week_of_year, days[dt.date(2024, 12, 31)].day_of_week) == ("53", "2")
    assert dimensions.dim_dates(orders.where("false"), pos.where("false")).count() == 0


def test_unified_sales_keeps_every_row(spark):
    r = rules(spark)
    orders = staging.clean_sales_orders(raw(
        spark, "sales_orders_raw",
        {"order_id": "SO-1", "order_line_id": "1", "ordered_units": "2", "unit_price": "-3.5"},
        {"order_id": "SO-1", "order_line_id": "2", "ordered_units": None, "unit_price": "1"}), r)
    pos = staging.clean_retail_pos(raw(spark, "retail_pos_raw",
                                       {"retailer_id": "CUST-003", "product_sku": "SKU-1", "pos_units": "-5",
                                        "pos_sales": "-99.95"}), r)
    sales = marts.commercial_sales(orders, pos)
    assert sales.count() == orders.count() + pos.count() == 3
    assert sorted(x.gross_amount for x in checks.check_negative_gross(sales).collect()) == [
        Decimal("-99.95"), Decimal("-7")]


def test_partner_feeds_drop_only_the_excluded_records(spark):
    r = rules(spark, ("country", "usa", "US"))
    warehouses = raw(spark, "warehouse_locations_raw",
                     {"warehouse_id": "WH001", "country": "usa"},
                     {"warehouse_id": "WH-02", "country": "usa", "region": "east"},
                     {"warehouse_id": "WH-03", "country": "Canada"},
                     {"warehouse_id": None, "country": "usa"})
    out = staging.clean_warehouses(warehouses, r)
    assert sorted((w.warehouse_id, w.country, w.region) for w in out.collect()) == [
        ("WH-02", "US", "east"), ("WH-03", "Canada", None)]
    assert dimensions.dim_warehouses(out).columns[0] == "warehouse_id"

    suppliers = raw(spark, "suppliers_raw",
                    {"supplier_id": "SUP-004", "supplier_name": "Delta Plastic Works", "lead_time_days": "9"},
                    {"supplier_id": "SUP-004", "supplier_name": "Delta Plastics", "lead_time_days": "12 days"},
                    {"supplier_id": None, "supplier_name": "Other Works", "country": "usa", "lead_time_days": "x"},
                    {"supplier_id": None, "supplier_name": "Delta Plastic Works"})
    out = dimensions.dim_suppliers(staging.clean_suppliers(suppliers, r))
    got = sorted((s.supplier_id or "", s.supplier_name, s.country, s.lead_time_days) for s in out.collect())
    assert got == [("", "Other Works", "US", Decimal(0)), ("SUP-004", "Delta Plastics", None, Decimal(12))]

    carriers = raw(spark, "carrier_performance_raw",
                   {"carrier_id": "CAR-004", "carrier_name": "Harbor Route Express", "service_level": "Express"},
                   {"carrier_id": "CAR-004", "carrier_name": "HarborRoute Express", "service_level": "Air",
                    "contracted_transit_days": "3"},
                   {"carrier_id": "CAR-004", "carrier_name": "HarborRoute Express", "service_level": "Air",
                    "contracted_transit_days": "3"},
                   {"carrier_id": "CAR-004", "carrier_name": "HarborRoute Express", "service_level": "Ground",
                    "contracted_transit_days": "5"})
    out = dimensions.dim_carriers(staging.clean_carriers(carriers))
    assert sorted((c.service_level, c.contracted_transit_days) for c in out.collect()) == [
        ("Air", Decimal(3)), ("Ground", Decimal(5))]
