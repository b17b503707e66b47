"""Scorecards, histories, version repair and published names on small tables built here."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql.utils import AnalysisException

from supplylens import jobs
from supplylens.plans import scorecards, staging
from supplylens.sources import MissingColumnsError
from tests.conftest import data_dir
from tests.rows import raw, rules


def day(text: str | None) -> dt.date | None:
    return text and dt.date.fromisoformat(text)


def test_carrier_rows_are_judged_by_their_own_contract(spark):
    carriers = spark.createDataFrame(
        [("C1", "A", "Air", "NA", Decimal(2)), ("C1", "A", "Ground", "NA", Decimal(5)), ("C2", "B", "Air", "EU", Decimal(0)),
         ("C3", "C", "Air", "EU", Decimal(3))],
        "carrier_id string, carrier_name string, service_level string, region string, contracted_transit_days decimal(18,4)")
    shipped = spark.createDataFrame(
        [("C1", 2.0), ("C1", 2.5), ("C1", 6.0), ("C1", None), ("C2", 1.0), ("C9", -1.0), (None, 4.0)],
        "carrier_id string, fulfillment_duration_days double")
    got = {(r.carrier_id, r.service_level): (r.shipments, r.timed_shipments, r.avg_duration_days, r.late_shipments)
           for r in scorecards.carrier_scorecard(carriers, shipped).collect()}
    assert got == {("C1", "Air"): (4, 3, 3.5, 2), ("C1", "Ground"): (4, 3, 3.5, 1), ("C2", "Air"): (1, 1, 1.0, None),
                   ("C3", "Air"): (0, 0, None, 0), ("C9", None): (1, 1, -1.0, None), (None, None): (1, 1, 4.0, None)}


def test_supplier_measures_cover_received_lines(spark):
    suppliers = spark.createDataFrame(
        [("S1", "A", "CN", "Y", Decimal(10)), ("S1", "A", "CN", "Y", Decimal(10)), ("S2", "B", "VN", "N", None)],
        "supplier_id string, supplier_name string, country string, preferred_flag string, lead_time_days decimal(18,4)")
    lines = spark.createDataFrame(
        [("S1", day("2024-01-01"), day("2024-01-11"), Decimal(5), Decimal(4), 1), ("S1", None, day("2024-01-11"), None, Decimal(1), -3),
         ("S1", day("2024-01-01"), None, Decimal(100), None, None), (None, day("2024-01-01"), None, Decimal(1), None, None)],
        "supplier_id string, po_create_date date, received_date date, ordered_qty decimal(18,4), received_qty decimal(18,4),"
        " delivery_lag_days int")
    got = sorted((tuple(r) for r in scorecards.supplier_scorecard(suppliers, lines).drop(
        "supplier_name", "country", "preferred_flag", "lead_time_days").collect()), key=str)
    assert got == [("S1", 3, 2, Decimal(5), Decimal(5), 10.0, -1.0), ("S2", 0, 0, Decimal(0), Decimal(0), None, None),
                   (None, 1, 0, Decimal(0), Decimal(0), None, None)]


def test_latest_snapshot_wins_and_undated_rows_lose(spark):
    inventory = staging.clean_inventory(raw(
        spark, "inventory_snapshots_raw",
        {"snapshot_date": "12/31/2023", "warehouse_id": "W", "product_sku": "SKU-1", "available_qty": "1", "safety_stock_qty": "9"},
        {"snapshot_date": "2024-01-07", "warehouse_id": "W", "product_sku": "SKU-1", "available_qty": "4", "safety_stock_qty": "9"},
        {"snapshot_date": "soon", "warehouse_id": "W", "product_sku": "SKU-1", "available_qty": "7"},
        {"snapshot_date": None, "warehouse_id": "V", "product_sku": "SKU-1", "available_qty": "7", "safety_stock_qty": "7"}), rules(spark))
    sales = spark.createDataFrame([], "product_sku string, transaction_date date, units decimal(18,4)")
    got = {(r.warehouse_id, r.snapshot_date, r.available_qty, r.shortfall_qty)
           for r in scorecards.current_stock(inventory, sales, day("2024-12-31")).collect()}
    assert got == {("W", day("2024-01-07"), Decimal(4), Decimal(5)), ("V", None, Decimal(7), Decimal(0))}


def test_sales_count_for_the_division_of_their_day(spark):
    versions = spark.createDataFrame(
        [("S", day("2023-01-01"), day("2023-06-30"), "Toys"), ("S", day("2023-06-30"), None, "Games"),
         ("S", day("2023-06-30"), None, "Zoo"), ("S", day("2023-06-30"), None, "Zoo"), ("S", None, None, "Never")],
        "product_sku string, effective_start_date date, effective_end_date date, division string")
    sales = spark.createDataFrame(
        [("S", day(d), "POS", "USD", Decimal(u), Decimal(1)) if u is not None else ("S", day(d), "POS", "USD", None, None) for d, u in (
            ("2022-12-31", 1), ("2023-01-01", 2), ("2023-06-29", 4), ("2023-06-30", 8), ("2023-06-30", 16), ("2024-01-01", None), (None, 32))],
        "product_sku string, transaction_date date, source_type string, currency string, units decimal(18,4), gross_amount decimal(37,8)")
    got = {(r.division, r.year): (r.transactions, r.units) for r in scorecards.division_sales_history(sales, versions).collect()}
    assert got == {(None, "2022"): (1, Decimal(1)), ("Toys", "2023"): (2, Decimal(6)), ("Games", "2023"): (2, Decimal(24)),
                   ("Games", "2024"): (1, None), (None, None): (1, Decimal(32))}


def test_repair_lists_keys_whose_latest_date_was_hidden(spark, scratch_dir):
    versions = staging.purchase_order_versions(raw(
        spark, "purchase_orders_raw",
        {"po_id": "P1", "po_line_id": "1", "po_create_date": "2024-01-05"}, {"po_id": "P1", "po_line_id": "1", "po_create_date": "02/01/2024"},
        {"po_id": "P2", "po_line_id": "1", "po_create_date": "zz"}, {"po_id": "P2", "po_line_id": "1", "po_create_date": "2024-01-05"},
        {"po_id": "P3", "po_line_id": "1", "po_create_date": None}, {"po_id": "P3", "po_line_id": "1", "po_create_date": "2024-01-05"}), rules(spark))
    got = {tuple(r) for r in scorecards.changed_versions(versions, "purchase_orders", "po_id", "po_line_id", "po_create_date").collect()}
    assert got == {("purchase_orders", "P1", "1", day("2024-01-05"), day("2024-02-01")), ("purchase_orders", "P2", "1", None, day("2024-01-05"))}


def test_failed_records_agree_with_the_report(spark, scratch_dir):
    source = data_dir("sf0.001")
    failures = jobs.collect_failures(spark, source, "2024-12-31", scratch_dir)
    counted = {r.check_name: r["count"] for r in failures.groupBy("check_name").count().collect()}
    report = {r.check_name: r.failures for r in jobs.quality_report(spark, source, "2024-12-31", scratch_dir).collect()}
    keys = ("check_not_null_keys", "check_unique_keys", "check_pos_grain", "check_marketing_grain")
    assert counted == {name: n for name, n in report.items() if n and name not in keys}
    row = failures.where("check_name = 'check_ship_lag'").first()
    assert json.loads(row.record)["order_id"] == row.order_id and "cancel_reason" in json.loads(row.record)


def test_published_names_hold_the_jobs_rows_and_rerun_safely(spark, scratch_dir):
    source = data_dir("sf0.001")
    for _ in range(2):
        counts = {r.model_name: r.row_count for r in jobs.publish_models(
            spark, source, "2024-12-31", scratch_dir, feeds="test_feeds", database="test_models").collect()}
    assert len(counts) == 27
    for name, job in (("suppliers", jobs.clean_suppliers), ("shipment_fulfillment", jobs.shipment_fulfillment)):
        named, direct = spark.sql(f"select * from test_models.{name}"), job(spark, source)
        assert named.dtypes == direct.dtypes and counts[name] == named.count()
        assert named.exceptAll(direct).isEmpty() and direct.exceptAll(named).isEmpty()
    spark.sql("create or replace view test_feeds.suppliers_raw as select 'S' as supplier_id")
    with pytest.raises(MissingColumnsError, match="suppliers_raw.*lead_time_days"):
        jobs.publish_models(spark, None, "2024-12-31", scratch_dir, feeds="test_feeds", database="test_models")
    spark.sql("drop view test_feeds.suppliers_raw")
    with pytest.raises(AnalysisException, match="suppliers_raw"):
        jobs.publish_models(spark, None, "2024-12-31", scratch_dir, feeds="test_feeds", database="test_models")
