"""Runnable jobs: one function per table, check, report and build step.

Every job takes a Spark session and the folder that holds the raw feeds
(``<source_dir>/<feed>.parquet``) and returns a DataFrame. Table, check and
report jobs are lazy; build jobs write their tables (replacing earlier
contents) and return a small summary read back from what they wrote.

Build jobs write under ``location`` when given; otherwise under the
session's ``spark.checkpoint.dir`` (shared storage on a cluster), in a folder
of their source; a local session falls back to the SQL warehouse folder. Jobs that depend on the reporting date
take ``as_of``; it defaults to today's UTC date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.plans import checks, demand, flows, labels, quality, reports, scorecards, staging
from supplylens.plans.model import DIMENSION_TABLES, MART_TABLES, PARTNER_TABLES, STAGING_TABLES, SupplyChainModel
from supplylens.sources import RAW_COLUMNS
from supplylens.sources import load_raw_tables as _load_raw
from supplylens.sources import raw_row_counts, register_feeds, storage_root, table_path, write_table

AsOf = dt.date | str | None


def _model(spark: SparkSession, source_dir: str, as_of: AsOf = None, **options) -> SupplyChainModel:
    return SupplyChainModel(spark, source_dir, as_of, **options)


def written_row_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """One row per written table: table_name and row_count, counted from the written files."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Sources.

def load_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the twelve raw feeds with their declared all-text schemas and count rows per feed.

    Fails, naming the table, when a feed lacks a declared column.
    """
    return raw_row_counts(_load_raw(spark, source_dir))


# Cleaned feeds.

def clean_taxonomy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active mapping rules with trimmed raw and standard values."""
    return _model(spark, source_dir).table("taxonomy")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product master, one row per mapped SKU (latest update day)."""
    return _model(spark, source_dir).table("products")


def clean_product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product hierarchy, the greatest raw start date per mapped SKU."""
    return _model(spark, source_dir).table("product_hierarchy")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, one row per id, excluded names dropped after choosing."""
    return _model(spark, source_dir).table("customers")


def clean_customers_exclude_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with excluded names dropped before choosing, so their ids keep another row."""
    return _model(spark, source_dir, customers_exclude_first=True).table("customers")


def clean_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, one version per line by greatest raw order-date text."""
    return _model(spark, source_dir).table("sales_orders")


def clean_sales_orders_by_parsed_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, one version per line by latest parsed order date."""
    return _model(spark, source_dir, orders_rank_on="clean").table("sales_orders")


def clean_retail_pos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly POS, one row per retailer, mapped SKU and week."""
    return _model(spark, source_dir).table("retail_pos")


def clean_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns with a start date; repeated ids kept."""
    return _model(spark, source_dir).table("campaigns")


def clean_marketing_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed daily campaign metrics; rows without a date dropped, repeats kept."""
    return _model(spark, source_dir).table("marketing_metrics")


def clean_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory snapshots, one row per raw snapshot key."""
    return _model(spark, source_dir).table("inventory")


def clean_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """PO lines, one version per line by greatest raw create-date text."""
    return _model(spark, source_dir).table("purchase_orders")


def clean_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, one version per shipment by greatest raw ship-date text."""
    return _model(spark, source_dir).table("shipments")


def clean_shipment_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shipment event log with parsed UTC timestamps."""
    return _model(spark, source_dir).table("shipment_events")


# Dimensions.

def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: products with their hierarchy division."""
    return _model(spark, source_dir).table("dim_products")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension."""
    return _model(spark, source_dir).table("dim_customers")


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar covering every day spanned by order dates and POS weeks."""
    return _model(spark, source_dir).table("dim_dates")


# Marts.

def commercial_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and POS rows in one transaction table."""
    return _model(spark, source_dir).table("commercial_sales")


def inventory_position(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Snapshots with trailing 30-day average daily sales and weeks of supply at ``as_of``."""
    return _model(spark, source_dir, as_of).table("inventory_position")


def shipment_fulfillment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments with first pickup, last delivery and fulfillment days."""
    return _model(spark, source_dir).table("shipment_fulfillment")


def inbound_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """PO lines with quantity variance and delivery lag."""
    return _model(spark, source_dir).table("inbound_supply")


def marketing_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily metrics enriched with campaign attributes."""
    return _model(spark, source_dir).table("marketing_performance")


def product_performance(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The per-product scorecard."""
    return _model(spark, source_dir, as_of).table("product_performance")


def product_performance_dedup_campaigns(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The scorecard counting each campaign id once."""
    return _model(spark, source_dir, as_of, dedupe_campaigns=True).table("product_performance")


# Checks on cleaned feeds.

def check_inventory_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_inventory_balance(_model(spark, source_dir).table("inventory"))


def check_inventory_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_inventory_negatives(_model(spark, source_dir).table("inventory"))


def check_campaign_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_campaign_dates(_model(spark, source_dir).table("campaigns"))


def check_marketing_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_marketing_funnel(_model(spark, source_dir).table("marketing_metrics"))


def check_pos_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_pos_negatives(_model(spark, source_dir).table("retail_pos"))


def check_po_receipt_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_po_receipt_order(_model(spark, source_dir).table("purchase_orders"))


def check_ship_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_ship_lag(_model(spark, source_dir).table("sales_orders"))


def check_milestone_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_milestone_timestamps(_model(spark, source_dir).table("shipment_events"))


def check_event_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_event_sequence(_model(spark, source_dir).table("shipment_events"))


def check_tracking_number(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_tracking_number(_model(spark, source_dir).table("shipments"))


def check_pos_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_pos_grain(_model(spark, source_dir).table("retail_pos"))


def check_marketing_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_marketing_grain(_model(spark, source_dir).table("marketing_metrics"))


# Checks on marts.

def check_negative_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_negative_gross(_model(spark, source_dir).table("commercial_sales"))


def check_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return checks.check_orphan_sales(m.table("commercial_sales"), m.table("dim_products"))


def check_negative_available(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return checks.check_negative_available(_model(spark, source_dir, as_of).table("inventory_position"))


def check_supply_outliers(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return checks.check_supply_outliers(_model(spark, source_dir, as_of).table("inventory_position"))


def check_spend_click_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_spend_click_mismatch(_model(spark, source_dir).table("marketing_performance"))


def check_roi_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_roi_outliers(_model(spark, source_dir).table("marketing_performance"))


def check_over_receipt(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_over_receipt(_model(spark, source_dir).table("inbound_supply"))


def check_inbound_receipt_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_inbound_receipt_order(_model(spark, source_dir).table("inbound_supply"))


def check_product_coverage(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    m = _model(spark, source_dir, as_of)
    return checks.check_product_coverage(
        m.table("product_performance"), m.table("commercial_sales"), m.table("inventory_position"))


def check_slow_fulfillment(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_slow_fulfillment(_model(spark, source_dir).table("shipment_fulfillment"))


def check_negative_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_negative_duration(_model(spark, source_dir).table("shipment_fulfillment"))


def check_not_null_keys(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_not_null_keys(_model(spark, source_dir, as_of))


def check_unique_keys(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_unique_keys(_model(spark, source_dir, as_of))


def sample_failures(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A sorted sample of the negative-gross check's violations."""
    return reports.sample_failures(check_negative_gross(spark, source_dir), n)


# Reports.

def top_products(spark: SparkSession, source_dir: str, n: int = 10, as_of: AsOf = None) -> DataFrame:
    return reports.top_products(_model(spark, source_dir, as_of).table("product_performance"), n)


def campaign_leaders(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.campaign_leaders(reports.campaign_totals(m.table("marketing_metrics"), m.table("campaigns")), n)


def spend_vs_sales(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.spend_vs_sales(_model(spark, source_dir, as_of).table("product_performance"))


def top_skus_by_units(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return reports.top_skus_by_units(_model(spark, source_dir).table("commercial_sales"), n)


def weekly_sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_sales_calendar(_model(spark, source_dir).table("commercial_sales"))


# Partner feeds, which a source folder may lack.

def clean_warehouses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse locations with standard country names, without the excluded warehouse."""
    return _model(spark, source_dir).table("warehouses")


def clean_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers with standard country names and lead times as numbers, without the excluded supplier."""
    return _model(spark, source_dir).table("suppliers")


def clean_carriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers with contracted transit days as numbers, without the excluded carrier."""
    return _model(spark, source_dir).table("carriers")


def dim_warehouses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).table("dim_warehouses")


def dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).table("dim_suppliers")


def dim_carriers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).table("dim_carriers")


# Scorecards and histories.

def carrier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's actual pickup-to-delivery time beside its contracted transit days."""
    m = _model(spark, source_dir)
    return scorecards.carrier_scorecard(m.table("dim_carriers"), m.table("shipment_fulfillment"))


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each supplier's actual lead time, lag and received quantity beside what was promised and ordered."""
    m = _model(spark, source_dir)
    return scorecards.supplier_scorecard(m.table("dim_suppliers"), m.table("inbound_supply"))


def current_stock(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest stock per warehouse and product, with weeks of supply and the shortfall against safety stock."""
    m = _model(spark, source_dir, as_of)
    return scorecards.current_stock(m.table("inventory"), m.table("commercial_sales"), m.as_of)


def division_sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per product division, by the division in force on each transaction's date."""
    m = _model(spark, source_dir)
    versions = staging.product_hierarchy_versions(m.raw("product_hierarchy_raw"), m.rules)
    return scorecards.division_sales_history(m.table("commercial_sales"), versions)


def marketing_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return on marketing spend by platform, region and currency, counting each campaign once."""
    m = _model(spark, source_dir, dedupe_campaigns=True)
    return scorecards.marketing_roi(m.table("marketing_metrics"), m.table("campaigns"))


def order_fulfillment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales order from ordered units through shipped units to shipments and deliveries."""
    m = _model(spark, source_dir)
    return scorecards.order_fulfillment(m.table("sales_orders"), m.table("shipment_fulfillment"))


# Flows of stock, demand and money.

def rolling_weeks_of_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshots with weeks of supply from the sales of the 30 days before each snapshot's own date."""
    m = _model(spark, source_dir)
    return flows.rolling_weeks_of_supply(m.table("inventory"), m.table("commercial_sales"))


def stock_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """How receipts and shipments moved stock from each snapshot to the next, and what they leave unexplained."""
    m = _model(spark, source_dir)
    return flows.stock_ledger(m.table("inventory"), m.table("purchase_orders"), m.table("shipments"))


def fifo_cost_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped order lines with the cost of the purchase order lines that their units came from, first in, first out."""
    m = _model(spark, source_dir)
    return flows.fifo_cost_of_sales(m.table("sales_orders"), m.table("purchase_orders"))


def reorder_plan(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Units of each product to reorder, from stock, open orders, recent sales and actual lead time."""
    m = _model(spark, source_dir, as_of)
    stock = scorecards.current_stock(m.table("inventory"), m.table("commercial_sales"), m.as_of)
    return flows.reorder_plan(stock, m.table("inbound_supply"), m.table("commercial_sales"), m.as_of)


def parent_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by ultimate parent customer and currency."""
    m = _model(spark, source_dir)
    return flows.parent_customer_sales(m.table("commercial_sales"), m.table("customers"))


def learn_outlier_limits(spark: SparkSession, source_dir: str, as_of: AsOf = None, low: float = 0.01, high: float = 0.99,
                         error: float = 0.001) -> DataFrame:
    """Outlier limits of weeks of supply, marketing return and fulfillment time, learned per warehouse, platform and carrier."""
    m = _model(spark, source_dir, as_of)
    return flows.learn_outlier_limits(m.table("inventory_position"), m.table("marketing_performance"), m.table("shipment_fulfillment"),
                                      low, high, error)


def suggest_taxonomy_rules(spark: SparkSession, source_dir: str, max_distance: int = 2) -> DataFrame:
    """Raw labels that no mapping rule covers, with the nearest standard values as suggested rules."""
    m = _model(spark, source_dir)
    feeds = {feed: m.raw(feed) for columns in labels.MAPPED_COLUMNS.values() for feed, _ in columns}
    return labels.suggest_taxonomy_rules(feeds, m.table("taxonomy"), max_distance)


# Demand.

def forecast_demand(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Weekly unit sales expected of each product, by exponential smoothing fitted to its history."""
    m = _model(spark, source_dir, as_of)
    return demand.forecast_demand(m.table("commercial_sales"), m.as_of)


def campaign_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit sales of each campaign's product during its flight against as many days before."""
    m = _model(spark, source_dir, dedupe_campaigns=True)
    return demand.campaign_uplift(m.table("campaigns"), m.table("commercial_sales"), m.table("marketing_metrics"))


def products_bought_together(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Products that customers order together more often than chance would have it."""
    return demand.products_bought_together(_model(spark, source_dir).table("sales_orders"), min_orders)


# Builds.

def build_staging_tables(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Write the twelve cleaned feeds (replacing old contents) and count their rows."""
    model = _model(spark, source_dir)
    return written_row_counts(spark, model.materialize(STAGING_TABLES, storage_root(spark, location, source_dir)))


def build_dimensions(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Write the product, customer and date dimensions and count their rows."""
    model = _model(spark, source_dir)
    return written_row_counts(spark, model.materialize(DIMENSION_TABLES, storage_root(spark, location, source_dir)))


# Cleaned feeds that more than one mart reads.
_SHARED_BY_MARTS = ("taxonomy", "sales_orders", "retail_pos", "inventory", "shipments", "campaigns",
                    "marketing_metrics")


def build_marts(spark: SparkSession, source_dir: str, as_of: AsOf = None, location: str | None = None) -> DataFrame:
    """Write the six marts with one ``as_of`` for the run and count their rows.

    Cleaned feeds that several marts read are written once to a work folder
    first, and each mart is written before the next one reads it, so no
    cleaning runs twice and every mart starts from files.
    """
    root = storage_root(spark, location, source_dir)
    model = _model(spark, source_dir, as_of)
    model.materialize(_SHARED_BY_MARTS, table_path(root, "work/marts"))
    return written_row_counts(spark, model.materialize(MART_TABLES, root))


def _write_quality_report(model: SupplyChainModel, root: str) -> str:
    path = table_path(root, "quality_report")
    write_table(quality.quality_report(model), path)
    return path


def quality_report(spark: SparkSession, source_dir: str, as_of: AsOf = None, location: str | None = None) -> DataFrame:
    """Run every check, write the summary table and return it read back.

    The tables the checks read are written to a work folder first, so every
    check starts from files and all checks run in one job.
    """
    root = storage_root(spark, location, source_dir)
    model = _model(spark, source_dir, as_of)
    model.materialize(STAGING_TABLES + DIMENSION_TABLES + MART_TABLES, table_path(root, "work/quality_report"))
    return spark.read.parquet(_write_quality_report(model, root))


def refresh_all(spark: SparkSession, source_dir: str, as_of: AsOf = None, location: str | None = None) -> DataFrame:
    """Full refresh: validate the raw feeds, write staging, dimensions and marts, then the quality report.

    Each layer is written before the next reads it, so later layers and the
    checks start from files. Checks only warn. Everything is replaced on a
    rerun, so rerunning after a failure gives the same result. Returns the
    row count of every written table (22 rows).
    """
    root = storage_root(spark, location, source_dir)
    model = _model(spark, source_dir, as_of)
    # Reading every feed checks its declared columns before anything is written.
    _load_raw(spark, source_dir)
    paths = {}
    paths.update(model.materialize(STAGING_TABLES, root))
    paths.update(model.materialize(DIMENSION_TABLES, root))
    paths.update(model.materialize(MART_TABLES, root))
    paths["quality_report"] = _write_quality_report(model, root)
    return written_row_counts(spark, paths)


def publish_product_performance(
    spark: SparkSession, source_dir: str, location: str | None = None, as_of: AsOf = None,
) -> DataFrame:
    """Write the scorecard as Parquet to ``location`` (replacing old contents) and read it back."""
    path = location or table_path(storage_root(spark, source=source_dir), "published/product_performance")
    write_table(_model(spark, source_dir, as_of).table("product_performance"), path)
    return spark.read.parquet(path)


def collect_failures(spark: SparkSession, source_dir: str, as_of: AsOf = None, location: str | None = None) -> DataFrame:
    """Write every violating row of every business-rule check as one table and return it read back.

    The tables that the checks read are written to a work folder first, as in
    :func:`quality_report`.
    """
    root = storage_root(spark, location, source_dir)
    model = _model(spark, source_dir, as_of)
    model.materialize(STAGING_TABLES + DIMENSION_TABLES + MART_TABLES, table_path(root, "work/failed_records"))
    path = table_path(root, "failed_records")
    write_table(quality.failed_records(model), path)
    return spark.read.parquet(path)


def repair_feed_versions(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Write purchase orders, shipments and hierarchy with the latest version by parsed date.

    Returns the keys whose kept date differs from choosing by raw date text.
    """
    root = table_path(storage_root(spark, location, source_dir), "repaired")
    m = _model(spark, source_dir)
    orders, shipments, hierarchy = (m.raw(n) for n in ("purchase_orders_raw", "shipments_raw", "product_hierarchy_raw"))
    write_table(staging.clean_purchase_orders(orders, m.rules, "clean"), table_path(root, "purchase_orders"))
    write_table(staging.clean_shipments(shipments, m.rules, "clean"), table_path(root, "shipments"))
    write_table(staging.clean_product_hierarchy(hierarchy, m.rules, "clean"), table_path(root, "product_hierarchy"))
    changed = scorecards.changed_versions
    return (changed(staging.purchase_order_versions(orders, m.rules), "purchase_orders", "po_id", "po_line_id", "po_create_date")
            .unionByName(changed(staging.shipment_versions(shipments, m.rules), "shipments", "shipment_id", None, "ship_date"))
            .unionByName(changed(staging.product_hierarchy_versions(hierarchy, m.rules), "product_hierarchy", "mapped_sku",
                                 None, "effective_start_date")))


def publish_models(
    spark: SparkSession, source_dir: str | None = None, as_of: AsOf = None, location: str | None = None,
    feeds: str = "raw_feeds", database: str | None = None,
) -> DataFrame:
    """Make every cleaned feed, dimension and mart selectable by name in SQL, and count their rows.

    The fifteen feeds are read as tables of the database ``feeds``; those of a
    ``source_dir`` are registered there first. Results are written as Parquet and
    become views of ``database`` (default: the current one), which a rerun replaces.
    """
    if source_dir:
        register_feeds(spark, source_dir, feeds)
    database = database or spark.catalog.currentDatabase()
    model = _model(spark, None, as_of, database=feeds)
    for name in RAW_COLUMNS:  # a missing table or column fails before anything is written
        model.raw(name)
    root = table_path(storage_root(spark, location, source_dir or feeds), "models")
    paths = model.materialize(STAGING_TABLES + DIMENSION_TABLES + PARTNER_TABLES + MART_TABLES, root)
    spark.sql(f"create database if not exists `{database}`")
    for name, path in paths.items():
        spark.sql(f"create or replace view `{database}`.`{name}` as select * from parquet.`{path}`")
    return written_row_counts(spark, paths).withColumnRenamed("table_name", "model_name")
