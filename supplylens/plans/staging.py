"""Cleaning jobs: one typed, standardized table per raw feed.

Each job maps labels through the mapping rules, parses dates and numbers
from text, and (where the table has a grain) keeps one row per key. The
version kept is chosen by the same rule everywhere: a job-specific ordering,
then every output column ascending with NULLs first, so results never depend
on file order or partitioning.

Deduplication runs after the lookups, because a value matched by several
rules yields several rows and the tie-break must see all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens import config
from supplylens.functions import (
    canonical_label,
    clean_amount,
    guarded_number,
    leading_number,
    leading_number_or_zero,
    parse_date,
    parse_timestamp,
    parse_timestamp_date,
    present,
    remove_spaces,
    repair_key_prefix,
    replace_text,
)
from supplylens.operators import (
    MappingRules,
    exclude_records,
    keep_first,
    map_values,
    map_values_flagged,
    map_values_scoped,
)
from supplylens.plans import columns as C

SKU, WAREHOUSE, UOM = "sku_normalization", "warehouse_normalization", "uom"


def clean_taxonomy(raw: DataFrame) -> DataFrame:
    """Active mapping rules (``active_flag`` exactly ``Y``) with trimmed raw and standard values.

    Repeated rules all stay.
    """
    return raw.where(F.col("active_flag") == "Y").select(
        "mapping_type",
        F.trim("raw_value").alias("raw_value"),
        F.trim("standard_value").alias("standard_value"),
        "domain",
        "active_flag",
        "effective_start_date",
    )


def mapping_rules(taxonomy: DataFrame) -> MappingRules:
    """Lookup rules from a cleaned taxonomy table."""
    return MappingRules(taxonomy)


def clean_products(raw: DataFrame, rules: MappingRules) -> DataFrame:
    """Product master: one row per mapped SKU, the version updated on the latest UTC day."""
    df = map_values(raw, rules, "product_sku", SKU, out="__sku")
    df = map_values(df, rules, "unit_of_measure", UOM, out="__uom")
    out = df.select(
        "source_system",
        F.col("__sku").alias("product_sku"),
        replace_text("alt_sku", "-").alias("alt_sku"),
        "product_name",
        remove_spaces("brand_family").alias("brand_family"),
        remove_spaces("franchise").alias("franchise"),
        replace_text("category", *config.CATEGORY_REPAIR).alias("category"),
        "sub_category",
        replace_text("age_grade", *config.AGE_GRADE_REPAIR).alias("age_grade"),
        F.upper("lifecycle_status").alias("lifecycle_status"),
        parse_date("launch_date").alias("launch_date"),
        clean_amount("unit_cost", config.UNKNOWN_COST, 2).alias("unit_cost"),
        F.col("__uom").alias("unit_of_measure"),
        "updated_at",
        parse_timestamp_date("updated_at").alias("__updated_day"),
    )
    return keep_first(out, ["product_sku"], [F.col("__updated_day").desc_nulls_last()], C.PRODUCTS).drop(
        "__updated_day")


def latest_versions(
    versions: DataFrame, keys: Sequence[str], date: str, columns: Sequence[str], rank_on: str = "raw",
) -> DataFrame:
    """One row per ``keys`` from the versions of a feed that carries its raw date text as ``version_text``.

    ``rank_on="raw"`` keeps the greatest raw text (byte order, so ``2024-01-05``
    beats ``02/01/2024``), ``rank_on="clean"`` the latest parsed ``date``. NULL is
    lowest either way, and ties go to the row whose ``columns`` sort smallest.
    """
    if rank_on not in ("raw", "clean"):
        raise ValueError("rank_on must be 'raw' or 'clean'")
    order = F.col("version_text" if rank_on == "raw" else date).desc_nulls_last()
    return keep_first(versions, keys, [order], columns).select(*columns)


def product_hierarchy_versions(raw: DataFrame, rules: MappingRules) -> DataFrame:
    """Every cleaned hierarchy row, with the mapped SKU that versions are grouped by as ``mapped_sku``.

    SKUs without a mapping rule get their prefix repaired after grouping, so
    differently spelled SKUs can both survive.
    """
    df = map_values_flagged(raw, rules, "product_sku", SKU, out="__group", flag="__matched")
    return df.select(
        F.when(F.col("__matched"), F.col("__group")).otherwise(repair_key_prefix("product_sku")).alias("product_sku"),
        parse_date("effective_start_date").alias("effective_start_date"),
        parse_date("effective_end_date").alias("effective_end_date"),
        "division",
        remove_spaces("brand_family_std").alias("brand_family"),
        remove_spaces("franchise_std").alias("franchise"),
        F.col("category_std").alias("category"),
        F.col("sub_category_std").alias("sub_category"),
        F.upper("status_std").alias("lifecycle_status"),
        F.col("__group").alias("mapped_sku"),
        F.col("effective_start_date").alias("version_text"),
    )


def clean_product_hierarchy(raw: DataFrame, rules: MappingRules, rank_on: str = "raw") -> DataFrame:
    """Product hierarchy: one version per mapped SKU, by start date; see :func:`latest_versions`."""
    return latest_versions(product_hierarchy_versions(raw, rules), ["mapped_sku"], "effective_start_date",
                           C.PRODUCT_HIERARCHY, rank_on)


def clean_customers(raw: DataFrame, rules: MappingRules, exclude_first: bool = False) -> DataFrame:
    """Customers: one row per id, the smallest name; then the excluded names are dropped.

    By default the exclusion runs after choosing the row, so an id whose
    first name is excluded (or NULL) disappears. ``exclude_first=True``
    drops excluded raw rows before choosing, so such an id keeps its other row.
    """
    name = F.col("customer_name")
    df = raw
    if exclude_first:
        df = df.where(name.isNull() | ~name.isin(*config.EXCLUDED_CUSTOMER_NAMES))
    df = map_values(df, rules, "channel", "channel", out="__channel")
    df = map_values(df, rules, "region", "region", out="__region")
    df = map_values(df, rules, "country", "country", out="__country")
    out = df.select(
        "customer_id",
        "customer_name",
        F.col("__channel").alias("channel"),
        F.col("__region").alias("region"),
        F.col("__country").alias("country"),
        F.upper(remove_spaces("tier")).alias("tier"),
        "active_flag",
        "parent_customer_id",
    )
    kept = keep_first(out, ["customer_id"], [name.asc_nulls_first()], C.CUSTOMERS)
    if not exclude_first:
        kept = kept.where(name.isNotNull() & ~name.isin(*config.EXCLUDED_CUSTOMER_NAMES))
    return kept


def sales_order_versions(raw: DataFrame, rules: MappingRules) -> DataFrame:
    """Every cleaned version of every order line, before one is chosen.

    Carries the raw order-date text as ``order_date_raw``, which decides
    between versions.
    """
    df = map_values(raw, rules, "product_sku", SKU, out="__sku")
    return df.select(
        "order_id",
        "order_line_id",
        "customer_id",
        F.col("__sku").alias("product_sku"),
        parse_date("order_date").alias("order_date"),
        parse_date("requested_ship_date").alias("requested_ship_date"),
        parse_date("ship_date").alias("ship_date"),
        F.upper("order_status").alias("order_status"),
        guarded_number("ordered_units", "shipped_units").alias("ordered_units"),
        leading_number("shipped_units").alias("shipped_units"),
        leading_number("unit_price").alias("unit_price"),
        F.upper("currency").alias("currency"),
        "cancel_reason",
        F.col("order_date").alias("order_date_raw"),
    )


def latest_order_versions(versions: DataFrame, rank_on: str = "raw") -> DataFrame:
    """One row per (order_id, order_line_id) from :func:`sales_order_versions` output.

    ``rank_on="raw"`` keeps the greatest raw order-date text (byte order, NULL
    lowest); ``rank_on="clean"`` the latest parsed order date. Ties go to the
    row whose outputs sort smallest. The raw date column is kept.
    """
    if rank_on not in ("raw", "clean"):
        raise ValueError("rank_on must be 'raw' or 'clean'")
    order_key = "order_date_raw" if rank_on == "raw" else "order_date"
    return keep_first(versions, ["order_id", "order_line_id"], [F.col(order_key).desc_nulls_last()], C.SALES_ORDERS)


def clean_sales_orders(raw: DataFrame, rules: MappingRules, rank_on: str = "raw") -> DataFrame:
    """Order lines: one row per (order_id, order_line_id); see :func:`latest_order_versions`."""
    return latest_order_versions(sales_order_versions(raw, rules), rank_on).drop("order_date_raw")


def clean_retail_pos(raw: DataFrame, rules: MappingRules) -> DataFrame:
    """Weekly POS: one row per (retailer, mapped SKU, parsed week); negatives are kept."""
    df = map_values(raw, rules, "product_sku", SKU, out="__sku")
    out = df.select(
        "retailer_id",
        parse_date("week_start_date").alias("week_start_date"),
        F.col("__sku").alias("product_sku"),
        leading_number("store_count").alias("store_count"),
        leading_number("pos_units").alias("pos_units"),
        leading_number("pos_sales").alias("pos_sales"),
        leading_number_or_zero("on_hand_units").alias("on_hand_units"),
        leading_number("on_order_units").alias("on_order_units"),
        F.upper("currency").alias("currency"),
        parse_date("feed_date").alias("feed_date"),
    )
    return keep_first(out, ["retailer_id", "product_sku", "week_start_date"], [], C.RETAIL_POS)


def clean_campaigns(raw: DataFrame, rules: MappingRules, dedupe: bool = False) -> DataFrame:
    """Campaigns with a start date; repeated ids stay unless ``dedupe=True``.

    ``dedupe=True`` keeps one row per campaign_id, the one whose outputs sort
    smallest, which stops re-sent campaigns from inflating marketing totals.
    """
    df = raw.where(present("campaign_start_date"))
    df = map_values(df, rules, "product_sku", SKU, out="__sku")
    df = map_values(df, rules, "region", "region", out="__region")
    paid_social = (F.col("channel") == config.SOCIAL_CHANNEL) & (leading_number("budget") > 0)
    out = df.select(
        "campaign_id",
        "campaign_name",
        remove_spaces("platform").alias("platform"),
        parse_date("campaign_start_date").alias("campaign_start_date"),
        parse_date("campaign_end_date").alias("campaign_end_date"),
        F.col("__sku").alias("product_sku"),
        F.when(paid_social, F.lit(config.PAID_SOCIAL_CHANNEL)).otherwise(F.col("channel")).alias("channel"),
        F.col("__region").alias("region"),
        "objective",
        guarded_number("budget", 0).alias("budget"),
        F.upper("currency").alias("currency"),
        replace_text("taxonomy_code", *config.TAXONOMY_CODE_REPAIR).alias("taxonomy_code"),
    )
    return keep_first(out, ["campaign_id"], [], C.CAMPAIGNS) if dedupe else out


def clean_marketing_metrics(raw: DataFrame) -> DataFrame:
    """Daily campaign metrics with a date present; unparseable dates stay as NULL, repeats stay."""
    return raw.where(present("performance_date")).select(
        parse_date("performance_date").alias("performance_date"),
        "campaign_id",
        remove_spaces("platform").alias("platform"),
        leading_number("impressions").alias("impressions"),
        leading_number("clicks").alias("clicks"),
        leading_number_or_zero("video_views").alias("video_views"),
        leading_number("spend").alias("spend"),
        leading_number("conversions").alias("conversions"),
        leading_number("revenue").alias("revenue"),
        F.upper("currency").alias("currency"),
    )


def clean_inventory(raw: DataFrame, rules: MappingRules) -> DataFrame:
    """Inventory snapshots: one row per raw (date, warehouse, SKU) text triple.

    Grouping is on the raw text, so aliases of one warehouse stay separate rows.
    """
    df = map_values(raw, rules, "warehouse_id", WAREHOUSE, out="__wh")
    df = map_values(df, rules, "product_sku", SKU, out="__sku")
    df = map_values(df, rules, "unit_of_measure", UOM, out="__uom")
    out = df.select(
        parse_date("snapshot_date").alias("snapshot_date"),
        F.col("__wh").alias("warehouse_id"),
        F.col("__sku").alias("product_sku"),
        *[leading_number_or_zero(c).alias(c) for c in
          ("on_hand_qty", "allocated_qty", "available_qty", "in_transit_qty", "safety_stock_qty")],
        F.col("__uom").alias("unit_of_measure"),
        canonical_label("inventory_status", config.AVAILABLE_STATUS).alias("inventory_status"),
        F.col("snapshot_date").alias("__date_raw"),
        F.col("warehouse_id").alias("__wh_raw"),
        F.col("product_sku").alias("__sku_raw"),
    )
    keys = ["__date_raw", "__wh_raw", "__sku_raw"]
    return keep_first(out, keys, [], C.INVENTORY).drop(*keys)


def purchase_order_versions(raw: DataFrame, rules: MappingRules) -> DataFrame:
    """Every cleaned version of every PO line, before one is chosen."""
    df = map_values(raw, rules, "product_sku", SKU, out="__sku")
    df = map_values(df, rules, "warehouse_id", WAREHOUSE, out="__wh")
    df = map_values_scoped(df, rules, "po_status", "status", "supply_chain", out="__status")
    return df.select(
        "po_id",
        "po_line_id",
        "supplier_id",
        F.col("__sku").alias("product_sku"),
        F.col("__wh").alias("warehouse_id"),
        parse_date("po_create_date").alias("po_create_date"),
        parse_date("requested_delivery_date").alias("requested_delivery_date"),
        parse_date("received_date").alias("received_date"),
        F.col("__status").alias("po_status"),
        leading_number("ordered_qty").alias("ordered_qty"),
        leading_number("received_qty").alias("received_qty"),
        leading_number("unit_cost").alias("unit_cost"),
        F.upper("currency").alias("currency"),
        F.col("po_create_date").alias("version_text"),
    )


def clean_purchase_orders(raw: DataFrame, rules: MappingRules, rank_on: str = "raw") -> DataFrame:
    """PO lines: one version per (po_id, po_line_id), by create date; see :func:`latest_versions`."""
    return latest_versions(purchase_order_versions(raw, rules), ["po_id", "po_line_id"], "po_create_date",
                           C.PURCHASE_ORDERS, rank_on)


def shipment_versions(raw: DataFrame, rules: MappingRules) -> DataFrame:
    """Every cleaned version of every shipment, before one is chosen."""
    df = map_values(raw, rules, "product_sku", SKU, out="__sku")
    df = map_values(df, rules, "warehouse_id", WAREHOUSE, out="__wh")
    return df.select(
        "shipment_id",
        "order_id",
        "customer_id",
        F.col("__sku").alias("product_sku"),
        F.col("__wh").alias("warehouse_id"),
        "carrier_id",
        parse_date("ship_date").alias("ship_date"),
        parse_date("delivery_date").alias("delivery_date"),
        canonical_label("shipment_status", config.DELIVERED_STATUS).alias("shipment_status"),
        leading_number("shipped_units").alias("shipped_units"),
        leading_number("freight_cost").alias("freight_cost"),
        F.upper("currency").alias("currency"),
        "tracking_number",
        F.col("ship_date").alias("version_text"),
    )


def clean_shipments(raw: DataFrame, rules: MappingRules, rank_on: str = "raw") -> DataFrame:
    """Shipments: one version per shipment_id, by ship date; see :func:`latest_versions`."""
    return latest_versions(shipment_versions(raw, rules), ["shipment_id"], "ship_date", C.SHIPMENTS, rank_on)


def clean_shipment_events(raw: DataFrame) -> DataFrame:
    """The shipment event log with parsed UTC timestamps; every row kept, types as given."""
    return raw.select(
        "shipment_id",
        parse_timestamp("event_timestamp").alias("event_timestamp"),
        "event_type",
        "event_location",
        "event_status",
    )


# Partner feeds.

def clean_warehouses(raw: DataFrame, rules: MappingRules) -> DataFrame:
    """Warehouse locations with the country mapped; the excluded warehouse ids are dropped.

    Ids and regions are not mapped. Not deduplicated.
    """
    df = exclude_records(raw, config.EXCLUDED_WAREHOUSES)
    df = map_values(df, rules, "country", "country", out="__country")
    return df.select(*[F.col("__country").alias(c) if c == "country" else c for c in C.WAREHOUSES])


def clean_suppliers(raw: DataFrame, rules: MappingRules) -> DataFrame:
    """Suppliers with the country mapped and lead time parsed; the excluded records are dropped."""
    df = exclude_records(raw, config.EXCLUDED_SUPPLIERS)
    df = map_values(df, rules, "country", "country", out="__country")
    return df.select(
        "supplier_id",
        "supplier_name",
        "supplier_region",
        F.col("__country").alias("country"),
        "preferred_flag",
        leading_number("lead_time_days").alias("lead_time_days"),
        "active_flag",
    )


def clean_carriers(raw: DataFrame) -> DataFrame:
    """Carriers with contracted transit days parsed; the excluded records are dropped.

    Computes no performance metric. Not deduplicated.
    """
    df = exclude_records(raw, config.EXCLUDED_CARRIERS)
    return df.select(
        *[leading_number(c).alias(c) if c == "contracted_transit_days" else c for c in C.CARRIERS])
