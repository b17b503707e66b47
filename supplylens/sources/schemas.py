"""Declared columns of the raw feeds. Every raw column is nullable text.

The twelve feeds in ``RAW_TABLES`` make up a source folder. The partner feeds
(warehouse locations, suppliers, carriers) are declared too, so their
cleaning jobs can read them, but a source folder need not hold them.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "taxonomy_lookup_raw": (
        "mapping_type", "raw_value", "standard_value", "domain", "active_flag", "effective_start_date",
    ),
    "products_raw": (
        "source_system", "product_sku", "alt_sku", "product_name", "brand_family", "franchise",
        "category", "sub_category", "age_grade", "lifecycle_status", "launch_date", "unit_cost",
        "unit_of_measure", "updated_at",
    ),
    "product_hierarchy_raw": (
        "product_sku", "effective_start_date", "effective_end_date", "division", "brand_family_std",
        "franchise_std", "category_std", "sub_category_std", "status_std",
    ),
    "customers_raw": (
        "customer_id", "customer_name", "channel", "region", "country", "tier", "active_flag",
        "parent_customer_id",
    ),
    "sales_orders_raw": (
        "order_id", "order_line_id", "customer_id", "product_sku", "order_date", "requested_ship_date",
        "ship_date", "order_status", "ordered_units", "shipped_units", "unit_price", "currency",
        "cancel_reason",
    ),
    "retail_pos_raw": (
        "retailer_id", "week_start_date", "product_sku", "store_count", "pos_units", "pos_sales",
        "on_hand_units", "on_order_units", "currency", "feed_date",
    ),
    "marketing_campaigns_raw": (
        "campaign_id", "campaign_name", "platform", "campaign_start_date", "campaign_end_date",
        "product_sku", "channel", "region", "objective", "budget", "currency", "taxonomy_code",
    ),
    "marketing_performance_raw": (
        "performance_date", "campaign_id", "platform", "impressions", "clicks", "video_views", "spend",
        "conversions", "revenue", "currency",
    ),
    "inventory_snapshots_raw": (
        "snapshot_date", "warehouse_id", "product_sku", "on_hand_qty", "allocated_qty", "available_qty",
        "in_transit_qty", "safety_stock_qty", "unit_of_measure", "inventory_status",
    ),
    "purchase_orders_raw": (
        "po_id", "po_line_id", "supplier_id", "product_sku", "warehouse_id", "po_create_date",
        "requested_delivery_date", "received_date", "po_status", "ordered_qty", "received_qty",
        "unit_cost", "currency",
    ),
    "shipments_raw": (
        "shipment_id", "order_id", "customer_id", "product_sku", "warehouse_id", "carrier_id", "ship_date",
        "delivery_date", "shipment_status", "shipped_units", "freight_cost", "currency", "tracking_number",
    ),
    "shipment_events_raw": (
        "shipment_id", "event_timestamp", "event_type", "event_location", "event_status",
    ),
    "warehouse_locations_raw": (
        "warehouse_id", "warehouse_name", "warehouse_type", "region", "country", "timezone", "active_flag",
    ),
    "suppliers_raw": (
        "supplier_id", "supplier_name", "supplier_region", "country", "preferred_flag", "lead_time_days",
        "active_flag",
    ),
    "carrier_performance_raw": (
        "carrier_id", "carrier_name", "service_level", "region", "contracted_transit_days", "active_flag",
    ),
}

PARTNER_TABLES: tuple[str, ...] = ("warehouse_locations_raw", "suppliers_raw", "carrier_performance_raw")
RAW_TABLES: tuple[str, ...] = tuple(t for t in RAW_COLUMNS if t not in PARTNER_TABLES)


def raw_schema(table: str) -> T.StructType:
    """The declared all-text schema of one raw feed."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])
