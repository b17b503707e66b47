"""Output columns of every cleaned table, dimension and mart, in order."""

from __future__ import annotations

TAXONOMY = ("mapping_type", "raw_value", "standard_value", "domain", "active_flag", "effective_start_date")
PRODUCTS = (
    "source_system", "product_sku", "alt_sku", "product_name", "brand_family", "franchise", "category",
    "sub_category", "age_grade", "lifecycle_status", "launch_date", "unit_cost", "unit_of_measure", "updated_at",
)
PRODUCT_HIERARCHY = (
    "product_sku", "effective_start_date", "effective_end_date", "division", "brand_family", "franchise",
    "category", "sub_category", "lifecycle_status",
)
CUSTOMERS = (
    "customer_id", "customer_name", "channel", "region", "country", "tier", "active_flag", "parent_customer_id",
)
SALES_ORDERS = (
    "order_id", "order_line_id", "customer_id", "product_sku", "order_date", "requested_ship_date", "ship_date",
    "order_status", "ordered_units", "shipped_units", "unit_price", "currency", "cancel_reason",
)
RETAIL_POS = (
    "retailer_id", "week_start_date", "product_sku", "store_count", "pos_units", "pos_sales", "on_hand_units",
    "on_order_units", "currency", "feed_date",
)
CAMPAIGNS = (
    "campaign_id", "campaign_name", "platform", "campaign_start_date", "campaign_end_date", "product_sku",
    "channel", "region", "objective", "budget", "currency", "taxonomy_code",
)
MARKETING_METRICS = (
    "performance_date", "campaign_id", "platform", "impressions", "clicks", "video_views", "spend",
    "conversions", "revenue", "currency",
)
INVENTORY = (
    "snapshot_date", "warehouse_id", "product_sku", "on_hand_qty", "allocated_qty", "available_qty",
    "in_transit_qty", "safety_stock_qty", "unit_of_measure", "inventory_status",
)
PURCHASE_ORDERS = (
    "po_id", "po_line_id", "supplier_id", "product_sku", "warehouse_id", "po_create_date",
    "requested_delivery_date", "received_date", "po_status", "ordered_qty", "received_qty", "unit_cost", "currency",
)
SHIPMENTS = (
    "shipment_id", "order_id", "customer_id", "product_sku", "warehouse_id", "carrier_id", "ship_date",
    "delivery_date", "shipment_status", "shipped_units", "freight_cost", "currency", "tracking_number",
)
SHIPMENT_EVENTS = ("shipment_id", "event_timestamp", "event_type", "event_location", "event_status")
WAREHOUSES = ("warehouse_id", "warehouse_name", "warehouse_type", "region", "country", "timezone", "active_flag")
SUPPLIERS = (
    "supplier_id", "supplier_name", "supplier_region", "country", "preferred_flag", "lead_time_days", "active_flag",
)
CARRIERS = ("carrier_id", "carrier_name", "service_level", "region", "contracted_transit_days", "active_flag")

DIM_PRODUCTS = (
    "product_sku", "product_name", "brand_family", "franchise", "category", "sub_category", "age_grade",
    "division", "lifecycle_status", "unit_cost",
)
DIM_DATES = ("date_key", "full_date", "year", "month", "week_of_year", "day_of_week")

COMMERCIAL_SALES = (
    "transaction_id", "source_type", "customer_id", "product_sku", "transaction_date", "units", "gross_amount",
    "currency",
)
PERFORMANCE_TOTALS = (
    "total_units_sold", "total_inventory_available", "total_units_shipped", "total_marketing_spend",
    "total_marketing_clicks", "total_marketing_conversions",
)
CAMPAIGN_ATTRIBUTES = ("campaign_name", "product_sku", "channel", "region", "objective", "budget")
