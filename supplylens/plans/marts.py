"""Operational marts built on the cleaned feeds and dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens import config
from supplylens.operators import (
    combine_rollups,
    elapsed_days,
    enrich,
    event_milestones,
    sum_by_key,
    trailing_daily_rate,
    union_sources,
)
from supplylens.plans import columns as C

AMOUNT = "decimal(37,8)"
TOTAL = "decimal(28,4)"


def commercial_sales(sales_orders: DataFrame, retail_pos: DataFrame) -> DataFrame:
    """Order lines and weekly POS rows appended into one transaction table, tagged by source.

    No filter and no key: cancelled orders count, currencies are not converted,
    and the row count is the sum of both inputs.
    """
    return union_sources({
        "SALES_ORDER": (sales_orders, {
            "transaction_id": "order_id",
            "customer_id": "customer_id",
            "product_sku": "product_sku",
            "transaction_date": "order_date",
            "units": "ordered_units",
            "gross_amount": (F.col("ordered_units") * F.col("unit_price")).cast(AMOUNT),
            "currency": "currency",
        }),
        "POS": (retail_pos, {
            "transaction_id": "retailer_id",
            "customer_id": "retailer_id",
            "product_sku": "product_sku",
            "transaction_date": "week_start_date",
            "units": "pos_units",
            "gross_amount": F.col("pos_sales").cast(AMOUNT),
            "currency": "currency",
        }),
    }).select(*C.COMMERCIAL_SALES)


def inventory_position(
    inventory: DataFrame, sales: DataFrame, as_of: dt.date, days: int = config.TRAILING_DAYS,
) -> DataFrame:
    """Snapshots with the SKU's average daily sales since ``as_of - days`` and weeks of supply.

    One demand figure per SKU serves every warehouse and snapshot date.
    Weeks of supply is NULL unless the daily rate is positive.
    """
    rate = trailing_daily_rate(sales, "product_sku", "transaction_date", "units", as_of, days, out="__rate")
    joined = inventory.join(rate, "product_sku", "left")
    avg = F.coalesce(F.col("__rate"), F.lit(0.0))
    weeks = F.when(avg > 0, F.col("available_qty").cast("double") / avg / F.lit(7.0))
    return joined.select(*C.INVENTORY, avg.alias("avg_daily_sales"), weeks.alias("weeks_of_supply"))


def shipment_fulfillment(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Shipments with first pickup, last delivery and the signed fractional days between them.

    Only event types spelled exactly ``PICKED_UP`` and ``DELIVERED`` count.
    Events are reduced to one row per shipment before the join.
    """
    milestones = event_milestones(events, "shipment_id", {
        "picked_up_ts": (config.PICKUP_EVENT, "min"),
        "delivered_ts": (config.DELIVERY_EVENT, "max"),
    })
    joined = shipments.join(milestones, "shipment_id", "left")
    duration = elapsed_days(F.col("picked_up_ts"), F.col("delivered_ts"), fractional=True)
    return joined.select(*C.SHIPMENTS, "picked_up_ts", "delivered_ts", duration.alias("fulfillment_duration_days"))


def inbound_supply(purchase_orders: DataFrame) -> DataFrame:
    """PO lines with received-minus-ordered variance and delivery lag in whole days."""
    return purchase_orders.select(
        *C.PURCHASE_ORDERS,
        (F.col("received_qty") - F.col("ordered_qty")).alias("qty_variance"),
        F.datediff("received_date", "requested_delivery_date").alias("delivery_lag_days"),
    )


def marketing_performance(metrics: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Daily metrics with campaign attributes, joined on campaign_id only.

    A campaign id with k campaign rows repeats each of its metric rows k times;
    metrics of unknown campaigns appear once with NULL attributes.
    """
    joined = enrich(metrics, campaigns, "campaign_id", list(C.CAMPAIGN_ATTRIBUTES))
    return joined.select(*C.MARKETING_METRICS, *C.CAMPAIGN_ATTRIBUTES)


def marketing_by_sku(metrics: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Marketing spend, clicks and conversions per campaign SKU, as the scorecard defines them.

    The scorecard pairs every campaign row of a SKU with every row of the
    marketing mart for that campaign id, and the mart already repeats each
    metric row once per campaign row, so a campaign sent k times counts k*k
    times in total. The same sums come without building those pairs: each
    campaign row contributes k times its campaign's metric sums. Metrics are
    reduced per campaign first, so a campaign holding most rows is one row
    before any join.
    """
    per_campaign = metrics.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.sum("spend").alias("__spend"), F.sum("clicks").alias("__clicks"),
        F.sum("conversions").alias("__conversions"))
    copies = campaigns.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("__copies"))
    rows = (campaigns.select("campaign_id", "product_sku")
            .join(copies, "campaign_id")
            .join(per_campaign, "campaign_id"))
    k = F.col("__copies")
    return rows.groupBy("product_sku").agg(
        F.sum(F.col("__spend") * k).cast(TOTAL).alias("total_marketing_spend"),
        F.sum(F.col("__clicks") * k).cast(TOTAL).alias("total_marketing_clicks"),
        F.sum(F.col("__conversions") * k).cast(TOTAL).alias("total_marketing_conversions"),
    )


def product_performance(
    products: DataFrame, sales: DataFrame, inventory: DataFrame, shipments: DataFrame, metrics: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """The per-product scorecard: product attributes plus six totals, 0 when a SKU has none.

    ``products`` is the product dimension; ``sales`` the unified sales;
    ``inventory`` the cleaned snapshots (available stock is summed over every
    date and warehouse); ``shipments`` the cleaned shipments; ``metrics`` and
    ``campaigns`` the cleaned marketing tables. Each fact is aggregated to one
    row per SKU before it is joined, so no product row is repeated.
    """
    units = sum_by_key(sales, ["product_sku"], {"total_units_sold": "units"})
    available = sum_by_key(inventory, ["product_sku"], {"total_inventory_available": "available_qty"})
    shipped = sum_by_key(shipments, ["product_sku"], {"total_units_shipped": "shipped_units"})
    marketing = marketing_by_sku(metrics, campaigns)
    out = combine_rollups(products, [units, available, shipped, marketing], "product_sku",
                          C.PERFORMANCE_TOTALS, TOTAL)
    return out.select(*C.DIM_PRODUCTS, *C.PERFORMANCE_TOTALS)
