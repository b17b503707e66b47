"""Scorecards and histories that combine marts, dimensions and cleaned feeds.

Facts are reduced to one row per key before they meet another table, and every
fact row counts exactly once, also where the other side has no counterpart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.operators import keep_first
from supplylens.plans import columns as C
from supplylens.plans.marts import TOTAL, inventory_position


def _total(col: str | Column, decimal_type: str = TOTAL) -> Column:
    """Sum that skips NULLs, 0 where nothing is left."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(decimal_type)


def _match_all(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full join on ``keys`` where NULL equals NULL; the keys of either side appear once."""
    renamed = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"__{k}"))
    joined = left.join(renamed, on, "full")
    return joined.withColumns({k: F.coalesce(k, f"__{k}") for k in keys}).drop(*[f"__{k}" for k in keys])


def carrier_scorecard(carriers: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """Actual pickup-to-delivery time of each carrier beside its contracted transit days.

    One row per row of ``carriers``, and one per carrier id that only shipments
    have. ``late_shipments`` is NULL without a positive contract value.
    """
    keys = ["carrier_id", "contracted_transit_days"]
    terms = carriers.select(F.col("carrier_id").alias("__id"), "contracted_transit_days").distinct()
    duration, contract = F.col("fulfillment_duration_days"), F.col("contracted_transit_days")
    measured = (fulfillment.select("carrier_id", "fulfillment_duration_days")
                .join(terms, F.col("carrier_id").eqNullSafe(F.col("__id")), "left")
                .groupBy(*keys).agg(
                    F.count(F.lit(1)).alias("shipments"), F.count(duration).alias("timed_shipments"),
                    F.avg(duration).alias("avg_duration_days"),
                    F.count_if(duration > contract.cast("double")).alias("late_shipments")))
    zero = F.lit(0).cast("long")
    return _match_all(carriers, measured, keys).select(
        "carrier_id", "carrier_name", "service_level", "region", "contracted_transit_days",
        F.coalesce("shipments", zero).alias("shipments"), F.coalesce("timed_shipments", zero).alias("timed_shipments"),
        "avg_duration_days", F.when(contract > 0, F.coalesce("late_shipments", zero)).alias("late_shipments"))


def supplier_scorecard(suppliers: DataFrame, inbound: DataFrame) -> DataFrame:
    """Actual lead time, delivery lag and received quantity of each supplier beside what was promised.

    One row per distinct row of ``suppliers``, and one per supplier id that only
    PO lines have. Quantities and means cover received lines only.
    """
    received = F.col("received_date").isNotNull()
    measured = inbound.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("po_lines"), F.count_if(received).alias("received_lines"),
        F.sum(F.when(received, F.col("ordered_qty"))).alias("ordered_qty"),
        F.sum(F.when(received, F.col("received_qty"))).alias("received_qty"),
        F.avg(F.datediff("received_date", "po_create_date")).alias("avg_lead_days"),
        F.avg(F.when(received, F.col("delivery_lag_days"))).alias("avg_delivery_lag_days"))
    zero = F.lit(0)
    return _match_all(suppliers.distinct(), measured, ["supplier_id"]).select(
        "supplier_id", "supplier_name", "country", "preferred_flag", "lead_time_days",
        *[F.coalesce(c, zero.cast("long")).alias(c) for c in ("po_lines", "received_lines")],
        *[F.coalesce(c, zero).cast(TOTAL).alias(c) for c in ("ordered_qty", "received_qty")],
        "avg_lead_days", "avg_delivery_lag_days")


def current_stock(inventory: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """The latest snapshot per warehouse and product, with weeks of supply and the shortfall against safety stock.

    The snapshot is chosen before demand is attached: demand is one figure per
    product, so it cannot change which snapshot wins.
    """
    latest = keep_first(inventory, ["warehouse_id", "product_sku"], [F.col("snapshot_date").desc_nulls_last()], C.INVENTORY)
    short = F.col("safety_stock_qty") - F.col("available_qty")
    return inventory_position(latest, sales, as_of).select(
        "warehouse_id", "product_sku", "snapshot_date", "on_hand_qty", "allocated_qty", "available_qty",
        "in_transit_qty", "safety_stock_qty", "inventory_status", "weeks_of_supply",
        F.when(short > 0, short).otherwise(F.lit(0)).cast("decimal(19,4)").alias("shortfall_qty"))


def division_sales_history(sales: DataFrame, hierarchy_versions: DataFrame) -> DataFrame:
    """Yearly sales per division, source and currency, by the division in force on each transaction's date.

    ``hierarchy_versions`` holds every hierarchy row, not only the current one.
    A row is in force from its start date to its end date, both included, or
    for good without an end date. Of several the latest start wins, then the
    smallest division. Sales are summed per product and day before the join.
    """
    day = ["product_sku", "transaction_date", "source_type", "currency"]
    daily = sales.groupBy(*day).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("units").alias("units"), F.sum("gross_amount").alias("gross_amount"))
    versions = hierarchy_versions.where("effective_start_date is not null").select(
        F.col("product_sku").alias("__sku"), F.col("effective_start_date").alias("__start"),
        F.col("effective_end_date").alias("__end"), "division").distinct()
    date = F.col("transaction_date")
    in_force = (F.col("product_sku") == F.col("__sku")) & (F.col("__start") <= date) & (
        F.col("__end").isNull() | (F.col("__end") >= date))
    # The smallest pair has the latest start, then the smallest division.
    candidate = F.when(F.col("__start").isNotNull(), F.struct((-F.unix_date("__start")).alias("age"), "division"))
    measures = ["transactions", "units", "gross_amount"]
    placed = daily.join(versions, in_force, "left").groupBy(*day).agg(
        F.min(candidate)["division"].alias("division"), *[F.first(m).alias(m) for m in measures])
    return placed.groupBy("division", F.date_format("transaction_date", "yyyy").alias("year"), "source_type", "currency").agg(
        F.sum("transactions").alias("transactions"), F.sum("units").cast(TOTAL).alias("units"),
        F.sum("gross_amount").cast("decimal(38,8)").alias("gross_amount"))


def marketing_roi(metrics: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return on marketing spend by platform, region and currency; every metric row counts once.

    ``campaigns`` must have one row per ``campaign_id``. Ratios are NULL unless
    their divisor is positive.
    """
    sums = ["spend", "revenue", "clicks", "conversions"]
    per_campaign = metrics.groupBy("campaign_id", "platform", "currency").agg(*[F.sum(c).alias(c) for c in sums])
    totals = (per_campaign.join(campaigns.select("campaign_id", "region"), "campaign_id", "left")
              .groupBy("platform", "region", "currency").agg(*[_total(c).alias(c) for c in sums]))

    def ratio(over: str, under: str) -> Column:
        return F.when(F.col(under) > 0, F.col(over).cast("double") / F.col(under).cast("double"))

    return totals.select("*", ratio("revenue", "spend").alias("roi"), ratio("spend", "clicks").alias("cost_per_click"),
                         ratio("spend", "conversions").alias("cost_per_conversion"))


def order_fulfillment(orders: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """Each order from ordered to shipped units, shipments and deliveries, also where one side is missing."""
    lines = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("ordered_units").alias("ordered_units"),
        F.sum("shipped_units").alias("shipped_units"),
        F.count_if(F.col("ship_date") > F.col("requested_ship_date")).alias("late_lines"))
    shipped = fulfillment.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("shipped_units").alias("shipment_units"),
        F.count("delivered_ts").alias("delivered_shipments"), F.max("delivered_ts").alias("last_delivered_ts"))

    def filled(name: str, kind: str = "long") -> Column:
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return _match_all(lines, shipped, ["order_id"]).select(
        "order_id", filled("order_lines"), filled("ordered_units", TOTAL), filled("shipped_units", TOTAL),
        filled("late_lines"), filled("shipments"), filled("shipment_units", TOTAL), filled("delivered_shipments"),
        "last_delivered_ts")


def changed_versions(versions: DataFrame, table: str, record_id: str, line_id: str | None, date: str) -> DataFrame:
    """Keys of a versioned feed whose kept date differs between choosing by raw text and by parsed date.

    The parsed date follows from the text, so both choices are plain maxima and
    no version is ever joined with another.
    """
    keys = [F.col(record_id).alias("record_id"), (F.col(line_id) if line_id else F.lit(None).cast("string")).alias("line_id")]
    kept = versions.groupBy(*keys).agg(
        F.max(F.struct("version_text", date))[date].alias("text_order_date"), F.max(date).alias("latest_date"))
    return kept.where(~F.col("text_order_date").eqNullSafe(F.col("latest_date"))).select(
        F.lit(table).alias("table_name"), "record_id", "line_id", "text_order_date", "latest_date")
