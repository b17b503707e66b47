"""How stock, demand and money move over time: rolling supply, ledger, cost of sales, reorders, parent customers, limits.

Facts are summed by product and day before any window, so a product that holds a
large share of all rows has no more rows there than there are days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens import config
from supplylens.operators import trailing_daily_rate
from supplylens.operators.hierarchy import ultimate_parents
from supplylens.operators.queues import match_queues, queue_positions
from supplylens.plans import columns as C
from supplylens.plans.marts import AMOUNT, TOTAL
from supplylens.sources import cut_lineage


def rolling_weeks_of_supply(inventory: DataFrame, sales: DataFrame, days: int = config.TRAILING_DAYS) -> DataFrame:
    """Snapshots with average daily sales over the ``days`` days before their own date, and weeks of supply.

    Sales on or after a snapshot's date never count for it. One demand figure per
    SKU and date serves every warehouse.
    """
    key = ["product_sku", "snapshot_date"]
    dated = inventory.where("product_sku is not null and snapshot_date is not null")
    timeline = (sales.where("product_sku is not null and transaction_date is not null")
                .select("product_sku", F.col("transaction_date").alias("snapshot_date"), "units", F.lit(False).alias("__asked"))
                .unionByName(dated.select(*key, F.lit(None).cast("decimal(18,4)").alias("units"), F.lit(True).alias("__asked")))
                .groupBy(*key).agg(F.sum("units").alias("__units"), F.max("__asked").alias("__asked")))
    before = Window.partitionBy("product_sku").orderBy(F.unix_date("snapshot_date")).rangeBetween(-days, -1)
    rate = timeline.withColumn("__rate", F.sum("__units").over(before).cast("double") / float(days)).where("__asked").select(*key, "__rate")
    average = F.coalesce("__rate", F.lit(0.0))
    weeks = F.when(average > 0, F.col("available_qty").cast("double") / average / 7.0)
    return inventory.join(rate, key, "left").select(*C.INVENTORY, average.alias("avg_daily_sales"), weeks.alias("weeks_of_supply"))


def stock_ledger(inventory: DataFrame, purchase_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """How stock moved from each snapshot to the next, and the difference that receipts and shipments leave unexplained.

    Movements count from the day after a snapshot to the day of the next one.
    Repeated snapshots of one day count once, with the smallest stock. Rows
    without warehouse, product or date take no part.
    """
    key = ["warehouse_id", "product_sku"]

    def entries(df: DataFrame, date: str, name: str, value: str) -> DataFrame:
        return df.select(*key, F.col(date).alias("snapshot_date"), F.lit(name).alias("kind"), F.col(value).alias("qty")).na.drop(
            subset=[*key, "snapshot_date"])

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("qty"))), F.lit(0))

    # A struct makes NULL the smallest stock, and tells a snapshot without stock from none.
    stock = F.min(F.when(F.col("kind") == "stock", F.struct("qty")))
    days = (entries(inventory, "snapshot_date", "stock", "on_hand_qty")
            .unionByName(entries(purchase_orders, "received_date", "received", "received_qty"))
            .unionByName(entries(shipments, "ship_date", "shipped", "shipped_units"))
            .groupBy(*key, "snapshot_date").agg(stock.alias("stock"), total("received").alias("received"), total("shipped").alias("shipped")))
    order = Window.partitionBy(*key).orderBy("snapshot_date")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = days.select(*key, "snapshot_date", "stock", *[F.sum(c).over(running).alias(c) for c in ("received", "shipped")]).where("stock is not null")
    since = {c: F.col(c) - F.lag(c).over(order) for c in ("received", "shipped")}
    ledger = counted.select(
        *key, F.lag("snapshot_date").over(order).alias("previous_date"), "snapshot_date", F.lag("stock").over(order)["qty"].alias("previous_on_hand"),
        since["received"].cast(TOTAL).alias("received_qty"), since["shipped"].cast(TOTAL).alias("shipped_qty"), F.col("stock.qty").alias("on_hand_qty"))
    expected = F.col("previous_on_hand") + F.col("received_qty") - F.col("shipped_qty")
    return ledger.where("previous_date is not null").withColumn("unexplained_qty", (F.col("on_hand_qty") - expected).cast("decimal(31,4)"))


def fifo_cost_of_sales(sales_orders: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Shipped order lines with the purchase order lines that their units came from, first in, first out.

    Units shipped beyond all receipts of a product, or without a product, have no
    purchase order line and no cost.
    """
    shipped = sales_orders.where("ship_date is not null and shipped_units > 0").select(
        "order_id", "order_line_id", "product_sku", "ship_date", "shipped_units")
    received = purchase_orders.where("product_sku is not null and received_date is not null and received_qty > 0").select(
        "po_id", "po_line_id", "product_sku", "received_date", "received_qty", "unit_cost", "currency")
    taken = queue_positions(shipped.where("product_sku is not null"), "product_sku", "ship_date", ["order_id", "order_line_id"],
                            "shipped_units", "taken_from", "taken_to")
    given = queue_positions(received, "product_sku", "received_date", ["po_id", "po_line_id"], "received_qty", "given_from", "given_to")
    unnamed = shipped.where("product_sku is null").withColumn("units", F.col("shipped_units"))
    return match_queues(taken, given, "product_sku").unionByName(unnamed, allowMissingColumns=True).select(
        "order_id", "order_line_id", "product_sku", "ship_date", "po_id", "po_line_id", F.col("units").cast("decimal(18,4)").alias("units"),
        "unit_cost", "currency", (F.col("units").cast("decimal(18,4)") * F.col("unit_cost")).cast(AMOUNT).alias("cost"))


def reorder_plan(stock: DataFrame, inbound: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Units of each product to reorder so that stock and open orders last through the lead time above safety stock.

    ``stock`` is the current stock per warehouse. Lead time is the mean over a
    product's received lines, without those received before their creation. A
    product that has none takes the mean over the lines of all products.
    """
    held = stock.where("product_sku is not null").groupBy("product_sku").agg(
        *[F.sum(c).cast(TOTAL).alias(c) for c in ("available_qty", "safety_stock_qty")])
    due, lead = F.col("ordered_qty") - F.col("received_qty"), F.datediff("received_date", "po_create_date")
    awaited = F.col("po_status").isin("OPEN", "PARTIALLY_RECEIVED") & (due > 0)
    timely = F.when(lead >= 0, lead)
    ordered = inbound.groupBy("product_sku").agg(
        F.sum(F.when(awaited, due)).alias("__due"), F.sum(timely).alias("__days"), F.count(timely).alias("__lines"))
    overall = ordered.agg(F.try_divide(F.sum("__days"), F.sum("__lines"))).scalar()
    rate = trailing_daily_rate(sales, "product_sku", "transaction_date", "units", as_of, out="__rate")
    plan = held.join(ordered, "product_sku", "left").join(rate, "product_sku", "left").select(
        "product_sku", "available_qty", "safety_stock_qty", F.coalesce("__due", F.lit(0)).cast("decimal(29,4)").alias("on_order_qty"),
        F.coalesce("__rate", F.lit(0.0)).alias("avg_daily_sales"), F.coalesce(F.try_divide("__days", "__lines"), overall, F.lit(0.0)).alias("lead_days"))
    needed = (F.col("safety_stock_qty").cast("double") + F.col("avg_daily_sales") * F.col("lead_days")
              - F.col("available_qty").cast("double") - F.col("on_order_qty").cast("double"))
    return plan.withColumn("reorder_qty", F.greatest(needed, F.lit(0.0)))


def parent_customer_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per currency of each ultimate parent customer, with all customers below it.

    An id that ``customers`` lacks, or that names no parent, is its own parent;
    a cycle of parents counts under its smallest id. Every sale counts once.
    """
    links = customers.where("customer_id is not null and parent_customer_id <> ''").select(
        F.col("customer_id").alias("id"), F.col("parent_customer_id").alias("parent"))
    roots = ultimate_parents(links).select(F.col("id").alias("customer_id"), "root")
    per_customer = sales.groupBy("customer_id", "currency").agg(
        F.count("*").alias("transactions"), F.sum("units").alias("units"), F.sum("gross_amount").alias("gross_amount"))
    totals = (per_customer.join(roots, "customer_id", "left").groupBy(F.coalesce("root", "customer_id").alias("parent_id"), "currency")
              .agg(F.count("customer_id").alias("customers"), F.sum("transactions").alias("transactions"),
                   F.sum("units").cast(TOTAL).alias("units"), F.sum("gross_amount").cast("decimal(38,8)").alias("gross_amount")))
    names = customers.select(F.col("customer_id").alias("parent_id"), F.col("customer_name").alias("parent_name"))
    return totals.join(names, "parent_id", "left").select(
        "parent_id", "parent_name", "currency", "customers", "transactions", "units", "gross_amount")


def learn_outlier_limits(positions: DataFrame, marketing: DataFrame, fulfillment: DataFrame, low: float = 0.01, high: float = 0.99,
                         error: float = 0.001) -> DataFrame:
    """Limits that all but the outermost shares of the values keep, per warehouse, platform and carrier.

    ``low`` and ``high`` are the shares of values below each limit, and ``error``
    is how far a share may be off. Values come from mergeable quantile summaries,
    which stay small however many values a group has.
    """
    spend = F.col("spend").cast("double")
    values = (positions.select(F.lit("weeks_of_supply").alias("measure"), F.col("warehouse_id").alias("group_id"), F.col("weeks_of_supply").alias("value"))
              .unionByName(marketing.select(F.lit("roi").alias("measure"), F.col("platform").alias("group_id"),
                                            F.when(F.col("spend") > 0, F.col("revenue").cast("double") / spend).alias("value")))
              .unionByName(fulfillment.select(F.lit("fulfillment_duration_days").alias("measure"), F.col("carrier_id").alias("group_id"),
                                              F.col("fulfillment_duration_days").alias("value"))).where("value is not null"))
    values = cut_lineage(values)
    shares = F.percentile_approx("value", [low, high], int(4 / error))
    limits = values.groupBy("measure", "group_id").agg(F.count("*").alias("values_measured"), shares.alias("limits")).select(
        F.col("measure").alias("__measure"), F.col("group_id").alias("__group"), "values_measured",
        F.col("limits")[0].alias("lower_limit"), F.col("limits")[1].alias("upper_limit"))
    # Equal values are counted before they meet their limits.
    counted = values.groupBy("measure", "group_id", "value").agg(F.count("*").alias("__n"))
    outside = (F.col("value") < F.col("lower_limit")) | (F.col("value") > F.col("upper_limit"))
    same = (F.col("measure") == F.col("__measure")) & F.col("group_id").eqNullSafe(F.col("__group"))
    return counted.join(limits, same).groupBy("measure", "group_id", "values_measured", "lower_limit", "upper_limit").agg(
        F.coalesce(F.sum(F.when(outside, F.col("__n"))), F.lit(0)).alias("outliers"))
