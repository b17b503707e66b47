"""Dimension tables built on the cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplylens.operators import add_calendar_fields, date_bounds, date_spine, distinct_rows, enrich
from supplylens.plans import columns as C


def dim_products(products: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Cleaned products with ``division`` from the hierarchy (left join; k versions give k rows)."""
    joined = enrich(products, hierarchy, "product_sku", ["division"])
    return joined.select(*C.DIM_PRODUCTS)


def dim_customers(customers: DataFrame) -> DataFrame:
    """The cleaned customer table, one row per customer_id."""
    return customers.select(*C.CUSTOMERS)


def dim_dates(sales_orders: DataFrame, retail_pos: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest order date or POS week, with calendar text fields.

    No dates at all gives no rows.
    """
    bounds = date_bounds([(sales_orders, "order_date"), (retail_pos, "week_start_date")])
    days = date_spine(bounds, out="date_key")
    return add_calendar_fields(days, "date_key").select(*C.DIM_DATES)



def dim_warehouses(warehouses: DataFrame) -> DataFrame:
    """The cleaned warehouse locations, keyed by warehouse_id."""
    return warehouses.select(*C.WAREHOUSES)


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """The cleaned suppliers, keyed by supplier_id."""
    return suppliers.select(*C.SUPPLIERS)


def dim_carriers(carriers: DataFrame) -> DataFrame:
    """Distinct rows of the cleaned carriers; conflicting rows for one id both survive."""
    return distinct_rows(carriers, C.CARRIERS)
