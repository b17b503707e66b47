"""Wiring of the whole pipeline: raw feeds to cleaned tables, dimensions and marts.

``SupplyChainModel`` builds each table on first use from the tables it
depends on, so a query that needs one mart only plans the feeds behind it.
For a full refresh, :meth:`SupplyChainModel.materialize` writes chosen tables
and swaps in the written copies, so later layers start from files (short
lineage that survives lost executors) instead of recomputing the cleaning.
Tables that do not depend on each other are written as concurrent Spark
jobs, so small tables do not leave the cluster idle and one table's last
tasks overlap with the next table's first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from supplylens.config import resolve_as_of
from supplylens.operators import MappingRules
from supplylens.plans import dimensions, marts, staging
from supplylens.sources import load_named_source, load_source, table_path, write_table

STAGING_TABLES: tuple[str, ...] = (
    "taxonomy", "products", "product_hierarchy", "customers", "sales_orders", "retail_pos", "campaigns",
    "marketing_metrics", "inventory", "purchase_orders", "shipments", "shipment_events",
)
DIMENSION_TABLES: tuple[str, ...] = ("dim_products", "dim_customers", "dim_dates")
PARTNER_TABLES: tuple[str, ...] = (
    "warehouses", "suppliers", "carriers", "dim_warehouses", "dim_suppliers", "dim_carriers",
)
MART_TABLES: tuple[str, ...] = (
    "commercial_sales", "inventory_position", "shipment_fulfillment", "inbound_supply", "marketing_performance",
    "product_performance",
)

# The order in which tables are written: each reads only tables of earlier layers.
LAYERS: tuple[tuple[str, ...], ...] = (
    ("taxonomy",),
    (*STAGING_TABLES[1:], *PARTNER_TABLES[:3]),
    (*DIMENSION_TABLES, *PARTNER_TABLES[3:], "commercial_sales", "shipment_fulfillment", "inbound_supply", "marketing_performance"),
    ("inventory_position", "product_performance"),
)


class SupplyChainModel:
    """Every table of the pipeline over one folder of raw feeds, or over one database that has them as tables.

    Options select the opt-in repairs: ``dedupe_campaigns`` keeps one row per
    campaign id; ``customers_exclude_first`` drops excluded customer names
    before choosing a row per id; ``orders_rank_on="clean"`` chooses order-line
    versions by parsed rather than raw order date.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None,
        as_of: dt.date | str | None = None,
        *,
        dedupe_campaigns: bool = False,
        customers_exclude_first: bool = False,
        orders_rank_on: str = "raw",
        database: str | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = resolve_as_of(as_of)
        self.dedupe_campaigns = dedupe_campaigns
        self.customers_exclude_first = customers_exclude_first
        self.orders_rank_on = orders_rank_on
        self.database = database
        self._tables: dict[str, DataFrame] = {}
        self._rules: MappingRules | None = None

    def raw(self, name: str) -> DataFrame:
        key = f"raw:{name}"
        if key not in self._tables:
            self._tables[key] = (load_named_source(self.spark, name, self.database) if self.database
                                 else load_source(self.spark, name, self.source_dir))
        return self._tables[key]

    @property
    def rules(self) -> MappingRules:
        if self._rules is None:
            self._rules = staging.mapping_rules(self.table("taxonomy"))
        return self._rules

    def table(self, name: str) -> DataFrame:
        """The named cleaned table, dimension or mart, built on first use."""
        if name not in self._tables:
            build = _BUILDERS.get(name)
            if build is None:
                raise KeyError(f"unknown table {name!r}")
            self._tables[name] = build(self)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in _BUILDERS:
            return self.table(name)
        raise AttributeError(name)

    def materialize(self, names: Iterable[str], root: str) -> dict[str, str]:
        """Write each named table under ``root`` (replacing old contents) and use the written copy.

        Layers are written one after another, so each starts from the files of
        those before; the tables of one layer are written side by side. Returns the
        folder of every written table.
        """
        wanted, paths = set(names), {}
        for layer in LAYERS:
            plans = {name: self.table(name) for name in layer if name in wanted}
            with ThreadPoolExecutor() as pool:
                list(pool.map(lambda name: write_table(plans[name], table_path(root, name)), plans))
            for name in plans:
                paths[name] = table_path(root, name)
                self._tables[name] = self.spark.read.parquet(paths[name])
            if "taxonomy" in plans:
                self._rules = None
        return paths


def _campaigns(m: SupplyChainModel) -> DataFrame:
    return staging.clean_campaigns(m.raw("marketing_campaigns_raw"), m.rules, dedupe=m.dedupe_campaigns)


_BUILDERS: dict[str, Callable[[SupplyChainModel], DataFrame]] = {
    "taxonomy": lambda m: staging.clean_taxonomy(m.raw("taxonomy_lookup_raw")),
    "products": lambda m: staging.clean_products(m.raw("products_raw"), m.rules),
    "product_hierarchy": lambda m: staging.clean_product_hierarchy(m.raw("product_hierarchy_raw"), m.rules),
    "customers": lambda m: staging.clean_customers(
        m.raw("customers_raw"), m.rules, exclude_first=m.customers_exclude_first),
    "sales_orders": lambda m: staging.clean_sales_orders(
        m.raw("sales_orders_raw"), m.rules, rank_on=m.orders_rank_on),
    "retail_pos": lambda m: staging.clean_retail_pos(m.raw("retail_pos_raw"), m.rules),
    "campaigns": _campaigns,
    "marketing_metrics": lambda m: staging.clean_marketing_metrics(m.raw("marketing_performance_raw")),
    "inventory": lambda m: staging.clean_inventory(m.raw("inventory_snapshots_raw"), m.rules),
    "purchase_orders": lambda m: staging.clean_purchase_orders(m.raw("purchase_orders_raw"), m.rules),
    "shipments": lambda m: staging.clean_shipments(m.raw("shipments_raw"), m.rules),
    "shipment_events": lambda m: staging.clean_shipment_events(m.raw("shipment_events_raw")),
    "warehouses": lambda m: staging.clean_warehouses(m.raw("warehouse_locations_raw"), m.rules),
    "suppliers": lambda m: staging.clean_suppliers(m.raw("suppliers_raw"), m.rules),
    "carriers": lambda m: staging.clean_carriers(m.raw("carrier_performance_raw")),
    "dim_warehouses": lambda m: dimensions.dim_warehouses(m.table("warehouses")),
    "dim_suppliers": lambda m: dimensions.dim_suppliers(m.table("suppliers")),
    "dim_carriers": lambda m: dimensions.dim_carriers(m.table("carriers")),
    "dim_products": lambda m: dimensions.dim_products(m.table("products"), m.table("product_hierarchy")),
    "dim_customers": lambda m: dimensions.dim_customers(m.table("customers")),
    "dim_dates": lambda m: dimensions.dim_dates(m.table("sales_orders"), m.table("retail_pos")),
    "commercial_sales": lambda m: marts.commercial_sales(m.table("sales_orders"), m.table("retail_pos")),
    "inventory_position": lambda m: marts.inventory_position(
        m.table("inventory"), m.table("commercial_sales"), m.as_of),
    "shipment_fulfillment": lambda m: marts.shipment_fulfillment(m.table("shipments"), m.table("shipment_events")),
    "inbound_supply": lambda m: marts.inbound_supply(m.table("purchase_orders")),
    "marketing_performance": lambda m: marts.marketing_performance(
        m.table("marketing_metrics"), m.table("campaigns")),
    "product_performance": lambda m: marts.product_performance(
        m.table("dim_products"), m.table("commercial_sales"), m.table("inventory"), m.table("shipments"),
        m.table("marketing_metrics"), m.table("campaigns")),
}
