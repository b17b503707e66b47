"""Raw labels that no mapping rule covers, with standard values that may be meant."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.operators.fuzzy import nearest_values
from supplylens.sources import cut_lineage

#: Raw columns that each type of mapping rule is applied to.
MAPPED_COLUMNS = {
    "sku_normalization": (
        ("products_raw", "product_sku"), ("product_hierarchy_raw", "product_sku"), ("sales_orders_raw", "product_sku"),
        ("retail_pos_raw", "product_sku"), ("marketing_campaigns_raw", "product_sku"), ("inventory_snapshots_raw", "product_sku"),
        ("purchase_orders_raw", "product_sku"), ("shipments_raw", "product_sku")),
    "warehouse_normalization": (
        ("inventory_snapshots_raw", "warehouse_id"), ("purchase_orders_raw", "warehouse_id"), ("shipments_raw", "warehouse_id")),
    "uom": (("products_raw", "unit_of_measure"), ("inventory_snapshots_raw", "unit_of_measure")),
    "channel": (("customers_raw", "channel"),),
    "region": (("customers_raw", "region"), ("marketing_campaigns_raw", "region")),
    "country": (("customers_raw", "country"), ("warehouse_locations_raw", "country"), ("suppliers_raw", "country")),
    "status": (("purchase_orders_raw", "po_status"),),
}
STANDARD_SKU = "^SKU-[0-9]+$"


def suggest_taxonomy_rules(feeds: Mapping[str, DataFrame], taxonomy: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every raw label that no rule maps and that is not standard itself, with its nearest standard values.

    ``feeds`` holds the raw feeds by name, ``taxonomy`` the active rules. A label
    with several nearest values has a row for each, one without any within
    ``max_distance`` edits has NULL. Status labels match the supply-chain rules in
    any case.
    """
    by_column = [feeds[feed].groupBy(F.lit(kind).alias("mapping_type"), F.col(column).alias("raw_value")).agg(F.count("*").alias("n"))
                 for kind, columns in MAPPED_COLUMNS.items() for feed, column in columns]
    spellings = cut_lineage(reduce(DataFrame.unionByName, by_column).where(F.trim("raw_value") != "")
                            .groupBy("mapping_type", "raw_value").agg(F.sum("n").alias("row_count")))
    is_status = F.col("mapping_type") == "status"
    rules = taxonomy.where(~is_status | (F.col("domain") == "supply_chain"))
    skus = spellings.where((F.col("mapping_type") == "sku_normalization") & F.col("raw_value").rlike(STANDARD_SKU))
    standard = cut_lineage(rules.select("mapping_type", F.col("standard_value").alias("value")).where("value is not null").unionByName(
        skus.select("mapping_type", F.col("raw_value").alias("value"))).distinct())

    def as_matched(df: DataFrame) -> DataFrame:
        return df.withColumn("__match", F.when(is_status, F.lower("raw_value")).otherwise(F.col("raw_value")))

    covered = as_matched(rules).select("mapping_type", "__match").distinct()
    labels = cut_lineage(as_matched(spellings).join(covered, ["mapping_type", "__match"], "left_anti")
                         .join(standard.withColumnRenamed("value", "raw_value"), ["mapping_type", "raw_value"], "left_anti")
                         .select("mapping_type", F.col("raw_value").alias("label"), "row_count"))
    near = nearest_values(labels.drop("row_count"), standard, ["mapping_type"], max_distance)
    return labels.join(near, ["mapping_type", "label"], "left").select(
        "mapping_type", F.col("label").alias("raw_value"), "row_count", F.col("value").alias("suggested_value"), "distance")
