"""The build's data-quality summary: declared keys and every business-rule check.

``quality_report`` counts the violations of all checks in a single Spark job.
Checks of single rows and of missing values take one pass over each table;
only checks of keys and of several tables have a branch of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens import config
from supplylens.operators.validation import check_unique, null_counts
from supplylens.plans import checks
from supplylens.plans.model import SupplyChainModel

# Columns declared not-null, per job (job name, model table, columns).
NOT_NULL_KEYS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("clean_taxonomy", "taxonomy", ("mapping_type", "raw_value", "standard_value")),
    ("clean_products", "products", ("product_sku",)),
    ("clean_product_hierarchy", "product_hierarchy", ("product_sku", "effective_start_date")),
    ("clean_customers", "customers", ("customer_id",)),
    ("clean_sales_orders", "sales_orders", ("order_id", "order_line_id")),
    ("clean_retail_pos", "retail_pos", ("retailer_id", "week_start_date", "product_sku")),
    ("clean_campaigns", "campaigns", ("campaign_id", "campaign_start_date")),
    ("clean_marketing_metrics", "marketing_metrics", ("performance_date", "campaign_id")),
    ("clean_inventory", "inventory", ("snapshot_date", "warehouse_id", "product_sku")),
    ("clean_purchase_orders", "purchase_orders", ("po_id", "po_line_id")),
    ("clean_shipments", "shipments", ("shipment_id",)),
    ("clean_shipment_events", "shipment_events", ("shipment_id",)),
    ("dim_products", "dim_products", ("product_sku",)),
    ("dim_customers", "dim_customers", ("customer_id",)),
    ("dim_dates", "dim_dates", ("date_key",)),
    ("shipment_fulfillment", "shipment_fulfillment", ("shipment_id",)),
    ("product_performance", "product_performance", ("product_sku",)),
)

# Columns declared unique, per job (job name, model table, column).
UNIQUE_KEYS: tuple[tuple[str, str, str], ...] = (
    ("clean_products", "products", "product_sku"),
    ("clean_product_hierarchy", "product_hierarchy", "product_sku"),
    ("clean_customers", "customers", "customer_id"),
    ("clean_campaigns", "campaigns", "campaign_id"),
    ("clean_shipments", "shipments", "shipment_id"),
    ("dim_products", "dim_products", "product_sku"),
    ("dim_customers", "dim_customers", "customer_id"),
    ("dim_dates", "dim_dates", "date_key"),
    ("shipment_fulfillment", "shipment_fulfillment", "shipment_id"),
    ("product_performance", "product_performance", "product_sku"),
)


def check_not_null_keys(model: SupplyChainModel) -> DataFrame:
    """NULL counts of every declared not-null column (zeros included): table_name, column_name, null_rows."""
    parts = [null_counts(model.table(table), job, cols) for job, table, cols in NOT_NULL_KEYS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_unique_keys(model: SupplyChainModel) -> DataFrame:
    """Repeated non-NULL values of every declared unique column: table_name, column_name, value, occurrences."""
    parts = []
    for job, table, col in UNIQUE_KEYS:
        df = model.table(table)
        as_text = F.date_format(col, "yyyy-MM-dd") if dict(df.dtypes)[col] == "date" else None
        parts.append(check_unique(df, col, as_text).select(
            F.lit(job).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Every check: (check name, table it tests, its violations: a row check of that table, or a function of the model).
CHECKS: tuple[tuple[str, str, Callable[..., DataFrame]], ...] = (
    ("check_negative_gross", "commercial_sales", checks.check_negative_gross),
    ("check_orphan_sales", "commercial_sales",
     lambda m: checks.check_orphan_sales(m.table("commercial_sales"), m.table("dim_products"))),
    ("check_negative_available", "inventory_position", checks.check_negative_available),
    ("check_supply_outliers", "inventory_position", checks.check_supply_outliers),
    ("check_spend_click_mismatch", "marketing_performance", checks.check_spend_click_mismatch),
    ("check_roi_outliers", "marketing_performance", checks.check_roi_outliers),
    ("check_over_receipt", "inbound_supply", checks.check_over_receipt),
    ("check_inbound_receipt_order", "inbound_supply", checks.check_inbound_receipt_order),
    ("check_product_coverage", "product_performance",
     lambda m: checks.check_product_coverage(
         m.table("product_performance"), m.table("commercial_sales"), m.table("inventory_position"))),
    ("check_slow_fulfillment", "shipment_fulfillment", checks.check_slow_fulfillment),
    ("check_negative_duration", "shipment_fulfillment", checks.check_negative_duration),
    ("check_inventory_balance", "inventory", checks.check_inventory_balance),
    ("check_inventory_negatives", "inventory", checks.check_inventory_negatives),
    ("check_campaign_dates", "campaigns", checks.check_campaign_dates),
    ("check_marketing_funnel", "marketing_metrics", checks.check_marketing_funnel),
    ("check_pos_negatives", "retail_pos", checks.check_pos_negatives),
    ("check_po_receipt_order", "purchase_orders", checks.check_po_receipt_order),
    ("check_ship_lag", "sales_orders", checks.check_ship_lag),
    ("check_milestone_timestamps", "shipment_events", checks.check_milestone_timestamps),
    ("check_event_sequence", "shipment_events",
     lambda m: checks.check_event_sequence(m.table("shipment_events"))),
    ("check_tracking_number", "shipments", checks.check_tracking_number),
    ("check_not_null_keys", "all", check_not_null_keys),
    ("check_unique_keys", "all", check_unique_keys),
    ("check_pos_grain", "retail_pos", lambda m: checks.check_pos_grain(m.table("retail_pos"))),
    ("check_marketing_grain", "marketing_metrics",
     lambda m: checks.check_marketing_grain(m.table("marketing_metrics"))),
)


FAILURE_KEYS: tuple[str, ...] = (
    "product_sku", "customer_id", "warehouse_id", "order_id", "order_line_id", "transaction_id", "retailer_id", "po_id",
    "po_line_id", "shipment_id", "campaign_id",
)
# Checks whose rows are counts of keys, not records.
KEY_CHECKS: tuple[str, ...] = ("check_not_null_keys", "check_unique_keys", "check_pos_grain", "check_marketing_grain")


def failed_records(model: SupplyChainModel) -> DataFrame:
    """Every violating row of every business-rule check: the check, its table, the row's keys and the row as JSON.

    NULLs are written out in the JSON, so they differ from empty text. A record
    that fails several checks has a row for each.
    """
    parts = []
    for name, table, fn in CHECKS:
        if name not in KEY_CHECKS:
            rows = fn(model.table(table)) if hasattr(fn, "condition") else fn(model)
            keys = [F.col(k) if k in rows.columns else F.lit(None).cast("string").alias(k) for k in FAILURE_KEYS]
            record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
            parts.append(rows.select(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), *keys,
                                     record.alias("record")))
    return reduce(DataFrame.unionByName, parts)


def quality_report(model: SupplyChainModel) -> DataFrame:
    """One row per check: check_name, table_name, severity, failures (full count), status.

    ``failures`` is the row count of the check's output, except for the
    not-null check, which also lists columns without NULLs: there it is the
    number of NULLs. The status is ``pass`` when it is 0 and ``warn`` otherwise.
    Every check has severity ``warn``.
    """
    counts: dict[str, list[tuple[str, Column]]] = {}
    for name, table, check in CHECKS:
        if hasattr(check, "condition"):
            counts.setdefault(table, []).append((name, F.count_if(check.condition())))
    for _, table, cols in NOT_NULL_KEYS:
        nulls = reduce(Column.__add__, [F.count_if(F.col(c).isNull()) for c in cols])
        counts.setdefault(table, []).append(("check_not_null_keys", nulls))
    parts = []
    for table, rules in counts.items():
        row = model.table(table).agg(*[count.alias(f"n{i}") for i, (_, count) in enumerate(rules)])
        pairs = [x for i, (name, _) in enumerate(rules) for x in (F.lit(name), F.col(f"n{i}"))]
        parts.append(row.select(F.stack(F.lit(len(rules)), *pairs).alias("check_name", "failures")))
    for name, _, check in CHECKS:
        if not hasattr(check, "condition") and name != "check_not_null_keys":
            parts.append(check(model).agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures"))
    tested = F.create_map(*[F.lit(x) for name, table, _ in CHECKS for x in (name, table)])
    out = reduce(DataFrame.unionByName, parts).groupBy("check_name").agg(F.sum("failures").alias("failures")).withColumn(
        "table_name", tested[F.col("check_name")])
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(config.SEVERITY))
    return out.select("check_name", "table_name", F.lit(config.SEVERITY).alias("severity"), "failures",
                      status.alias("status"))
