"""Reference SQL (DuckDB dialect) stating what each query returns.

Written independently of the Spark jobs, directly from the rules each job
documents, over the raw feeds registered as views under their own names.
Tests run both and compare. Results that depend on the reporting date use
2024-12-31, the last day of the feeds.

Each query is one statement: the cleaned tables it needs are common table
expressions, emitted in dependency order.
"""

from __future__ import annotations

AS_OF = "DATE '2024-12-31'"

# Leading number: optional spaces, sign, digits, point, exponent.
NUMBER_RE = r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)'"
# ISO date-time with optional time, Z or offset (see the timestamp parser).
# Groups: 1-3 date, 4-6 time, 7 offset sign, 8-9 offset hours and minutes.
ISO_RE = (r"'^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[\sT]*([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?"
          r"\s*(?:[Zz]|([+-])([0-9]{2}):([0-9]{2}))?)?\s*$'")


def d(c: str) -> str:
    """Text date in one of the four accepted shapes, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN try_strptime({c}, '%m/%d/%Y')"
        f" WHEN regexp_matches({c}, '^[0-9]/[0-9]{{2}}/[0-9]{{4}}$') THEN try_strptime('0' || {c}, '%m/%d/%Y')"
        f" WHEN regexp_matches({c}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN try_strptime({c}, '%Y/%m/%d')"
        f" WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({c}, '%Y-%m-%d')"
        f" END)::DATE"
    )


def n(c: str) -> str:
    """Leading number as DECIMAL(18,4); no number gives 0; NULL stays NULL."""
    token = f"regexp_extract({c}, {NUMBER_RE}, 1)"
    return (f"(CASE WHEN {c} IS NULL THEN NULL WHEN {token} = '' THEN 0"
            f" ELSE try_cast(try_cast({token} AS DOUBLE) AS DECIMAL(18,4)) END)::DECIMAL(18,4)")


def n0(c: str) -> str:
    return f"coalesce({n(c)}, 0::DECIMAL(18,4))"


def guard(c: str, fallback: str) -> str:
    return f"(CASE WHEN coalesce(regexp_matches({c}, '^[0-9]'), false) THEN {n(c)} ELSE {fallback} END)"


def t(c: str) -> str:
    """ISO date-time text to a UTC timestamp, whole seconds, else NULL."""
    def g(i: int) -> str:
        return f"regexp_extract({c}, {ISO_RE}, {i})"

    def num(i: int) -> str:
        return f"coalesce(try_cast({g(i)} AS INTEGER), 0)"

    local = (f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || lpad({num(4)}::VARCHAR, 2, '0')"
             f" || ':' || lpad({num(5)}::VARCHAR, 2, '0') || ':' || lpad({num(6)}::VARCHAR, 2, '0'),"
             f" '%Y-%m-%d %H:%M:%S')")
    sign = f"(CASE WHEN {g(7)} = '-' THEN -1 ELSE 1 END)"
    return (f"(CASE WHEN regexp_matches({c}, {ISO_RE}) AND {num(8)} <= 14 AND {num(9)} <= 59"
            f" THEN {local} - to_minutes(CAST({sign} * ({num(8)} * 60 + {num(9)}) AS BIGINT)) END)")


def rule(alias: str, mapping_type: str, col: str) -> str:
    """A left join to the active rules of one mapping type on exact raw value."""
    return (f" LEFT JOIN tax {alias} ON {alias}.mapping_type = '{mapping_type}' AND {col} = {alias}.raw_value")


def first_by(select: str, keys: str, order: str, cols: list[str]) -> str:
    """Keep one row per ``keys`` by ``order``, then every output column ascending, NULLs first."""
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    lead = f"{order}, " if order else ""
    return (f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY {keys}"
            f" ORDER BY {lead}{ties}) AS rn__ FROM ({select})) WHERE rn__ = 1")


PRODUCTS = ["source_system", "product_sku", "alt_sku", "product_name", "brand_family", "franchise", "category",
            "sub_category", "age_grade", "lifecycle_status", "launch_date", "unit_cost", "unit_of_measure",
            "updated_at"]
HIERARCHY = ["product_sku", "effective_start_date", "effective_end_date", "division", "brand_family", "franchise",
             "category", "sub_category", "lifecycle_status"]
CUSTOMERS = ["customer_id", "customer_name", "channel", "region", "country", "tier", "active_flag",
             "parent_customer_id"]
ORDERS = ["order_id", "order_line_id", "customer_id", "product_sku", "order_date", "requested_ship_date",
          "ship_date", "order_status", "ordered_units", "shipped_units", "unit_price", "currency", "cancel_reason"]
POS = ["retailer_id", "week_start_date", "product_sku", "store_count", "pos_units", "pos_sales", "on_hand_units",
       "on_order_units", "currency", "feed_date"]
CAMPAIGNS = ["campaign_id", "campaign_name", "platform", "campaign_start_date", "campaign_end_date",
             "product_sku", "channel", "region", "objective", "budget", "currency", "taxonomy_code"]
INVENTORY = ["snapshot_date", "warehouse_id", "product_sku", "on_hand_qty", "allocated_qty", "available_qty",
             "in_transit_qty", "safety_stock_qty", "unit_of_measure", "inventory_status"]
POS_LINES = ["po_id", "po_line_id", "supplier_id", "product_sku", "warehouse_id", "po_create_date",
             "requested_delivery_date", "received_date", "po_status", "ordered_qty", "received_qty", "unit_cost",
             "currency"]
SHIPMENTS = ["shipment_id", "order_id", "customer_id", "product_sku", "warehouse_id", "carrier_id", "ship_date",
             "delivery_date", "shipment_status", "shipped_units", "freight_cost", "currency", "tracking_number"]


def _customers(exclude_first: bool) -> str:
    pre = " WHERE c.customer_name IS NULL OR c.customer_name <> 'Riverside Market Place'" if exclude_first else ""
    select = (
        "SELECT c.customer_id, c.customer_name, coalesce(r1.standard_value, c.channel) AS channel,"
        " coalesce(r2.standard_value, c.region) AS region, coalesce(r3.standard_value, c.country) AS country,"
        " upper(replace(c.tier, ' ', '')) AS tier, c.active_flag, c.parent_customer_id FROM customers_raw c"
        + rule("r1", "channel", "c.channel") + rule("r2", "region", "c.region") + rule("r3", "country", "c.country")
        + pre
    )
    kept = first_by(select, "customer_id", "customer_name ASC NULLS FIRST", CUSTOMERS)
    if exclude_first:
        return kept
    return f"SELECT * FROM ({kept}) WHERE customer_name <> 'Riverside Market Place'"


def _orders(rank_on: str) -> str:
    select = (
        "SELECT o.order_id, o.order_line_id, o.customer_id, coalesce(r.standard_value, o.product_sku) AS product_sku,"
        f" {d('o.order_date')} AS order_date, {d('o.requested_ship_date')} AS requested_ship_date,"
        f" {d('o.ship_date')} AS ship_date, upper(o.order_status) AS order_status,"
        f" {guard('o.ordered_units', n('o.shipped_units'))} AS ordered_units, {n('o.shipped_units')} AS shipped_units,"
        f" {n('o.unit_price')} AS unit_price, upper(o.currency) AS currency, o.cancel_reason,"
        " o.order_date AS order_raw__ FROM sales_orders_raw o" + rule("r", "sku_normalization", "o.product_sku")
    )
    order = "order_raw__ DESC NULLS LAST" if rank_on == "raw" else "order_date DESC NULLS LAST"
    return first_by(select, "order_id, order_line_id", order, ORDERS)


def _campaigns(dedupe: bool) -> str:
    select = (
        "SELECT m.campaign_id, m.campaign_name, replace(m.platform, ' ', '') AS platform,"
        f" {d('m.campaign_start_date')} AS campaign_start_date, {d('m.campaign_end_date')} AS campaign_end_date,"
        " coalesce(r1.standard_value, m.product_sku) AS product_sku,"
        f" CASE WHEN m.channel = 'Social' AND {n('m.budget')} > 0 THEN 'Paid Social' ELSE m.channel END AS channel,"
        " coalesce(r2.standard_value, m.region) AS region, m.objective,"
        f" {guard('m.budget', '0::DECIMAL(18,4)')} AS budget, upper(m.currency) AS currency,"
        " replace(m.taxonomy_code, '-NAM', '-NA') AS taxonomy_code FROM marketing_campaigns_raw m"
        + rule("r1", "sku_normalization", "m.product_sku") + rule("r2", "region", "m.region")
        + " WHERE m.campaign_start_date IS NOT NULL AND m.campaign_start_date <> ''"
    )
    return first_by(select, "campaign_id", "", CAMPAIGNS) if dedupe else select


# Unit cost: every 'unknown' replaced by '0' before reading the number.
# Read with all its places, so that it is rounded once.
COST_TOKEN = f"regexp_extract(replace(p.unit_cost, 'unknown', '0'), {NUMBER_RE}, 1)"
UNIT_COST = (f"(CASE WHEN p.unit_cost IS NULL THEN NULL WHEN {COST_TOKEN} = '' THEN 0"
             f" ELSE coalesce(try_cast({COST_TOKEN} AS DECIMAL(38,18)), try_cast({COST_TOKEN} AS DOUBLE)::DECIMAL(38,18)) END)")

CTES: dict[str, tuple[tuple[str, ...], str]] = {
    "tax": ((), "SELECT mapping_type, trim(raw_value) AS raw_value, trim(standard_value) AS standard_value, domain,"
                " active_flag, effective_start_date FROM taxonomy_lookup_raw WHERE active_flag = 'Y'"),
    "products": (("tax",), first_by(
        "SELECT p.source_system, coalesce(r1.standard_value, p.product_sku) AS product_sku,"
        " replace(p.alt_sku, '-', '') AS alt_sku, p.product_name, replace(p.brand_family, ' ', '') AS brand_family,"
        " replace(p.franchise, ' ', '') AS franchise, replace(p.category, 'Play Sets', 'Playsets') AS category,"
        " p.sub_category, replace(p.age_grade, 'Ages 4 and up', '4+') AS age_grade,"
        f" upper(p.lifecycle_status) AS lifecycle_status, {d('p.launch_date')} AS launch_date,"
        f" round({UNIT_COST}, 2)::DECIMAL(18,4) AS unit_cost,"
        " coalesce(r2.standard_value, p.unit_of_measure) AS unit_of_measure, p.updated_at,"
        f" CAST({t('p.updated_at')} AS DATE) AS updated_day__ FROM products_raw p"
        + rule("r1", "sku_normalization", "p.product_sku") + rule("r2", "uom", "p.unit_of_measure"),
        "product_sku", "updated_day__ DESC NULLS LAST", PRODUCTS)),
    "product_hierarchy": (("tax",), first_by(
        "SELECT CASE WHEN r.raw_value IS NOT NULL THEN r.standard_value WHEN starts_with(h.product_sku, 'SKU-')"
        " THEN h.product_sku ELSE replace(h.product_sku, 'sku', 'SKU-') END AS product_sku,"
        f" {d('h.effective_start_date')} AS effective_start_date, {d('h.effective_end_date')} AS effective_end_date,"
        " h.division, replace(h.brand_family_std, ' ', '') AS brand_family, replace(h.franchise_std, ' ', '')"
        " AS franchise, h.category_std AS category, h.sub_category_std AS sub_category,"
        " upper(h.status_std) AS lifecycle_status, coalesce(r.standard_value, h.product_sku) AS group__,"
        " h.effective_start_date AS start_raw__ FROM product_hierarchy_raw h"
        + rule("r", "sku_normalization", "h.product_sku"),
        "group__", "start_raw__ DESC NULLS LAST", HIERARCHY)),
    "customers": (("tax",), _customers(False)),
    "customers_exclude_first": (("tax",), _customers(True)),
    "sales_orders": (("tax",), _orders("raw")),
    "sales_orders_by_parsed_date": (("tax",), _orders("clean")),
    "retail_pos": (("tax",), first_by(
        f"SELECT p.retailer_id, {d('p.week_start_date')} AS week_start_date,"
        " coalesce(r.standard_value, p.product_sku) AS product_sku,"
        f" {n('p.store_count')} AS store_count, {n('p.pos_units')} AS pos_units, {n('p.pos_sales')} AS pos_sales,"
        f" {n0('p.on_hand_units')} AS on_hand_units, {n('p.on_order_units')} AS on_order_units,"
        f" upper(p.currency) AS currency, {d('p.feed_date')} AS feed_date FROM retail_pos_raw p"
        + rule("r", "sku_normalization", "p.product_sku"),
        "retailer_id, product_sku, week_start_date", "", POS)),
    "campaigns": (("tax",), _campaigns(False)),
    "campaigns_deduped": (("tax",), _campaigns(True)),
    "marketing_metrics": ((), (
        f"SELECT {d('performance_date')} AS performance_date, campaign_id, replace(platform, ' ', '') AS platform,"
        f" {n('impressions')} AS impressions, {n('clicks')} AS clicks, {n0('video_views')} AS video_views,"
        f" {n('spend')} AS spend, {n('conversions')} AS conversions, {n('revenue')} AS revenue,"
        " upper(currency) AS currency FROM marketing_performance_raw"
        " WHERE performance_date IS NOT NULL AND performance_date <> ''")),
    "inventory": (("tax",), first_by(
        f"SELECT {d('i.snapshot_date')} AS snapshot_date, coalesce(r1.standard_value, i.warehouse_id) AS warehouse_id,"
        " coalesce(r2.standard_value, i.product_sku) AS product_sku,"
        f" {n0('i.on_hand_qty')} AS on_hand_qty, {n0('i.allocated_qty')} AS allocated_qty,"
        f" {n0('i.available_qty')} AS available_qty, {n0('i.in_transit_qty')} AS in_transit_qty,"
        f" {n0('i.safety_stock_qty')} AS safety_stock_qty, coalesce(r3.standard_value, i.unit_of_measure)"
        " AS unit_of_measure, CASE WHEN lower(i.inventory_status) = 'available' THEN 'Available'"
        " ELSE i.inventory_status END AS inventory_status, i.snapshot_date AS d__, i.warehouse_id AS w__,"
        " i.product_sku AS s__ FROM inventory_snapshots_raw i"
        + rule("r1", "warehouse_normalization", "i.warehouse_id") + rule("r2", "sku_normalization", "i.product_sku")
        + rule("r3", "uom", "i.unit_of_measure"),
        "d__, w__, s__", "", INVENTORY)),
    "purchase_orders": (("tax",), first_by(
        "SELECT p.po_id, p.po_line_id, p.supplier_id, coalesce(r1.standard_value, p.product_sku) AS product_sku,"
        " coalesce(r2.standard_value, p.warehouse_id) AS warehouse_id,"
        f" {d('p.po_create_date')} AS po_create_date, {d('p.requested_delivery_date')} AS requested_delivery_date,"
        f" {d('p.received_date')} AS received_date, coalesce(r3.standard_value, upper(p.po_status)) AS po_status,"
        f" {n('p.ordered_qty')} AS ordered_qty, {n('p.received_qty')} AS received_qty,"
        f" {n('p.unit_cost')} AS unit_cost, upper(p.currency) AS currency, p.po_create_date AS create_raw__"
        " FROM purchase_orders_raw p"
        + rule("r1", "sku_normalization", "p.product_sku") + rule("r2", "warehouse_normalization", "p.warehouse_id")
        + " LEFT JOIN tax r3 ON r3.mapping_type = 'status' AND r3.domain = 'supply_chain'"
          " AND lower(p.po_status) = lower(r3.raw_value)",
        "po_id, po_line_id", "create_raw__ DESC NULLS LAST", POS_LINES)),
    "shipments": (("tax",), first_by(
        "SELECT s.shipment_id, s.order_id, s.customer_id, coalesce(r1.standard_value, s.product_sku) AS product_sku,"
        " coalesce(r2.standard_value, s.warehouse_id) AS warehouse_id, s.carrier_id,"
        f" {d('s.ship_date')} AS ship_date, {d('s.delivery_date')} AS delivery_date,"
        " CASE WHEN lower(s.shipment_status) = 'delivered' THEN 'Delivered' ELSE s.shipment_status END"
        f" AS shipment_status, {n('s.shipped_units')} AS shipped_units, {n('s.freight_cost')} AS freight_cost,"
        " upper(s.currency) AS currency, s.tracking_number, s.ship_date AS ship_raw__ FROM shipments_raw s"
        + rule("r1", "sku_normalization", "s.product_sku") + rule("r2", "warehouse_normalization", "s.warehouse_id"),
        "shipment_id", "ship_raw__ DESC NULLS LAST", SHIPMENTS)),
    "shipment_events": ((), (
        f"SELECT shipment_id, {t('event_timestamp')} AS event_timestamp, event_type, event_location, event_status"
        " FROM shipment_events_raw")),
    "dim_products": (("products", "product_hierarchy"), (
        "SELECT p.product_sku, p.product_name, p.brand_family, p.franchise, p.category, p.sub_category, p.age_grade,"
        " h.division, p.lifecycle_status, p.unit_cost FROM products p"
        " LEFT JOIN product_hierarchy h ON p.product_sku = h.product_sku")),
    "dim_dates": (("sales_orders", "retail_pos"), (
        "SELECT CAST(day AS DATE) AS date_key, strftime(day, '%Y-%m-%d') AS full_date, strftime(day, '%Y') AS year,"
        " strftime(day, '%m') AS month, strftime(day, '%W') AS week_of_year, strftime(day, '%w') AS day_of_week"
        " FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day FROM"
        " (SELECT min(x) AS lo, max(x) AS hi FROM (SELECT order_date AS x FROM sales_orders UNION ALL"
        " SELECT week_start_date FROM retail_pos)) WHERE lo IS NOT NULL)")),
    "commercial_sales": (("sales_orders", "retail_pos"), (
        "SELECT order_id AS transaction_id, 'SALES_ORDER' AS source_type, customer_id, product_sku,"
        " order_date AS transaction_date, ordered_units AS units,"
        " ordered_units * unit_price AS gross_amount, currency FROM sales_orders"
        " UNION ALL SELECT retailer_id, 'POS', retailer_id, product_sku, week_start_date, pos_units,"
        " CAST(pos_sales AS DECIMAL(38,8)), currency FROM retail_pos")),
    "inventory_position": (("inventory", "commercial_sales"), (
        "SELECT i.*, coalesce(r.rate, 0.0) AS avg_daily_sales,"
        " CASE WHEN coalesce(r.rate, 0.0) > 0 THEN CAST(i.available_qty AS DOUBLE) / r.rate / 7.0 END"
        " AS weeks_of_supply FROM inventory i LEFT JOIN (SELECT product_sku, CAST(sum(units) AS DOUBLE) / 30.0"
        f" AS rate FROM commercial_sales WHERE transaction_date >= {AS_OF} - INTERVAL 30 DAY"
        " AND product_sku IS NOT NULL GROUP BY product_sku) r ON i.product_sku = r.product_sku")),
    "shipment_fulfillment": (("shipments", "shipment_events"), (
        "SELECT s.*, e.picked_up_ts, e.delivered_ts,"
        " (epoch(e.delivered_ts) - epoch(e.picked_up_ts)) / 86400.0 AS fulfillment_duration_days FROM shipments s"
        " LEFT JOIN (SELECT shipment_id, min(CASE WHEN event_type = 'PICKED_UP' THEN event_timestamp END)"
        " AS picked_up_ts, max(CASE WHEN event_type = 'DELIVERED' THEN event_timestamp END) AS delivered_ts"
        " FROM shipment_events GROUP BY shipment_id) e ON s.shipment_id = e.shipment_id")),
    "inbound_supply": (("purchase_orders",), (
        "SELECT *, received_qty - ordered_qty AS qty_variance,"
        " CAST(received_date - requested_delivery_date AS INTEGER) AS delivery_lag_days FROM purchase_orders")),
    "marketing_performance": (("marketing_metrics", "campaigns"), (
        "SELECT m.*, c.campaign_name, c.product_sku, c.channel, c.region, c.objective, c.budget"
        " FROM marketing_metrics m LEFT JOIN campaigns c ON m.campaign_id = c.campaign_id")),
}


def _performance(campaigns: str, marketing: str) -> str:
    """The scorecard, brute force: marketing totals sum every campaign row paired with every mart row."""
    return (
        "SELECT d.*, coalesce(u.v, 0) AS total_units_sold, coalesce(a.v, 0) AS total_inventory_available,"
        " coalesce(s.v, 0) AS total_units_shipped, coalesce(k.spend, 0) AS total_marketing_spend,"
        " coalesce(k.clicks, 0) AS total_marketing_clicks, coalesce(k.conv, 0) AS total_marketing_conversions"
        " FROM dim_products d"
        " LEFT JOIN (SELECT product_sku, sum(units) AS v FROM commercial_sales GROUP BY 1) u"
        " ON d.product_sku = u.product_sku"
        " LEFT JOIN (SELECT product_sku, sum(available_qty) AS v FROM inventory_position GROUP BY 1) a"
        " ON d.product_sku = a.product_sku"
        " LEFT JOIN (SELECT product_sku, sum(shipped_units) AS v FROM shipment_fulfillment GROUP BY 1) s"
        " ON d.product_sku = s.product_sku"
        " LEFT JOIN (SELECT c.product_sku, sum(m.spend) AS spend, sum(m.clicks) AS clicks,"
        f" sum(m.conversions) AS conv FROM {campaigns} c JOIN {marketing} m ON c.campaign_id = m.campaign_id"
        " GROUP BY 1) k ON d.product_sku = k.product_sku"
    )


CTES["product_performance"] = (
    ("dim_products", "commercial_sales", "inventory_position", "shipment_fulfillment", "campaigns",
     "marketing_performance"),
    _performance("campaigns", "marketing_performance"))
CTES["marketing_performance_deduped"] = (("marketing_metrics", "campaigns_deduped"), (
    "SELECT m.*, c.campaign_name, c.product_sku, c.channel, c.region, c.objective, c.budget"
    " FROM marketing_metrics m LEFT JOIN campaigns_deduped c ON m.campaign_id = c.campaign_id"))
CTES["product_performance_deduped"] = (
    ("dim_products", "commercial_sales", "inventory_position", "shipment_fulfillment", "campaigns_deduped",
     "marketing_performance_deduped"),
    _performance("campaigns_deduped", "marketing_performance_deduped"))


def with_tables(names: tuple[str, ...], final: str) -> str:
    """``final`` preceded by the CTEs it needs, dependencies first."""
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in CTES[name][0]:
            visit(dep)
        order.append(name)

    for name in names:
        visit(name)
    ctes = ",\n".join(f"{name} AS ({CTES[name][1]})" for name in order)
    return f"WITH {ctes}\n{final}"


def table_query(name: str) -> str:
    return with_tables((name,), f"SELECT * FROM {name}")


def where(name: str, condition: str) -> str:
    return with_tables((name,), f"SELECT * FROM {name} WHERE {condition}")


# Violations per check, as (check name, tested table, SQL over the CTEs).
CHECK_SQL: dict[str, tuple[str, tuple[str, ...], str]] = {
    "check_negative_gross": ("commercial_sales", ("commercial_sales",),
                             "SELECT * FROM commercial_sales WHERE gross_amount < 0"),
    "check_orphan_sales": ("commercial_sales", ("commercial_sales", "dim_products"),
                           "SELECT * FROM commercial_sales s WHERE NOT EXISTS (SELECT 1 FROM dim_products d"
                           " WHERE d.product_sku = s.product_sku)"),
    "check_negative_available": ("inventory_position", ("inventory_position",),
                                 "SELECT * FROM inventory_position WHERE available_qty < 0"),
    "check_supply_outliers": ("inventory_position", ("inventory_position",),
                              "SELECT * FROM inventory_position WHERE weeks_of_supply > 730 OR weeks_of_supply < -365"),
    "check_spend_click_mismatch": ("marketing_performance", ("marketing_performance",),
                                   "SELECT * FROM marketing_performance WHERE (spend > 0 AND clicks = 0)"
                                   " OR (spend = 0 AND clicks > 0)"),
    "check_roi_outliers": ("marketing_performance", ("marketing_performance",),
                           "SELECT * FROM marketing_performance WHERE spend <> 0"
                           " AND CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) > 50"),
    "check_over_receipt": ("inbound_supply", ("inbound_supply",),
                           "SELECT * FROM inbound_supply WHERE received_qty > 3 * ordered_qty"),
    "check_inbound_receipt_order": ("inbound_supply", ("inbound_supply",),
                                    "SELECT * FROM inbound_supply WHERE received_date < po_create_date"),
    "check_product_coverage": ("product_performance", ("product_performance", "commercial_sales",
                                                       "inventory_position"),
                               "SELECT * FROM product_performance p WHERE NOT EXISTS (SELECT 1 FROM commercial_sales s"
                               " WHERE s.product_sku = p.product_sku) OR NOT EXISTS (SELECT 1 FROM inventory_position i"
                               " WHERE i.product_sku = p.product_sku)"),
    "check_slow_fulfillment": ("shipment_fulfillment", ("shipment_fulfillment",),
                               "SELECT * FROM shipment_fulfillment WHERE fulfillment_duration_days > 30"),
    "check_negative_duration": ("shipment_fulfillment", ("shipment_fulfillment",),
                                "SELECT * FROM shipment_fulfillment WHERE delivered_ts < picked_up_ts"),
    "check_inventory_balance": ("inventory", ("inventory",),
                                "SELECT * FROM inventory WHERE on_hand_qty - allocated_qty <> available_qty"),
    "check_inventory_negatives": ("inventory", ("inventory",),
                                  "SELECT * FROM inventory WHERE on_hand_qty < 0 OR allocated_qty < 0"
                                  " OR available_qty < 0"),
    "check_campaign_dates": ("campaigns", ("campaigns",),
                             "SELECT * FROM campaigns WHERE campaign_start_date > campaign_end_date"),
    "check_marketing_funnel": ("marketing_metrics", ("marketing_metrics",),
                               "SELECT * FROM marketing_metrics WHERE NOT (impressions > clicks AND clicks > conversions)"
                               " OR NOT (impressions > video_views)"),
    "check_pos_negatives": ("retail_pos", ("retail_pos",),
                            "SELECT * FROM retail_pos WHERE pos_units < 0 OR pos_sales < 0"),
    "check_po_receipt_order": ("purchase_orders", ("purchase_orders",),
                               "SELECT * FROM purchase_orders WHERE received_date < po_create_date"),
    "check_ship_lag": ("sales_orders", ("sales_orders",),
                       "SELECT * FROM sales_orders WHERE ship_date - requested_ship_date >= 7"),
    "check_milestone_timestamps": ("shipment_events", ("shipment_events",),
                                   "SELECT * FROM shipment_events WHERE event_type IN ('PICKED_UP', 'DELIVERED')"
                                   " AND event_timestamp IS NULL"),
    "check_event_sequence": ("shipment_events", ("shipment_events",),
                             "SELECT * FROM (SELECT shipment_id,"
                             " max(CASE WHEN event_type = 'PICKED_UP' THEN event_timestamp END) AS picked_up_ts,"
                             " max(CASE WHEN event_type = 'DELIVERED' THEN event_timestamp END) AS delivered_ts"
                             " FROM shipment_events GROUP BY shipment_id) WHERE picked_up_ts >= delivered_ts"),
    "check_tracking_number": ("shipments", ("shipments",),
                              "SELECT * FROM shipments WHERE tracking_number IS NULL OR tracking_number = ''"),
    "check_pos_grain": ("retail_pos", ("retail_pos",),
                        "SELECT retailer_id, week_start_date, product_sku, count(*) AS occurrences FROM retail_pos"
                        " GROUP BY ALL HAVING count(*) > 1"),
    "check_marketing_grain": ("marketing_metrics", ("marketing_metrics",),
                              "SELECT performance_date, campaign_id, platform, count(*) AS occurrences"
                              " FROM marketing_metrics GROUP BY ALL HAVING count(*) > 1"),
}

NOT_NULL = [
    ("clean_taxonomy", "tax", ["mapping_type", "raw_value", "standard_value"]),
    ("clean_products", "products", ["product_sku"]),
    ("clean_product_hierarchy", "product_hierarchy", ["product_sku", "effective_start_date"]),
    ("clean_customers", "customers", ["customer_id"]),
    ("clean_sales_orders", "sales_orders", ["order_id", "order_line_id"]),
    ("clean_retail_pos", "retail_pos", ["retailer_id", "week_start_date", "product_sku"]),
    ("clean_campaigns", "campaigns", ["campaign_id", "campaign_start_date"]),
    ("clean_marketing_metrics", "marketing_metrics", ["performance_date", "campaign_id"]),
    ("clean_inventory", "inventory", ["snapshot_date", "warehouse_id", "product_sku"]),
    ("clean_purchase_orders", "purchase_orders", ["po_id", "po_line_id"]),
    ("clean_shipments", "shipments", ["shipment_id"]),
    ("clean_shipment_events", "shipment_events", ["shipment_id"]),
    ("dim_products", "dim_products", ["product_sku"]),
    ("dim_customers", "customers", ["customer_id"]),
    ("dim_dates", "dim_dates", ["date_key"]),
    ("shipment_fulfillment", "shipment_fulfillment", ["shipment_id"]),
    ("product_performance", "product_performance", ["product_sku"]),
]
UNIQUE = [
    ("clean_products", "products", "product_sku"), ("clean_product_hierarchy", "product_hierarchy", "product_sku"),
    ("clean_customers", "customers", "customer_id"), ("clean_campaigns", "campaigns", "campaign_id"),
    ("clean_shipments", "shipments", "shipment_id"), ("dim_products", "dim_products", "product_sku"),
    ("dim_customers", "customers", "customer_id"), ("dim_dates", "dim_dates", "date_key"),
    ("shipment_fulfillment", "shipment_fulfillment", "shipment_id"),
    ("product_performance", "product_performance", "product_sku"),
]

NOT_NULL_SQL = with_tables(tuple({cte for _, cte, _ in NOT_NULL}), " UNION ALL ".join(
    f"SELECT '{job}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {cte}"
    for job, cte, cols in NOT_NULL for c in cols))
UNIQUE_SQL = with_tables(tuple({cte for _, cte, _ in UNIQUE}), " UNION ALL ".join(
    f"SELECT '{job}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences"
    f" FROM {cte} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for job, cte, c in UNIQUE))

_ALL_CHECK_TABLES = tuple(sorted({cte for _, ctes, _ in CHECK_SQL.values() for cte in ctes}
                                 | {cte for _, cte, _ in NOT_NULL}))
QUALITY_REPORT_SQL = with_tables(_ALL_CHECK_TABLES, "SELECT check_name, table_name, 'warn' AS severity, failures,"
                                 " CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM ("
                                 + " UNION ALL ".join(
                                     [f"SELECT '{name}' AS check_name, '{table}' AS table_name,"
                                      f" (SELECT count(*) FROM ({sql})) AS failures"
                                      for name, (table, _, sql) in CHECK_SQL.items()]
                                     + ["SELECT 'check_not_null_keys', 'all', "
                                        + " + ".join(f"(SELECT count(*) FROM {cte} WHERE {c} IS NULL)"
                                                     for _, cte, cs in NOT_NULL for c in cs),
                                        "SELECT 'check_unique_keys', 'all', (SELECT count(*) FROM ("
                                        + " UNION ALL ".join(
                                            f"SELECT {c} FROM {cte} WHERE {c} IS NOT NULL GROUP BY {c}"
                                            f" HAVING count(*) > 1" for _, cte, c in UNIQUE) + "))"])
                                 + ")")


def _counts(tables: list[tuple[str, str]]) -> str:
    ctes = tuple(cte for _, cte in tables)
    return with_tables(ctes, " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {cte}" for name, cte in tables))


STAGING = [("taxonomy", "tax"), ("products", "products"), ("product_hierarchy", "product_hierarchy"),
           ("customers", "customers"), ("sales_orders", "sales_orders"), ("retail_pos", "retail_pos"),
           ("campaigns", "campaigns"), ("marketing_metrics", "marketing_metrics"), ("inventory", "inventory"),
           ("purchase_orders", "purchase_orders"), ("shipments", "shipments"),
           ("shipment_events", "shipment_events")]
DIMENSIONS = [("dim_products", "dim_products"), ("dim_customers", "customers"), ("dim_dates", "dim_dates")]
MARTS = [(m, m) for m in ("commercial_sales", "inventory_position", "shipment_fulfillment", "inbound_supply",
                          "marketing_performance", "product_performance")]
RAW = ["taxonomy_lookup_raw", "products_raw", "product_hierarchy_raw", "customers_raw", "sales_orders_raw",
       "retail_pos_raw", "marketing_campaigns_raw", "marketing_performance_raw", "inventory_snapshots_raw",
       "purchase_orders_raw", "shipments_raw", "shipment_events_raw"]

_PER_SKU = ("SELECT product_sku, max(total_units_sold) AS total_units_sold,"
            " max(total_marketing_spend) AS total_marketing_spend FROM product_performance"
            " WHERE product_sku IS NOT NULL GROUP BY product_sku")

REFERENCE_SQL: dict[str, str] = {
    "load_raw_tables": " UNION ALL ".join(
        f"SELECT '{r}' AS table_name, count(*) AS row_count FROM {r}" for r in RAW),
    "build_staging_tables": _counts(STAGING),
    "build_dimensions": _counts(DIMENSIONS),
    "build_marts": _counts(MARTS),
    "refresh_all": with_tables(_ALL_CHECK_TABLES + tuple(c for _, c in STAGING + DIMENSIONS + MARTS),
                               " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {cte}"
                                                  for name, cte in STAGING + DIMENSIONS + MARTS)
                               + f" UNION ALL SELECT 'quality_report', {len(CHECK_SQL) + 2}"),
    "quality_report": QUALITY_REPORT_SQL,
    "publish_product_performance": table_query("product_performance"),
    "stream_shipment_milestones": (
        f"SELECT shipment_id, min(CASE WHEN event_type = 'PICKED_UP' THEN {t('event_timestamp')} END) AS picked_up_ts,"
        f" max(CASE WHEN event_type = 'DELIVERED' THEN {t('event_timestamp')} END) AS delivered_ts,"
        " count(*) AS event_rows FROM shipment_events_raw GROUP BY shipment_id"),
    "merge_sales_order_batches": table_query("sales_orders"),
    "clean_taxonomy": table_query("tax"),
    "clean_products": table_query("products"),
    "clean_product_hierarchy": table_query("product_hierarchy"),
    "clean_customers": table_query("customers"),
    "clean_customers_exclude_first": table_query("customers_exclude_first"),
    "clean_sales_orders": table_query("sales_orders"),
    "clean_sales_orders_by_parsed_date": table_query("sales_orders_by_parsed_date"),
    "clean_retail_pos": table_query("retail_pos"),
    "clean_campaigns": table_query("campaigns"),
    "clean_marketing_metrics": table_query("marketing_metrics"),
    "clean_inventory": table_query("inventory"),
    "clean_purchase_orders": table_query("purchase_orders"),
    "clean_shipments": table_query("shipments"),
    "clean_shipment_events": table_query("shipment_events"),
    "dim_products": table_query("dim_products"),
    "dim_customers": table_query("customers"),
    "dim_dates": table_query("dim_dates"),
    "commercial_sales": table_query("commercial_sales"),
    "inventory_position": table_query("inventory_position"),
    "shipment_fulfillment": table_query("shipment_fulfillment"),
    "inbound_supply": table_query("inbound_supply"),
    "marketing_performance": table_query("marketing_performance"),
    "product_performance": table_query("product_performance"),
    "product_performance_dedup_campaigns": table_query("product_performance_deduped"),
    **{name: with_tables(ctes, sql) for name, (_, ctes, sql) in CHECK_SQL.items()},
    "check_not_null_keys": NOT_NULL_SQL,
    "check_unique_keys": UNIQUE_SQL,
    "sample_failures": with_tables(("commercial_sales",), (
        "SELECT * FROM commercial_sales WHERE gross_amount < 0 ORDER BY transaction_id NULLS FIRST,"
        " source_type NULLS FIRST, customer_id NULLS FIRST, product_sku NULLS FIRST, transaction_date NULLS FIRST,"
        " units NULLS FIRST, gross_amount NULLS FIRST, currency NULLS FIRST LIMIT 5")),
    "top_products": with_tables(("product_performance",), (
        "SELECT product_sku, total_units_sold, total_marketing_spend,"
        " CASE WHEN total_marketing_spend <> 0 THEN CAST(total_units_sold AS DOUBLE) / total_marketing_spend END"
        " AS units_per_spend, CAST(row_number() OVER (ORDER BY total_units_sold DESC NULLS LAST, product_sku)"
        f" AS INTEGER) AS sales_rank FROM ({_PER_SKU}) QUALIFY sales_rank <= 10")),
    "campaign_leaders": with_tables(("marketing_performance",), (
        "SELECT campaign_id, total_conversions, total_spend, CAST(row_number() OVER (ORDER BY total_conversions DESC,"
        " campaign_id) AS INTEGER) AS conversion_rank FROM (SELECT campaign_id, coalesce(sum(conversions), 0)"
        " AS total_conversions, coalesce(sum(spend), 0) AS total_spend FROM marketing_performance"
        " WHERE campaign_id IS NOT NULL GROUP BY campaign_id) QUALIFY conversion_rank <= 10")),
    "spend_vs_sales": with_tables(("product_performance",), (
        "SELECT product_sku, total_marketing_spend, CAST(rank() OVER (ORDER BY total_marketing_spend DESC)"
        " AS INTEGER) AS spend_rank, total_units_sold, CAST(rank() OVER (ORDER BY total_units_sold DESC)"
        f" AS INTEGER) AS sales_rank FROM ({_PER_SKU})")),
    "top_skus_by_units": with_tables(("commercial_sales",), (
        "SELECT product_sku, total_units, CAST(row_number() OVER (ORDER BY total_units DESC NULLS LAST,"
        " product_sku) AS INTEGER) AS units_rank FROM (SELECT product_sku, sum(units) AS total_units"
        " FROM commercial_sales WHERE product_sku IS NOT NULL GROUP BY product_sku) QUALIFY units_rank <= 10")),
    "current_stock": with_tables(("inventory_position",), (
        "SELECT warehouse_id, product_sku, snapshot_date, on_hand_qty, allocated_qty, available_qty, in_transit_qty,"
        " safety_stock_qty, inventory_status, weeks_of_supply, greatest(safety_stock_qty - available_qty, 0) AS shortfall_qty"
        " FROM inventory_position QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_sku ORDER BY snapshot_date"
        " DESC NULLS LAST, on_hand_qty NULLS FIRST, allocated_qty NULLS FIRST, available_qty NULLS FIRST,"
        " in_transit_qty NULLS FIRST, safety_stock_qty NULLS FIRST, unit_of_measure NULLS FIRST,"
        " inventory_status NULLS FIRST) = 1")),
    "marketing_roi": with_tables(("marketing_metrics", "campaigns_deduped"), (
        "SELECT *, CASE WHEN spend > 0 THEN revenue::DOUBLE / spend::DOUBLE END AS roi,"
        " CASE WHEN clicks > 0 THEN spend::DOUBLE / clicks::DOUBLE END AS cost_per_click,"
        " CASE WHEN conversions > 0 THEN spend::DOUBLE / conversions::DOUBLE END AS cost_per_conversion FROM ("
        "SELECT m.platform, c.region, m.currency, coalesce(sum(m.spend), 0) AS spend, coalesce(sum(m.revenue), 0) AS revenue,"
        " coalesce(sum(m.clicks), 0) AS clicks, coalesce(sum(m.conversions), 0) AS conversions"
        " FROM marketing_metrics m LEFT JOIN campaigns_deduped c USING (campaign_id) GROUP BY ALL)")),
    "order_fulfillment": with_tables(("sales_orders", "shipment_fulfillment"), (
        "SELECT order_id, count(line) AS order_lines, coalesce(sum(ordered_units), 0) AS ordered_units,"
        " coalesce(sum(line_units), 0) AS shipped_units, count(*) FILTER (late) AS late_lines, count(shipment) AS shipments,"
        " coalesce(sum(shipment_units), 0) AS shipment_units, count(delivered_ts) AS delivered_shipments,"
        " max(delivered_ts) AS last_delivered_ts FROM ("
        "SELECT order_id, 1 AS line, ordered_units, shipped_units AS line_units, ship_date > requested_ship_date AS late,"
        " NULL AS shipment, NULL AS shipment_units, NULL AS delivered_ts FROM sales_orders UNION ALL"
        " SELECT order_id, NULL, NULL, NULL, false, 1, shipped_units, delivered_ts FROM shipment_fulfillment) GROUP BY order_id")),
    "weekly_sales_calendar": with_tables(("commercial_sales", "dim_dates"), (
        "SELECT c.year, c.week_of_year, s.source_type, count(*) AS transactions, sum(s.units) AS units,"
        " sum(s.gross_amount) AS gross_amount FROM commercial_sales s JOIN dim_dates c"
        " ON s.transaction_date = c.date_key GROUP BY ALL")),
}
