"""Reference SQL (DuckDB dialect) for stock flows, costs, parent customers, reorders and label suggestions."""

from __future__ import annotations

from supplylens.plans.labels import MAPPED_COLUMNS
from supplylens.plans.sql.reference import AS_OF, with_tables

ROLLING_SUPPLY = with_tables(("inventory", "commercial_sales"), """
SELECT *, CASE WHEN avg_daily_sales > 0 THEN available_qty::DOUBLE / avg_daily_sales / 7 END AS weeks_of_supply FROM (
  SELECT i.*, coalesce((SELECT sum(s.units)::DOUBLE / 30 FROM commercial_sales s WHERE s.product_sku = i.product_sku
    AND s.transaction_date >= i.snapshot_date - 30 AND s.transaction_date < i.snapshot_date), 0) AS avg_daily_sales FROM inventory i)""")

STOCK_LEDGER = with_tables(("inventory", "purchase_orders", "shipments"), """
SELECT *, on_hand_qty - (previous_on_hand + received_qty - shipped_qty) AS unexplained_qty FROM (
  SELECT warehouse_id, product_sku, previous_date, snapshot_date, previous_on_hand,
    coalesce((SELECT sum(received_qty) FROM purchase_orders p WHERE p.warehouse_id = s.warehouse_id AND p.product_sku = s.product_sku
      AND received_date > previous_date AND received_date <= snapshot_date), 0) AS received_qty,
    coalesce((SELECT sum(shipped_units) FROM shipments h WHERE h.warehouse_id = s.warehouse_id AND h.product_sku = s.product_sku
      AND ship_date > previous_date AND ship_date <= snapshot_date), 0) AS shipped_qty, on_hand_qty
  FROM (SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(on_hand_qty) OVER w AS previous_on_hand FROM (
      SELECT * FROM inventory WHERE warehouse_id IS NOT NULL AND product_sku IS NOT NULL AND snapshot_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_sku, snapshot_date ORDER BY on_hand_qty NULLS FIRST) = 1)
    WINDOW w AS (PARTITION BY warehouse_id, product_sku ORDER BY snapshot_date)) s
  WHERE previous_date IS NOT NULL)""")

FIFO_COST = with_tables(("sales_orders", "purchase_orders"), """
SELECT order_id, order_line_id, product_sku, ship_date, po_id, po_line_id, units, unit_cost, currency, units * unit_cost AS cost FROM (
  WITH o AS (SELECT *, sum(shipped_units) OVER (PARTITION BY product_sku ORDER BY ship_date, order_id, order_line_id) AS taken_to
      FROM sales_orders WHERE ship_date IS NOT NULL AND shipped_units > 0),
    p AS (SELECT *, sum(received_qty) OVER (PARTITION BY product_sku ORDER BY received_date, po_id, po_line_id) AS given_to
      FROM purchase_orders WHERE received_date IS NOT NULL AND received_qty > 0)
  SELECT o.order_id, o.order_line_id, o.product_sku, o.ship_date, p.po_id, p.po_line_id,
    least(taken_to, given_to) - greatest(taken_to - shipped_units, given_to - received_qty) AS units, p.unit_cost, p.currency
  FROM o JOIN p ON o.product_sku = p.product_sku AND taken_to > given_to - received_qty AND given_to > taken_to - shipped_units
  UNION ALL
  SELECT order_id, order_line_id, o.product_sku, ship_date, NULL, NULL,
    CASE WHEN o.product_sku IS NULL THEN shipped_units ELSE least(shipped_units, taken_to - coalesce(supply, 0)) END, NULL, NULL
  FROM o LEFT JOIN (SELECT product_sku, max(given_to) AS supply FROM p GROUP BY product_sku) t ON o.product_sku = t.product_sku
  WHERE o.product_sku IS NULL OR taken_to > coalesce(supply, 0))""")

PARENT_SALES = with_tables(("commercial_sales", "customers"), """
SELECT parent_id, n.customer_name AS parent_name, currency, customers, transactions, units, gross_amount FROM (
  SELECT coalesce(root, s.customer_id) AS parent_id, currency, count(DISTINCT s.customer_id) AS customers, count(*) AS transactions,
    sum(units) AS units, sum(gross_amount) AS gross_amount
  FROM commercial_sales s LEFT JOIN (
    WITH RECURSIVE up AS (SELECT customer_id AS id, parent_customer_id AS parent FROM customers WHERE parent_customer_id <> ''),
      walk AS (SELECT id AS start, [id] AS path FROM up UNION ALL
        SELECT start, list_append(path, parent) FROM walk JOIN up ON up.id = path[-1] WHERE NOT list_contains(path, parent))
    SELECT start, CASE WHEN parent IS NULL THEN path[-1] ELSE list_min(path[list_position(path, parent):]) END AS root
    FROM (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY len(path) DESC) = 1) LEFT JOIN up ON up.id = path[-1]
  ) ON start = s.customer_id GROUP BY ALL) LEFT JOIN customers n ON n.customer_id = parent_id""")

REORDER_PLAN = with_tables(("inventory_position", "inbound_supply", "commercial_sales"), f"""
SELECT *, greatest(safety_stock_qty::DOUBLE + avg_daily_sales * lead_days - available_qty::DOUBLE - on_order_qty::DOUBLE, 0) AS reorder_qty FROM (
  SELECT product_sku, available_qty, safety_stock_qty, coalesce((SELECT sum(ordered_qty - received_qty) FROM inbound_supply p
      WHERE p.product_sku = k.product_sku AND po_status IN ('OPEN', 'PARTIALLY_RECEIVED') AND ordered_qty > received_qty), 0) AS on_order_qty,
    coalesce((SELECT sum(units)::DOUBLE / 30 FROM commercial_sales s WHERE s.product_sku = k.product_sku
      AND transaction_date >= {AS_OF} - 30), 0) AS avg_daily_sales,
    coalesce((SELECT avg(received_date - po_create_date) FROM inbound_supply p WHERE p.product_sku = k.product_sku AND received_date >= po_create_date),
      (SELECT avg(received_date - po_create_date) FROM inbound_supply p WHERE received_date >= po_create_date), 0) AS lead_days
  FROM (SELECT product_sku, sum(available_qty) AS available_qty, sum(safety_stock_qty) AS safety_stock_qty FROM (
    SELECT * FROM inventory_position WHERE product_sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_sku ORDER BY snapshot_date DESC NULLS LAST, on_hand_qty NULLS FIRST,
      allocated_qty NULLS FIRST, available_qty NULLS FIRST, in_transit_qty NULLS FIRST, safety_stock_qty NULLS FIRST) = 1) GROUP BY product_sku) k)""")

STALLED_SHIPMENTS = with_tables(("shipment_events",), """
SELECT shipment_id, picked_up_ts, last_event_ts, delivered_ts FROM (
  SELECT shipment_id, min(event_timestamp) FILTER (event_type = 'PICKED_UP') AS picked_up_ts, max(event_timestamp) AS last_event_ts,
    min(event_timestamp) FILTER (event_type = 'DELIVERED') AS delivered_ts FROM shipment_events GROUP BY shipment_id)
WHERE picked_up_ts + INTERVAL 30 DAY < (SELECT max(event_timestamp) FROM shipment_events)
  AND (delivered_ts IS NULL OR delivered_ts > picked_up_ts + INTERVAL 30 DAY)""")

_SPELLINGS = " UNION ALL ".join(f"SELECT '{kind}' AS mapping_type, {column} AS raw_value FROM {feed}"
                                for kind, columns in MAPPED_COLUMNS.items() for feed, column in columns)
SUGGESTED_RULES = with_tables(("tax",), f"""
SELECT mapping_type, raw_value, row_count, suggested_value, distance FROM (
  WITH spelled AS (SELECT mapping_type, raw_value, count(*) AS row_count FROM ({_SPELLINGS}) WHERE trim(raw_value) <> '' GROUP BY ALL),
    rule AS (SELECT * FROM tax WHERE mapping_type <> 'status' OR domain = 'supply_chain'),
    standard AS (SELECT mapping_type, standard_value AS value FROM rule UNION SELECT mapping_type, raw_value FROM spelled
      WHERE mapping_type = 'sku_normalization' AND regexp_full_match(raw_value, 'SKU-[0-9]+')),
    label AS (SELECT * FROM spelled s WHERE NOT EXISTS (SELECT 1 FROM standard t WHERE t.mapping_type = s.mapping_type AND t.value = s.raw_value)
      AND NOT EXISTS (SELECT 1 FROM rule r WHERE r.mapping_type = s.mapping_type
        AND (r.raw_value = s.raw_value OR r.mapping_type = 'status' AND lower(r.raw_value) = lower(s.raw_value)))),
    near AS (SELECT l.mapping_type, l.raw_value, t.value, levenshtein(lower(trim(l.raw_value)), lower(trim(t.value))) AS distance
      FROM label l JOIN standard t USING (mapping_type) WHERE abs(length(trim(l.raw_value)) - length(trim(t.value))) <= 2),
    best AS (SELECT * FROM near WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY mapping_type, raw_value))
  SELECT l.*, value AS suggested_value, distance FROM label l LEFT JOIN best USING (mapping_type, raw_value))""")

CAMPAIGN_UPLIFT = with_tables(("campaigns_deduped", "commercial_sales", "marketing_metrics"), """
SELECT campaign_id, campaign_name, product_sku, campaign_start_date, campaign_end_date, flight_days, units_during, units_before,
  units_during - units_before AS extra_units,
  CASE WHEN units_before > 0 THEN (units_during - units_before)::DOUBLE / units_before::DOUBLE END AS uplift, other_campaigns, spend FROM (
  SELECT c.*, CASE WHEN flight_days IS NOT NULL THEN coalesce((SELECT sum(units) FROM commercial_sales s WHERE s.product_sku = c.product_sku
      AND transaction_date >= campaign_start_date AND transaction_date <= campaign_end_date), 0) END AS units_during,
    CASE WHEN flight_days IS NOT NULL THEN coalesce((SELECT sum(units) FROM commercial_sales s WHERE s.product_sku = c.product_sku
      AND transaction_date < campaign_start_date AND transaction_date >= campaign_start_date - flight_days), 0) END AS units_before,
    CASE WHEN flight_days IS NOT NULL THEN (SELECT count(*) - 1 FROM campaigns_deduped o WHERE o.product_sku = c.product_sku
      AND o.campaign_end_date >= o.campaign_start_date AND o.campaign_start_date <= c.campaign_end_date
      AND o.campaign_end_date >= c.campaign_start_date - flight_days) END AS other_campaigns,
    coalesce((SELECT sum(m.spend) FROM marketing_metrics m WHERE m.campaign_id = c.campaign_id), 0) AS spend
  FROM (SELECT *, CASE WHEN campaign_end_date >= campaign_start_date AND product_sku IS NOT NULL
    THEN (campaign_end_date - campaign_start_date + 1)::INTEGER END AS flight_days FROM campaigns_deduped) c)""")

BOUGHT_TOGETHER = with_tables(("sales_orders",), """
SELECT a.product_sku AS product_a, b.product_sku AS product_b, count(*) AS orders_together, any_value(a.orders) AS orders_a,
  any_value(b.orders) AS orders_b, count(*)::DOUBLE * any_value(a.n) / (any_value(a.orders) * any_value(b.orders)) AS lift
FROM (SELECT *, count(*) OVER (PARTITION BY product_sku) AS orders, (SELECT count(DISTINCT order_id) FROM sales_orders WHERE product_sku IS NOT NULL) AS n
    FROM (SELECT DISTINCT order_id, product_sku FROM sales_orders WHERE product_sku IS NOT NULL)) a
  JOIN (SELECT *, count(*) OVER (PARTITION BY product_sku) AS orders
    FROM (SELECT DISTINCT order_id, product_sku FROM sales_orders WHERE product_sku IS NOT NULL)) b
  ON a.order_id = b.order_id AND a.product_sku < b.product_sku GROUP BY 1, 2 HAVING count(*) >= 2""")

FLOW_SQL = {
    "campaign_uplift": CAMPAIGN_UPLIFT,
    "products_bought_together": BOUGHT_TOGETHER,
    "rolling_weeks_of_supply": ROLLING_SUPPLY,
    "stock_ledger": STOCK_LEDGER,
    "fifo_cost_of_sales": FIFO_COST,
    "parent_customer_sales": PARENT_SALES,
    "reorder_plan": REORDER_PLAN,
    "stream_stalled_shipments": STALLED_SHIPMENTS,
    "suggest_taxonomy_rules": SUGGESTED_RULES,
}
