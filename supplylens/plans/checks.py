"""Business-rule data-quality checks.

Each check takes the table it tests and returns the violating rows, every
occurrence, with the table's columns unchanged. A comparison involving NULL
is never a violation. Checks only report: nothing here raises.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens import config
from supplylens.operators import event_milestones, find_coverage_gaps, find_orphans
from supplylens.operators.validation import check_unique_combination


def row_check(condition: Callable[..., Column]) -> Callable[..., DataFrame]:
    """A check of single rows: called with a table, it returns the rows for which ``condition`` is true.

    The condition stays available as ``condition``, so one pass over a table can count the
    violations of all its checks.
    """
    @wraps(condition)
    def check(df: DataFrame, *args, **options) -> DataFrame:
        return df.where(condition(*args, **options))  # NULL is not a violation

    check.condition = condition
    return check


# Cleaned feeds.

@row_check
def check_inventory_balance() -> Column:
    """Snapshots where on hand minus allocated differs from available (exact decimals)."""
    return (F.col("on_hand_qty") - F.col("allocated_qty")) != F.col("available_qty")


@row_check
def check_inventory_negatives() -> Column:
    """Snapshots with negative on-hand, allocated or available stock."""
    return (F.col("on_hand_qty") < 0) | (F.col("allocated_qty") < 0) | (F.col("available_qty") < 0)


@row_check
def check_campaign_dates() -> Column:
    """Campaigns that start after they end; equal dates pass."""
    return F.col("campaign_start_date") > F.col("campaign_end_date")


@row_check
def check_marketing_funnel() -> Column:
    """Daily rows whose funnel is not strictly decreasing, or whose video views reach impressions.

    Flags when ``not (impressions > clicks and clicks > conversions)`` or
    ``not (impressions > video_views)`` is true, so an all-zero row fires.
    """
    imp, clicks, conv, views = (F.col(c) for c in ("impressions", "clicks", "conversions", "video_views"))
    return ~((imp > clicks) & (clicks > conv)) | ~(imp > views)


@row_check
def check_pos_negatives() -> Column:
    """POS rows with negative units or sales (returns)."""
    return (F.col("pos_units") < 0) | (F.col("pos_sales") < 0)


@row_check
def check_po_receipt_order() -> Column:
    """PO lines received before they were created."""
    return F.col("received_date") < F.col("po_create_date")


@row_check
def check_ship_lag(days: int = config.SHIP_LAG_DAYS) -> Column:
    """Order lines shipped ``days`` or more whole days after the requested ship date."""
    return F.datediff("ship_date", "requested_ship_date") >= days


@row_check
def check_milestone_timestamps() -> Column:
    """Pickup or delivery events whose timestamp is missing or could not be parsed."""
    milestone = F.col("event_type").isin(config.PICKUP_EVENT, config.DELIVERY_EVENT)
    return milestone & F.col("event_timestamp").isNull()


def check_event_sequence(events: DataFrame) -> DataFrame:
    """Shipments whose latest pickup is at or after their latest delivery.

    Uses the latest pickup (a repeat pickup scan after delivery fires), unlike
    the fulfillment mart, which uses the first. NULL shipment ids form one group.
    """
    latest = event_milestones(events, "shipment_id", {
        "picked_up_ts": (config.PICKUP_EVENT, "max"),
        "delivered_ts": (config.DELIVERY_EVENT, "max"),
    })
    return latest.where(F.col("picked_up_ts") >= F.col("delivered_ts")).select(
        "shipment_id", "picked_up_ts", "delivered_ts")


@row_check
def check_tracking_number() -> Column:
    """Shipments whose tracking number is NULL or exactly empty, whatever their status."""
    tracking = F.col("tracking_number")
    return tracking.isNull() | (tracking == "")


def check_pos_grain(retail_pos: DataFrame) -> DataFrame:
    """(retailer, week, SKU) combinations occurring more than once, with their count."""
    return check_unique_combination(retail_pos, ["retailer_id", "week_start_date", "product_sku"])


def check_marketing_grain(metrics: DataFrame) -> DataFrame:
    """(date, campaign, platform) combinations occurring more than once, with their count."""
    return check_unique_combination(metrics, ["performance_date", "campaign_id", "platform"])


# Marts.

@row_check
def check_negative_gross() -> Column:
    """Unified sales rows with a negative gross amount."""
    return F.col("gross_amount") < 0


def check_orphan_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Unified sales rows whose SKU is not in the product dimension (NULL SKUs included)."""
    return find_orphans(sales, products, "product_sku")


@row_check
def check_negative_available() -> Column:
    """Inventory positions with negative available stock."""
    return F.col("available_qty") < 0


@row_check
def check_supply_outliers(low: float = config.SUPPLY_WEEKS_LOW, high: float = config.SUPPLY_WEEKS_HIGH) -> Column:
    """Inventory positions whose weeks of supply is above ``high`` or below ``low``."""
    weeks = F.col("weeks_of_supply")
    return (weeks > high) | (weeks < low)


@row_check
def check_spend_click_mismatch() -> Column:
    """Marketing rows with spend but no clicks, or clicks but no spend."""
    spend, clicks = F.col("spend"), F.col("clicks")
    return ((spend > 0) & (clicks == 0)) | ((spend == 0) & (clicks > 0))


@row_check
def check_roi_outliers(ratio: float = config.ROI_RATIO) -> Column:
    """Marketing rows whose revenue exceeds ``ratio`` times spend, in exact division.

    Zero or NULL spend never fires.
    """
    roi = F.try_divide(F.col("revenue"), F.col("spend"))
    return (F.col("spend") != 0) & (roi > ratio)


@row_check
def check_over_receipt(factor: float = config.OVER_RECEIPT_FACTOR) -> Column:
    """PO lines that received more than ``factor`` times the ordered quantity."""
    return F.col("received_qty") > F.lit(factor) * F.col("ordered_qty")


@row_check
def check_inbound_receipt_order() -> Column:
    """Inbound supply lines received before the PO was created."""
    return check_po_receipt_order.condition()


def check_product_coverage(performance: DataFrame, sales: DataFrame, position: DataFrame) -> DataFrame:
    """Scorecard rows whose SKU has no sales or no inventory rows; each such row once."""
    return find_coverage_gaps(performance, {"sales": sales, "inventory": position}, "product_sku")


@row_check
def check_slow_fulfillment(days: float = config.SLOW_FULFILLMENT_DAYS) -> Column:
    """Shipments that took more than ``days`` days from first pickup to last delivery."""
    return F.col("fulfillment_duration_days") > days


@row_check
def check_negative_duration() -> Column:
    """Shipments delivered before they were first picked up; equal times pass."""
    return F.col("delivered_ts") < F.col("picked_up_ts")
