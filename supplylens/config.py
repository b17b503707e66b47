"""Business rules held as configuration rather than inside the operators."""

from __future__ import annotations

import datetime as dt

# Customer names that the customer cleaning job removes.
EXCLUDED_CUSTOMER_NAMES: tuple[str, ...] = ("Riverside Market Place",)

# Known-bad partner records, each a set of column equalities that must all hold to drop a row.
EXCLUDED_WAREHOUSES: tuple[dict[str, str], ...] = ({"warehouse_id": "WH001"},)
EXCLUDED_SUPPLIERS: tuple[dict[str, str], ...] = (
    {"supplier_id": "SUP-004", "supplier_name": "Delta Plastic Works"},
)
EXCLUDED_CARRIERS: tuple[dict[str, str], ...] = (
    {"carrier_id": "CAR-004", "carrier_name": "Harbor Route Express", "service_level": "Express"},
)

# Literal label repairs applied while cleaning (search text, replacement).
CATEGORY_REPAIR = ("Play Sets", "Playsets")
AGE_GRADE_REPAIR = ("Ages 4 and up", "4+")
TAXONOMY_CODE_REPAIR = ("-NAM", "-NA")
UNKNOWN_COST = "unknown"

# Campaign channel relabelled when the campaign has a positive budget.
SOCIAL_CHANNEL = "Social"
PAID_SOCIAL_CHANNEL = "Paid Social"

# Status spellings restored on a case-insensitive match.
AVAILABLE_STATUS = "Available"
DELIVERED_STATUS = "Delivered"

# Event types that mark shipment milestones.
PICKUP_EVENT = "PICKED_UP"
DELIVERY_EVENT = "DELIVERED"

# Thresholds of the data-quality checks.
SHIP_LAG_DAYS = 7
SLOW_FULFILLMENT_DAYS = 30
OVER_RECEIPT_FACTOR = 3
ROI_RATIO = 50
SUPPLY_WEEKS_HIGH = 730
SUPPLY_WEEKS_LOW = -365

# Demand window of the weeks-of-supply calculation.
TRAILING_DAYS = 30

# Every check reports at this severity; violations never stop a build.
SEVERITY = "warn"


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The reporting date: the given one, or today's UTC date."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of
