"""Product totals after any sequence of changes against a count over the rows that remain."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest

from supplylens.plans import columns as C
from supplylens.streaming import ProductTotals

SCHEMAS = {
    "sales_orders": "product_sku string, ordered_units decimal(18,4)",
    "retail_pos": "product_sku string, pos_units decimal(18,4)",
    "inventory": "product_sku string, available_qty decimal(18,4)",
    "shipments": "product_sku string, shipped_units decimal(18,4)",
    "marketing_metrics": "campaign_id string, spend decimal(18,4), clicks decimal(18,4), conversions decimal(18,4)",
    "campaigns": "campaign_id string, product_sku string",
}
SKUS = ["SKU-1", "SKU-2", "SKU-3", None]


def random_row(rng, name):
    number = lambda: rng.choice([None, Decimal(rng.randint(-50, 500)) / 4])
    if name == "campaigns":
        return rng.choice(["A", "B", None]), rng.choice(SKUS)
    if name == "marketing_metrics":
        return rng.choice(["A", "B", "C", None]), number(), number(), number()
    return rng.choice(SKUS), number()


def expected_totals(held, sku):
    plain = lambda *names: sum((row[1] or 0) * n for name in names for row, n in held[name].items() if row[0] == sku)
    marketing = [0, 0, 0]
    copies = Counter()
    for (campaign, _), n in held["campaigns"].items():
        copies[campaign] += n
    for (campaign, of), n in held["campaigns"].items():
        for row, times in held["marketing_metrics"].items():
            if campaign is not None and of == sku and row[0] == campaign:
                marketing = [m + (v or 0) * times * n * copies[campaign] for m, v in zip(marketing, row[1:])]
    return [plain("sales_orders", "retail_pos"), plain("inventory"), plain("shipments"), *marketing]


def test_any_sequence_of_changes_equals_a_rebuild(spark, scratch_dir):
    rng = random.Random(5)
    products = spark.createDataFrame([(s, *[None] * (len(C.DIM_PRODUCTS) - 1)) for s in [*SKUS[:3], "SKU-9"]],
                                     ", ".join(f"{c} string" for c in C.DIM_PRODUCTS))
    totals = ProductTotals(spark, scratch_dir)
    with pytest.raises(ValueError, match="no totals"):
        totals.scorecard(products)
    held = {name: Counter() for name in SCHEMAS}
    for batch in range(3):
        changes = {}
        for name, schema in SCHEMAS.items():
            gone = rng.sample(sorted(held[name].elements(), key=str), held[name].total() // 2)
            new = [random_row(rng, name) for _ in range(6)]
            held[name].subtract(gone)
            held[name].update(new)
            changes[name] = spark.createDataFrame([(*r, -1) for r in gone] + [(*r, 1) for r in new], f"{schema}, change int")
        totals.refresh(f"batch {batch}", changes)
        totals.refresh(f"batch {batch}", changes)  # taken in once only
        got = {r.product_sku: [r[c] for c in C.PERFORMANCE_TOTALS] for r in totals.scorecard(products).collect()}
        assert got == {s: expected_totals(held, s) for s in [*SKUS[:3], "SKU-9"]}
