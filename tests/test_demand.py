"""Forecasts, campaign effects and baskets on small tables built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from supplylens.plans import demand


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def smoothed(units: list[float]) -> tuple:
    """Weight, level and error of the best fit, worked out week by week."""
    fits = []
    for weight in (0.05, 0.10, 0.15, 0.20, 0.25, 0.30):
        level, error = units[0], 0.0
        for x in units[1:]:
            error, level = error + (x - level) ** 2, weight * x + (1 - weight) * level
        fits.append((weight, level, error))
    least = min(f[2] for f in fits)
    return next(f for f in fits if f[2] <= least * 1.000000001)


def test_forecast_fits_each_history(spark):
    rng = random.Random(7)
    monday = day("2024-10-07")
    rows = [("trend", monday + dt.timedelta(7 * w + rng.randrange(7)), Decimal(10 * w + rng.randrange(5))) for w in range(12) for _ in range(2)]
    rows += [("even", monday + dt.timedelta(7 * w), Decimal(4)) for w in range(12)] + [("once", day("2024-12-23"), Decimal(3)), ("back", day("2024-12-23"), Decimal(-3))]
    rows += [("new", day("2024-12-30"), Decimal(9)), (None, monday, Decimal(1)), ("none", monday, None), ("gap", monday, Decimal(24))]
    sales = spark.createDataFrame(rows, "product_sku string, transaction_date date, units decimal(18,4)")
    got = {r.product_sku: tuple(r)[1:] for r in demand.forecast_demand(sales, day("2024-12-31")).collect()}
    assert set(got) == {"trend", "even", "once", "back", "gap"}  # the week of 30 December is not over
    assert got["even"] == (12, 0.05, 4.0, 0.0) and got["once"] == (1, 0.05, 3.0, None) and got["back"] == (1, 0.05, 0.0, None)
    for name in ("trend", "gap"):
        units = [float(sum(r[2] for r in rows if r[0] == name and 0 <= (r[1] - monday).days - 7 * w < 7)) for w in range(12)]
        weight, level, error = smoothed(units)
        assert got[name] == (12, weight, pytest.approx(level), pytest.approx((error / 11) ** 0.5))
    # On a Monday the week before is over.
    assert {r.product_sku: r.weeks for r in demand.forecast_demand(sales, day("2025-01-06")).collect()}["new"] == 1


def test_uplift_compares_equal_periods(spark):
    campaigns = spark.createDataFrame(
        [(i, i.upper(), sku, start and day(start), end and day(end)) for i, sku, start, end in (
            ("a", "S", "2024-03-11", "2024-03-20"), ("b", "S", "2024-02-01", "2024-03-01"), ("c", "S", "2024-02-01", "2024-02-29"),
            ("d", "S", "2024-03-21", "2024-03-22"), ("e", None, "2024-03-11", "2024-03-20"), ("f", "S", "2024-03-20", "2024-03-11"), ("g", "T", "2024-03-11", "2024-03-11"))],
        "campaign_id string, campaign_name string, product_sku string, campaign_start_date date, campaign_end_date date")
    sales = spark.createDataFrame([("S", day(d), Decimal(u)) for d, u in (
        ("2024-02-29", 1000), ("2024-03-01", 3), ("2024-03-10", 5), ("2024-03-11", 10), ("2024-03-20", 6), ("2024-03-21", 500))],
        "product_sku string, transaction_date date, units decimal(18,4)")
    spend = spark.createDataFrame([("a", Decimal(2)), ("a", Decimal(3))], "campaign_id string, spend decimal(18,4)")
    got = {r.campaign_id: tuple(r)[5:] for r in demand.campaign_uplift(campaigns, sales, spend).collect()}
    assert got["a"] == (10, 16, 8, 8, 1.0, 1, 5)  # b ends on the first day before; c and d only touch
    assert got["g"] == (1, 0, 0, 0, None, 0, 0)
    assert got["e"] == got["f"] == (None, None, None, None, None, None, 0)


def test_baskets_count_products_once_an_order(spark):
    rows = [("o1", "A"), ("o1", "A"), ("o1", "B"), ("o2", "A"), ("o2", "B"), ("o2", "C"), ("o3", "C"), ("o3", None), ("o4", None)]
    orders = spark.createDataFrame(rows, "order_id string, product_sku string")
    assert [tuple(r) for r in demand.products_bought_together(orders).collect()] == [("A", "B", 2, 2, 2, 1.5)]
    assert demand.products_bought_together(orders, 1).count() == 3
