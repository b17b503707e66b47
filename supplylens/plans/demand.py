"""What drives demand: weekly forecasts, the effect of campaigns, and products that are ordered together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.plans.marts import TOTAL

#: Weights of the latest week that a forecast may use.
SMOOTHING = (0.05, 0.10, 0.15, 0.20, 0.25, 0.30)
#: Errors this close to the least one count as equal to it, and smaller ones as none.
TOLERANCE = 1.000000001
NO_ERROR = 0.000001


def forecast_demand(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Weekly unit sales expected of each product, by exponential smoothing fitted to its own history.

    A history runs from the product's first week with sales to the last week that
    is over by ``as_of``, with 0 for weeks without sales. The weight with the least
    error of one-week forecasts is taken, the smaller one if errors are equal.
    """
    last = as_of - dt.timedelta(days=as_of.weekday() + 7)  # the Monday of the last week that is over
    weekly = (sales.where("product_sku is not null and transaction_date is not null and units is not null")
              .groupBy("product_sku", F.date_trunc("week", "transaction_date").cast("date").alias("week"))
              .agg(F.sum("units").cast("double").alias("units")).where(F.col("week") <= F.lit(last)))
    known = weekly.groupBy("product_sku").agg(F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("known"))
    every = F.sequence("first", F.lit(last), F.expr("interval 7 days"))
    series = known.select("product_sku", F.transform(every, lambda week: F.coalesce(F.col("known")[week], F.lit(0.0))).alias("units"))

    def fitted(weight: float) -> Column:
        start = F.struct(F.col("units")[0].alias("level"), F.lit(0.0).alias("error"))
        return F.aggregate(F.slice("units", F.lit(2), F.size("units")), start, lambda fit, units: F.struct(
            (weight * units + (1 - weight) * fit["level"]).alias("level"),
            (fit["error"] + (units - fit["level"]) * (units - fit["level"])).alias("error")),
            lambda fit: F.struct(F.lit(weight).alias("smoothing"), fit["level"].alias("level"), fit["error"].alias("error")))

    fits = series.select("product_sku", F.size("units").alias("weeks"), F.array(*[fitted(a) for a in SMOOTHING]).alias("fits"))
    least = fits.withColumn("least", F.array_min(F.transform("fits", lambda fit: fit["error"])))
    best = least.select("product_sku", "weeks", F.filter("fits", lambda fit: fit["error"] <= F.col("least") * TOLERANCE)[0].alias("fit"))
    error = F.sqrt(F.col("fit.error") / (F.col("weeks") - 1))
    return best.select("product_sku", "weeks", F.col("fit.smoothing").alias("smoothing"), F.greatest("fit.level", F.lit(0.0)).alias("weekly_forecast"),
                       F.when(F.col("weeks") > 1, F.when(error < NO_ERROR, 0.0).otherwise(error)).alias("forecast_error"))


def campaign_uplift(campaigns: DataFrame, sales: DataFrame, metrics: DataFrame) -> DataFrame:
    """Unit sales of each campaign's product during its flight, against as many days before.

    ``campaigns`` has one row per ``campaign_id``. Sales and the starts and ends of
    flights are summed up to every day that is asked for, so each figure is the
    difference of two running totals and no campaign meets its sales one by one.
    ``other_campaigns`` counts flights of the same product that share a day with
    either period.
    """
    start, end = F.col("campaign_start_date"), F.col("campaign_end_date")
    length = F.datediff(end, start) + 1
    flights = campaigns.where(F.col("product_sku").isNotNull() & (end >= start)).select(
        "campaign_id", "product_sku", start.alias("start"), end.alias("end"), length.alias("flight_days"))
    days = {"during": F.col("end"), "before": F.date_sub("start", 1), "earlier": F.date_sub("start", F.col("flight_days") + 1)}
    asked = flights.select("campaign_id", "product_sku", F.explode(F.map_from_arrays(
        F.array(*map(F.lit, days)), F.array(*days.values()))).alias("point", "day"))

    def events(df: DataFrame, day: str, **counts: Column) -> DataFrame:
        none = {"units": F.lit(None).cast(TOTAL), "starts": F.lit(0), "ends": F.lit(0)}
        return df.select("product_sku", F.col(day).alias("day"), *[counts.get(name, zero).alias(name) for name, zero in none.items()])

    timeline = (events(sales.where("product_sku is not null and transaction_date is not null"), "transaction_date", units=F.col("units").cast(TOTAL))
                .unionByName(events(flights, "start", starts=F.lit(1))).unionByName(events(flights, "end", ends=F.lit(1)))
                .unionByName(events(asked, "day")).groupBy("product_sku", "day")
                .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    so_far = Window.partitionBy("product_sku").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = timeline.select("product_sku", "day", *[F.sum(c).over(so_far).alias(c) for c in ("units", "starts", "ends")])

    def at(point: str, value: str) -> Column:
        return F.max(F.when(F.col("point") == point, F.col(value)))

    effects = asked.join(totals, ["product_sku", "day"]).groupBy("campaign_id").agg(
        (at("during", "units") - at("before", "units")).cast(TOTAL).alias("units_during"),
        (at("before", "units") - at("earlier", "units")).cast(TOTAL).alias("units_before"),
        (at("during", "starts") - at("earlier", "ends") - 1).alias("other_campaigns"))
    spent = metrics.groupBy("campaign_id").agg(F.sum("spend").alias("spend"))
    extra = F.col("units_during") - F.col("units_before")
    return (campaigns.join(flights.select("campaign_id", "flight_days"), "campaign_id", "left").join(effects, "campaign_id", "left")
            .join(spent, "campaign_id", "left").select(
                "campaign_id", "campaign_name", "product_sku", "campaign_start_date", "campaign_end_date", "flight_days", "units_during",
                "units_before", extra.cast("decimal(29,4)").alias("extra_units"),
                F.when(F.col("units_before") > 0, extra.cast("double") / F.col("units_before").cast("double")).alias("uplift"),
                "other_campaigns", F.coalesce("spend", F.lit(0)).cast(TOTAL).alias("spend")))


def products_bought_together(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products found together in ``min_orders`` orders or more, with how much oftener than by chance (``lift``).

    A product counts once an order. Those in fewer orders than a pair needs are
    dropped before any pair is built.
    """
    baskets = orders.where("product_sku is not null").select("order_id", "product_sku").distinct()
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    sizes = baskets.groupBy("product_sku").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    common = baskets.join(sizes, "product_sku")
    left, right = (common.select("order_id", F.col("product_sku").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    pairs = left.join(right, "order_id").where("product_a < product_b").groupBy("product_a", "product_b", "orders_a", "orders_b").agg(
        F.count("*").alias("orders_together")).where(F.col("orders_together") >= min_orders)
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * total / chance).alias("lift"))
