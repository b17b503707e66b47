"""Summary reports over the marts: best sellers, campaign leaders and rank comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.operators import calendar_fields, guarded_ratio, rank_desc, sorted_sample, top_n

TOTAL = "decimal(28,4)"


def per_sku_totals(performance: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """One row per non-NULL SKU of the scorecard (its rows share their totals)."""
    return (performance.where(F.col("product_sku").isNotNull())
            .groupBy("product_sku").agg(*[F.max(c).alias(c) for c in cols]))


def top_products(performance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling SKUs by units, with spend, units per unit of spend and position."""
    totals = per_sku_totals(performance, ("total_units_sold", "total_marketing_spend"))
    order = [F.col("total_units_sold").desc_nulls_last(), F.col("product_sku").asc()]
    top = top_n(totals, order, n, "sales_rank")
    return top.select(
        "product_sku", "total_units_sold", "total_marketing_spend",
        guarded_ratio(F.col("total_units_sold"), F.col("total_marketing_spend")).alias("units_per_spend"),
        F.col("sales_rank").cast("int"),
    )


def campaign_totals(metrics: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign id: conversions and spend summed over its marketing-mart rows.

    The mart repeats each metric row once per campaign row of its id (once
    when the id has none), so the sums equal the metric sums times that
    count. Computing them that way reduces the metrics per campaign before
    any join instead of summing the repeated rows.
    """
    zero = F.lit(0).cast(TOTAL)
    per_campaign = metrics.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.sum("conversions").alias("__conversions"), F.sum("spend").alias("__spend"))
    copies = campaigns.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("__copies"))
    k = F.coalesce(F.col("__copies"), F.lit(1))
    return per_campaign.join(copies, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce(F.col("__conversions") * k, zero).cast(TOTAL).alias("total_conversions"),
        F.coalesce(F.col("__spend") * k, zero).cast(TOTAL).alias("total_spend"),
    )


def campaign_leaders(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` campaigns with most conversions, with their spend and position.

    ``totals`` is :func:`campaign_totals`; repeats from re-sent campaigns count.
    """
    order = [F.col("total_conversions").desc(), F.col("campaign_id").asc()]
    top = top_n(totals, order, n, "conversion_rank")
    return top.select("campaign_id", "total_conversions", "total_spend", F.col("conversion_rank").cast("int"))


def spend_vs_sales(performance: DataFrame) -> DataFrame:
    """Each SKU's marketing-spend rank beside its unit-sales rank (ties share a rank)."""
    totals = per_sku_totals(performance, ("total_marketing_spend", "total_units_sold"))
    ranked = rank_desc(rank_desc(totals, "total_marketing_spend", "spend_rank"), "total_units_sold", "sales_rank")
    return ranked.select("product_sku", "total_marketing_spend", "spend_rank", "total_units_sold", "sales_rank")


def top_skus_by_units(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs with most units across order lines and POS combined."""
    totals = (sales.where(F.col("product_sku").isNotNull()).groupBy("product_sku")
              .agg(F.sum("units").alias("total_units")))
    order = [F.col("total_units").desc_nulls_last(), F.col("product_sku").asc()]
    top = top_n(totals, order, n, "units_rank")
    return top.select("product_sku", "total_units", F.col("units_rank").cast("int"))


def weekly_sales_calendar(sales: DataFrame) -> DataFrame:
    """Unified sales summed per calendar year, week (weeks start Monday) and source.

    Year and week are the date dimension's fields of each transaction date,
    computed from the date itself, which gives the same values as a lookup in
    the dimension without joining it. Rows without a date are left out.
    """
    fields = calendar_fields(F.col("transaction_date"))
    dated = sales.where(F.col("transaction_date").isNotNull()).select(
        fields["year"].alias("year"), fields["week_of_year"].alias("week_of_year"), "source_type", "units",
        "gross_amount")
    return dated.groupBy("year", "week_of_year", "source_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("units").alias("units"),
        F.sum("gross_amount").alias("gross_amount"),
    )


def sample_failures(violations: DataFrame, n: int = 5) -> DataFrame:
    """A small ordered sample of a check's violations for display: first ``n`` rows by every column."""
    return sorted_sample(violations, n)
