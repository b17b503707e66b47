"""The product scorecard kept up to date from changed rows of its facts.

Every total of the scorecard is built from sums, and a sum can take rows back.
So a refresh reads only what changed: rows that were added and rows that were
withdrawn (a corrected row is both). Each refresh writes its own sums, one row
per product and campaign, and then a row in a log; a refresh that was stopped
half-way leaves the totals as they were and is simply run again. Any sequence of
changes ends in the same totals as a full rebuild from the rows that remain.

Campaigns are the one total that is no plain sum: a campaign that was sent k
times counts k*k times. Its copies and its metrics are therefore kept apart and
multiplied only when the scorecard is read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from supplylens.operators import combine_rollups
from supplylens.plans import columns as C
from supplylens.plans.marts import TOTAL
from supplylens.sources import table_path

KEYS = ("campaign_id", "product_sku")
#: What each cleaned fact adds to the sums: the keys it is counted under, and the sum that each measure goes to.
FACTS = {
    "sales_orders": (("product_sku",), {"units_sold": "ordered_units"}),
    "retail_pos": (("product_sku",), {"units_sold": "pos_units"}),
    "inventory": (("product_sku",), {"inventory_available": "available_qty"}),
    "shipments": (("product_sku",), {"units_shipped": "shipped_units"}),
    "marketing_metrics": (("campaign_id",), {"spend": "spend", "clicks": "clicks", "conversions": "conversions"}),
    "campaigns": (("campaign_id", "product_sku"), {"campaign_rows": None}),
}
SUMS = ("units_sold", "inventory_available", "units_shipped", "spend", "clicks", "conversions", "campaign_rows")
LOG = "version int, batch string"


def changed_sums(changes: Mapping[str, DataFrame]) -> DataFrame:
    """What changed rows add to the sums of each product and campaign.

    ``changes`` maps names of ``FACTS`` to their cleaned rows with a column
    ``change``: 1 for an added row, -1 for a withdrawn one. Missing measures add nothing.
    """
    parts = []
    for name, rows in changes.items():
        keys, measures = FACTS[name]
        key = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in KEYS]
        amount = {out: F.col(column) if column else F.lit(1) for out, column in measures.items()}
        parts.append(rows.groupBy(*key).agg(*[
            F.sum(amount.get(s, F.lit(0)).cast(TOTAL) * F.col("change")).cast("decimal(38,4)").alias(s) for s in SUMS]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return summed(out)


def summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("decimal(38,4)").alias(s) for s in SUMS])


class ProductTotals:
    """Sums of the scorecard's facts under ``root``, changed batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = table_path(self.root, "refreshes")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG)

    def _sums_path(self, version: int) -> str:
        return table_path(self.root, f"sums/{version}")

    def refresh(self, batch: str, changes: Mapping[str, DataFrame]) -> None:
        """Take in the changed rows known as ``batch``; a batch that was taken in before is left out."""
        done = {r.batch: r.version for r in self._log().collect()}
        if batch in done:
            return
        version = max(done.values(), default=0) + 1
        changed_sums(changes).write.mode("overwrite").parquet(self._sums_path(version))
        self.spark.createDataFrame([(version, batch)], LOG).coalesce(1).write.mode("append").parquet(self.log_path)

    def scorecard(self, products: DataFrame) -> DataFrame:
        """The scorecard of the product dimension ``products`` with the current totals, 0 where there are none."""
        versions = [r.version for r in self._log().select("version").collect()]
        if not versions:
            raise ValueError(f"no totals in {self.root}")
        sums = summed(self.spark.read.parquet(*[self._sums_path(v) for v in versions]))
        plain = sums.groupBy("product_sku").agg(
            F.sum("units_sold").alias("total_units_sold"), F.sum("inventory_available").alias("total_inventory_available"),
            F.sum("units_shipped").alias("total_units_shipped"))
        metrics = ("spend", "clicks", "conversions")
        campaigns = sums.where("campaign_id is not null").groupBy("campaign_id").agg(
            F.sum("campaign_rows").cast("long").alias("copies"), *[F.sum(m).cast(TOTAL).alias(m) for m in metrics])
        marketing = (sums.where("campaign_rows <> 0").select("campaign_id", "product_sku", F.col("campaign_rows").cast("long").alias("rows"))
                     .join(campaigns, "campaign_id").groupBy("product_sku")
                     .agg(*[F.sum(F.col(m) * (F.col("copies") * F.col("rows"))).cast(TOTAL).alias(f"total_marketing_{m}") for m in metrics]))
        return combine_rollups(products, [plain, marketing], "product_sku", C.PERFORMANCE_TOTALS, TOTAL).select(
            *C.DIM_PRODUCTS, *C.PERFORMANCE_TOTALS)
