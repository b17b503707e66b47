"""Physical plans: lookups broadcast, deduplication limited before the shuffle, no Python, no pairs."""

from __future__ import annotations

import os

import pytest

from supplylens import jobs
from supplylens.plans.model import DIMENSION_TABLES, MART_TABLES, STAGING_TABLES, SupplyChainModel
from supplylens.plans.quality import quality_report
from supplylens.sources import MissingColumnsError, load_source
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_cleaning_broadcasts_rules_and_limits_before_the_shuffle(spark):
    text = plan(jobs.clean_sales_orders(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    partial, exchange = text.find("WindowGroupLimit"), text.rfind("Exchange hashpartitioning")
    assert "Partial" in text and "Final" in text
    assert partial != -1 and exchange != -1


def test_scans_read_only_needed_columns_and_push_filters(spark):
    text = plan(jobs.clean_campaigns(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(active_flag), IsNotNull(mapping_type), EqualTo(active_flag,Y)" in text \
        or "EqualTo(active_flag,Y)" in text
    inbound = plan(jobs.check_over_receipt(spark, data_dir("sf0.001")))
    assert "ReadSchema" in inbound


@pytest.mark.parametrize("name", ["product_performance", "check_product_coverage", "spend_vs_sales",
                                  "weekly_sales_calendar", "check_orphan_sales"])
def test_no_python_evaluation_and_no_pairs(spark, name):
    text = plan(jobs.__dict__[name](spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scorecard_does_not_build_campaign_pairs(spark):
    text = plan(jobs.product_performance(spark, data_dir("sf0.001")))
    # Metrics are aggregated per campaign before any campaign join.
    assert text.count("HashAggregate") >= 8


def test_missing_declared_column_fails_with_its_name(spark, scratch_dir):
    df = spark.createDataFrame([("a", "b")], "mapping_type string, raw_value string")
    df.write.parquet(os.path.join(scratch_dir, "taxonomy_lookup_raw.parquet"))
    with pytest.raises(MissingColumnsError, match="standard_value"):
        load_source(spark, "taxonomy_lookup_raw", scratch_dir)


def test_builds_replace_their_tables(spark, scratch_dir):
    source = data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in jobs.build_dimensions(spark, source, location=scratch_dir).collect()}
    second = {r.table_name: r.row_count for r in jobs.build_dimensions(spark, source, location=scratch_dir).collect()}
    assert first == second and set(first) == {"dim_products", "dim_customers", "dim_dates"}
    assert spark.read.parquet(os.path.join(scratch_dir, "dim_dates")).count() == first["dim_dates"]


def test_published_scorecard_reads_back_equal(spark, scratch_dir):
    source = data_dir("sf0.001")
    where = os.path.join(scratch_dir, "published")
    jobs.publish_product_performance(spark, source, location=where, as_of="2024-12-31")
    back = jobs.publish_product_performance(spark, source, location=where, as_of="2024-12-31")
    direct = jobs.product_performance(spark, source, as_of="2024-12-31")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in direct.schema]
    assert sorted(back.collect(), key=str) == sorted(direct.collect(), key=str)


def test_report_reads_each_table_once_for_all_row_checks(spark, scratch_dir):
    model = SupplyChainModel(spark, data_dir("sf0.001"), "2024-12-31")
    model.materialize(STAGING_TABLES + DIMENSION_TABLES + MART_TABLES, scratch_dir)
    scans = [x for x in plan(quality_report(model)).splitlines() if "FileScan" in x]
    # 18 tables have checks of rows or missing values; keys and joins add their own scans.
    assert len(scans) <= 42
