"""Parsing of dates, timestamps, numbers and labels from raw text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplylens.functions import (
    canonical_label,
    clean_amount,
    guarded_number,
    leading_number,
    leading_number_or_zero,
    parse_date,
    parse_timestamp,
    repair_key_prefix,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.select(fn.alias("out"), "i").orderBy("i").collect()]


def test_dates_in_the_four_shapes(spark):
    values = ["03/14/2024", "3/14/2024", "2024/03/14", "2024-03-14"]
    assert one_column(spark, values, parse_date("s")) == [dt.date(2024, 3, 14)] * 4


@pytest.mark.parametrize("value", [
    "3/4/2024", "11/4/2024", "14/03/2024", "2024-02-30", "2024-03-14 10:00:00", "", None, " 2024-03-14",
    "14.03.2024", "20240314", "TBD", "2024-3-14", "2023",
])
def test_other_date_text_is_null(spark, value):
    assert one_column(spark, [value], parse_date("s")) == [None]


def test_timestamps_convert_offsets_and_drop_fractions(spark):
    values = ["2024-03-14 10:00", "2024-03-14T10:00:00+02:00", "2024-03-14 10:00:00.987", "2024-03-14T10:00:00Z",
              "2024-03-14T23:30:00-01:30"]
    assert one_column(spark, values, parse_timestamp("s")) == [
        dt.datetime(2024, 3, 14, 10, 0), dt.datetime(2024, 3, 14, 8, 0), dt.datetime(2024, 3, 14, 10, 0),
        dt.datetime(2024, 3, 14, 10, 0), dt.datetime(2024, 3, 15, 1, 0)]


@pytest.mark.parametrize("value", ["bad timestamp", "03/14/2024", "2024", "now", "10:00", "", None,
                                   "03/14/2024 10:00:00Z", "2024-02-30 10:00:00"])
def test_non_iso_timestamps_are_null(spark, value):
    assert one_column(spark, [value], parse_timestamp("s")) == [None]


def test_timestamps_do_not_depend_on_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one_column(spark, ["2024-03-14T10:00:00+02:00"], parse_timestamp("s"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2024, 3, 14, 8, 0)]


def test_leading_numbers(spark):
    values = ["12abc", "1,200", "1e3", "-5", ".5", "abc", "$9", "", None, " 7 ", "+3.25x"]
    assert one_column(spark, values, leading_number("s")) == [
        Decimal("12"), Decimal("1"), Decimal("1000"), Decimal("-5"), Decimal("0.5"), Decimal(0), Decimal(0),
        Decimal(0), None, Decimal("7"), Decimal("3.25")]


def test_blank_counts_as_zero(spark):
    assert one_column(spark, ["", None], leading_number_or_zero("s")) == [Decimal(0), Decimal(0)]


def test_digit_guard_falls_back(spark):
    df = spark.createDataFrame([(v, "8") for v in ["10", "12abc", "abc", "-5", "", None, ".5"]], "s string, f string")
    got = [r[0] for r in df.select(guarded_number("s", "f")).collect()]
    assert got == [Decimal(10), Decimal(12), Decimal(8), Decimal(8), Decimal(8), Decimal(8), Decimal(8)]


def test_amount_with_sentinel(spark):
    assert one_column(spark, ["unknown", "12.5", None, "12.345"], clean_amount("s")) == [
        Decimal("0.00"), Decimal("12.50"), None, Decimal("12.35")]


def test_canonical_labels_ignore_case_only(spark):
    assert one_column(spark, ["DELIVERED", "delivered", "in transit", " delivered"],
                      canonical_label(F.col("s"), "Delivered")) == [
        "Delivered", "Delivered", "in transit", " delivered"]


def test_key_prefix_repair_is_literal(spark):
    assert one_column(spark, ["sku1", "sku-1", "SKU1", "SKU-1"], repair_key_prefix(F.col("s"))) == [
        "SKU-1", "SKU--1", "SKU1", "SKU-1"]


def test_dates_end_where_the_text_ends(spark):
    assert one_column(spark, ["01/05/2024\n", "1/05/2024\n", "2024-01-05\n", "2024/01/05\r"], parse_date("s")) == [None] * 4


def test_amounts_are_rounded_once(spark):
    from supplylens.functions import clean_amount

    values = ["1.00495", "1.005", "unknown", "1e2", "-2.675x", None]
    assert [None if v is None else str(v) for v in one_column(spark, values, clean_amount("s"))] == [
        "1.0000", "1.0100", "0.0000", "100.0000", "-2.6800", None]


def test_durations_ignore_the_session_time_zone(spark):
    from supplylens.operators import elapsed_days

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.sql("select timestamp_ntz'2024-03-10 01:30:00' a, timestamp_ntz'2024-03-10 03:30:00' b")
            assert row.select(elapsed_days(F.col("a"), F.col("b"), True)).first()[0] == 2 / 24
            assert row.select(elapsed_days(F.col("b"), F.col("a"), True)).first()[0] == -2 / 24
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
