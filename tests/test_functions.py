"""Time buckets, labels and shares."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwave.functions import (
    day_hour_label,
    hour_range_label,
    share_label,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
    utc_month,
    utc_text,
    utc_year,
)
from tillwave.operators.shares import share_report, with_share

INSTANTS = [
    "2025-04-23T09:59:59Z", "2025-04-23T10:00:00Z", "2025-04-23T23:30:00Z", "2025-04-24T00:00:00Z",
    "2024-12-31T23:59:59.999999Z", "1969-12-31T23:30:00Z",
]


def _buckets(spark):
    df = spark.createDataFrame([(s,) for s in INSTANTS], "s string").select(
        F.to_timestamp("s").alias("ts"))
    return df.select(
        utc_text("ts").alias("text"), utc_date("ts").alias("day"),
        utc_text(utc_hour_start("ts")).alias("hour"), utc_hour_of_day("ts").alias("h"),
        utc_year("ts").alias("y"), utc_month("ts").alias("m")).collect()


EXPECTED = [
    ("2025-04-23 09:59:59", dt.date(2025, 4, 23), "2025-04-23 09:00:00", 9, 2025, 4),
    ("2025-04-23 10:00:00", dt.date(2025, 4, 23), "2025-04-23 10:00:00", 10, 2025, 4),
    ("2025-04-23 23:30:00", dt.date(2025, 4, 23), "2025-04-23 23:00:00", 23, 2025, 4),
    ("2025-04-24 00:00:00", dt.date(2025, 4, 24), "2025-04-24 00:00:00", 0, 2025, 4),
    ("2024-12-31 23:59:59", dt.date(2024, 12, 31), "2024-12-31 23:00:00", 23, 2024, 12),
    ("1969-12-31 23:30:00", dt.date(1969, 12, 31), "1969-12-31 23:00:00", 23, 1969, 12),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_buckets_are_utc_on_any_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [tuple(r) for r in _buckets(spark)] == EXPECTED
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_hour_labels(spark):
    df = spark.createDataFrame([(0,), (9,), (23,), (None,)], "h int")
    assert [r[0] for r in df.select(hour_range_label(F.col("h"))).collect()] == [
        "0:00 - 1:00", "9:00 - 10:00", "23:00 - 24:00", None]
    ts = spark.createDataFrame([("2025-04-13T14:00:00Z",)], "s string").select(
        F.to_timestamp("s").alias("ts"))
    assert ts.select(day_hour_label(F.col("ts"))).first()[0] == "13 14:00"


@pytest.mark.parametrize("share,label", [
    (0.47, "Acme – 47.0%"), (1 / 16, "Acme – 6.2%"), (3 / 16, "Acme – 18.8%"),
    (0.0, "Acme – 0.0%"), (12.5, "Acme – 1250.0%"), (None, None),
])
def test_share_labels_round_half_to_even_without_grouping(spark, share, label):
    df = spark.createDataFrame([("Acme", share)], "k string, s double")
    assert df.select(share_label(F.col("k"), F.col("s"))).first()[0] == label


def test_shares_of_a_null_key_snapshot(spark):
    snapshot = spark.createDataFrame([(None, 99.0), ("Acme", 30.0), ("Cobalt", 10.0)],
                                     "productBrand string, total_sales double")
    rows = share_report(snapshot, "productBrand").collect()
    assert [(r.productBrand, r.share, r.share_label) for r in rows] == [
        ("Acme", 0.75, "Acme – 75.0%"), ("Cobalt", 0.25, "Cobalt – 25.0%")]


def test_zero_totals_give_null_shares(spark):
    snapshot = spark.createDataFrame([("a", 0.0), ("b", 0.0), ("c", None)], "k string, total_sales double")
    assert [r.share for r in with_share(snapshot).collect()] == [None, None, None]


def test_an_empty_snapshot_gives_an_empty_report(spark):
    snapshot = spark.createDataFrame([], "productBrand string, total_sales double")
    report = share_report(snapshot, "productBrand")
    assert report.columns == ["productBrand", "total_sales", "share", "share_label"]
    assert report.count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_zone_less_sale_times_are_read_as_utc(spark, zone):
    from tillwave.operators import rollups

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        sales = spark.createDataFrame(
            [("2025-04-23 23:30:00", 5.0), ("2025-04-24 00:10:00", 7.0)], "t string, totalPrice double"
        ).select(F.col("t").cast("timestamp_ntz").alias("transactionDate"), "totalPrice")
        days = rollups.revenue(sales, rollups.BY_DAY).orderBy("transaction_date").collect()
        assert [(r.transaction_date, r.total_sales) for r in days] == [
            (dt.date(2025, 4, 23), 5.0), (dt.date(2025, 4, 24), 7.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
