"""Prices as charged, approximate customer counts and the revenue cube; made-up rows and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tillwave.operators.prices import charged_prices, price_at_sale
from tillwave.plans import archive_reports, customer_counts

START = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def test_a_sale_takes_the_last_price_at_or_before_its_time(spark):
    # Product, minute, price, and the time, partition and offset of delivery.
    charged = [("p", 0, 10.0, 0, 0, 0), ("p", 30, 11.0, 30, 0, 1), ("p", 30, 12.0, 30, 1, 0), ("p", 30, None, 99, 1, 5),
               ("p", 5000, 13.0, 5000, 0, 3), ("P", 10, 99.0, 10, 0, 4), (None, 0, 1.0, 0, 0, 5), ("p", None, 7.0, 0, 0, 6)]
    history = spark.createDataFrame([(p, _at(m), c, _at(s), n, o) for p, m, c, s, n, o in charged],
                                    "productId string, transactionDate timestamp, productPrice double, "
                                    "timestamp timestamp, partition int, offset long")
    asked = {-1: None, 0: 10.0, 29: 10.0, 30: 12.0, 59: 12.0, 61: 12.0, 4999: 12.0, 5000: 13.0, 90000: 13.0, None: None}
    rows = [("p", m, 2) for m in asked] + [("p", 61, 2), ("q", 61, 2), (None, 61, 2), ("P", 61, None), ("p ", 61, 1)]
    sales = spark.createDataFrame([(p, _at(m), q, m, "own") for p, m, q in rows],
                                  "productId string, transactionDate timestamp, productQuantity int, minute int, sale string")
    found = price_at_sale(sales, charged_prices(history)).collect()
    assert len(found) == len(rows)
    for r in found:
        want = asked[r["minute"]] if r["productId"] == "p" else 99.0 if r["productId"] == "P" else None
        assert r["productPrice"] == want and r["sale"] == "own"
        assert r["totalPrice"] == (None if want is None or r["productQuantity"] is None else 2 * want)
    # Later messages change nothing, and without any the prices are null.
    early = sales.where("minute <= 61")
    known = history.where(F.col("transactionDate") <= F.lit(_at(61)))
    full, cut = (price_at_sale(early, charged_prices(h)) for h in (history, known))
    assert full.exceptAll(cut).isEmpty() and cut.exceptAll(full).isEmpty()
    assert price_at_sale(sales, charged_prices(history.limit(0))).where("productPrice is not null").isEmpty()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_customer_counts_are_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    found = {tuple(r[:3]): r[3] for r in customer_counts.unique_customers(spark, tables_dir).collect()}
    exact = {tuple(r[:3]): r[3] for r in duck(tables_dir).sql(customer_counts.EXACT_CUSTOMERS_SQL).fetchall()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_a_customer_of_many_days_counts_once_a_month(spark):
    rows = spark.range(60_000).select(
        F.lit("Acme").alias("productBrand"), F.concat(F.lit("c"), F.col("id") % 20_000).alias("customerId"),
        F.timestamp_seconds(F.lit(1_746_057_600) + F.col("id") % 28 * 86_400).alias("transactionDate"))
    rows = rows.unionByName(spark.createDataFrame([("None", None), ("Empty", "")], "productBrand string, customerId string"),
                            allowMissingColumns=True)
    found = customer_counts.customer_counts(customer_counts.daily_sketches(rows)).where("period = 'month'").collect()
    counts = {r["productBrand"]: r["customers"] for r in found}
    assert abs(counts["Acme"] - 20_000) < 1_000 and counts["None"] == 0 and counts["Empty"] == 1


def test_every_combination_of_the_cube_adds_up(spark, odd):
    cube = archive_reports.revenue_cube(spark, odd)
    sums = [r[0] for r in cube.groupBy("by_brand", "by_payment", "by_month").agg(
        F.round(F.sum("total_sales"), 2).alias("s")).select("s").collect()]
    assert len(sums) == 8 and len(set(sums)) == 1
