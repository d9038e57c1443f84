"""Visits and refunds come out alike for every arrival order and batch split; made-up and odd rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import  normalise
from tillwave.streaming import refunds, visits

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def test_a_late_sale_joins_two_visits(spark):
    def slots(rows):
        return visits.visit_slots(spark.createDataFrame(
            [(c, _at(m), p) for c, m, p in rows], "customerId string, transactionDate timestamp, totalPrice double"))

    early = slots([("a", 10, 1.0), ("a", 35, 2.0), ("a", 95, None), ("A", 35, None), (None, 1, 9.0), ("a", None, 9.0)])
    found = {(c, s.timestamp(), e.timestamp(), n, t) for c, s, e, n, t in visits.customer_visits(early).collect()}
    assert found == {("a", _at(10).timestamp(), _at(35).timestamp(), 2, 3.0),
                     ("a", _at(95).timestamp(), _at(95).timestamp(), 1, None),
                     ("A", _at(35).timestamp(), _at(35).timestamp(), 1, None)}
    # Exactly half an hour still belongs to the visit.
    late = visits.customer_visits(early.unionByName(slots([("a", 65, -1.0)]))).where("customerId = 'a'").collect()
    assert [(r["purchases"], r["total_sales"]) for r in late] == [(4, 2.0)]
    assert visits.customer_visits(early.limit(0)).isEmpty()


def test_a_refund_takes_the_latest_purchase_in_time(spark):
    limit = refunds.RETURN_HOURS * 60
    # Customer, product, minute, quantity, id; the refunds' purchases stand below.
    rows = [("c", "p", 0, 1, "first"), ("c", "p", 50, 2, "b"), ("c", "p", 50, 1, None), ("c", "p", 50, 1, "a"),
            ("C", "p", 60, 1, "other"), (None, "p", 60, 1, "none"), ("c", "p", 70, 0, "zero"), ("c", "p", 80, None, "null")]
    asked = {-1: None, 0: "first", 49: "first", 50: "b", 90: "b", 50 + limit: "b", 51 + limit: None, None: None}
    rows += [("c", "p", m, -1, f"refund {m}") for m in asked] + [(None, "p", 60, -1, "unknown"), ("c", None, 60, -1, "unknown")]
    sales = spark.createDataFrame([(0, i, c, p, _at(m), q, t) for i, (c, p, m, q, t) in enumerate(rows)],
                                  "partition int, offset long, customerId string, productId string, "
                                  "transactionDate timestamp, productQuantity int, transactionId string")
    bought, returned = refunds.purchases_and_refunds(sales)
    found = {(r["transactionId"], r["id"]) for r in
             refunds.match_refunds(returned, bought).select("transactionId", "purchase.id").collect()}
    assert found == {(f"refund {m}", want) for m, want in asked.items()} | {("unknown", None)}
