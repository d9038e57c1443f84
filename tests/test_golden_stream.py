"""The golden stream through the running totals, the changelogs and the reports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests.golden import BATCHES, sales_frame
from tillwave.operators import rollups
from tillwave.operators.messages import encode_sales
from tillwave.plans import archive_reports
from tillwave.sources.topics import Topic
from tillwave.streaming.totals import TOTALS_TOPICS

EXPECTED_CHANGELOG = {
    "brand": {0: {"Acme": 20000, "Borealis": 15000}, 1: {"Acme": 30000, "Cobalt": 8000},
              2: {"Borealis": 45000}, 3: {"Acme": 47000}},
    "day": {0: {"2025-04-23": 35000}, 1: {"2025-04-23": 45000, "2025-04-24": 8000},
            2: {"2025-04-24": 38000}, 3: {"2025-04-23": 62000}},
    "hour": {0: {"2025-04-23 09:00:00": 35000},
             1: {"2025-04-23 23:00:00": 10000, "2025-04-24 00:00:00": 8000},
             2: {"2025-04-24 00:00:00": 38000}, 3: {"2025-04-23 09:00:00": 52000}},
    "payment": {0: {"cash": 15000, "credit_card": 20000}, 1: {"cash": 23000, "debit_card": 10000},
                2: {"credit_card": 50000}, 3: {"cash": 40000}},
}


def _golden_topic(spark, folder: str) -> Topic:
    topic = Topic("pos_transactions", folder=folder)
    for batch in range(BATCHES):
        # One file per publish, so a stream taking one file per trigger sees the four batches.
        topic.publish(encode_sales(sales_frame(spark, batch)).coalesce(1), batch)
    return topic


def test_archive_reports_of_the_golden_sales(spark, scratch):
    tables = os.path.join(scratch, "tables")
    sales_frame(spark).write.parquet(os.path.join(tables, "sale_archive.parquet"))
    monthly = archive_reports.revenue_by_month(spark, tables).collect()
    assert [tuple(r) for r in monthly] == [(2025, 4, 100000.0)]
    counts = {r.productBrand: r.transactions
              for r in archive_reports.count_per_brand(spark, tables).collect()}
    assert counts == {"Acme": 3, "Borealis": 2, "Cobalt": 1}


def test_totals_topics_are_named_per_report():
    assert TOTALS_TOPICS["brand"] == "totals_brand"
