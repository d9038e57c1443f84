"""Reduce running-total changelogs to one total per key.

A changelog repeats a key once per micro-batch that touched it. The *peak* keeps
the largest total, which is the current one as long as totals only grow; the
*latest* keeps the total of the key's last message, which is right after
refunds or a restarted job. Both are plain aggregates (``max`` and ``max_by``),
so they combine partially in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_KEY = ["report", "report_key"]


def message_order():
    """The order in which a broker delivered messages: time, partition, offset."""
    return F.struct("timestamp", "partition", "offset")


def peak_totals(rows: DataFrame) -> DataFrame:
    """Largest non-null total per (report, report_key); null keys are dropped."""
    return (rows.where(F.col("report_key").isNotNull())
            .groupBy(*REPORT_KEY).agg(F.max("total_sales").alias("total_sales")))


def latest_totals(rows: DataFrame) -> DataFrame:
    """Total of the last message per (report, report_key), by ``message_order``.

    Messages with a null key or a null total are dropped first.
    """
    known = rows.where(F.col("report_key").isNotNull() & F.col("total_sales").isNotNull())
    return known.groupBy(*REPORT_KEY).agg(
        F.max_by("total_sales", message_order()).alias("total_sales"))


def peak_and_latest(rows: DataFrame) -> DataFrame:
    """Peak and latest total per key in a single aggregation.

    ``latest_total`` only looks at messages with a non-null total (their order is
    null otherwise, and ``max_by`` skips null orderings).
    """
    order = F.when(F.col("total_sales").isNotNull(), message_order())
    return (rows.where(F.col("report_key").isNotNull())
            .groupBy(*REPORT_KEY)
            .agg(F.max("total_sales").alias("peak_total"),
                 F.max_by("total_sales", order).alias("latest_total")))


def stale_peaks(rows: DataFrame) -> DataFrame:
    """Keys whose latest total fell below their peak (a refund or a restart)."""
    both = peak_and_latest(rows)
    return both.where(F.col("latest_total") < F.col("peak_total"))


def day_key(text) -> F.Column:
    """A day key ``yyyy-MM-dd`` as DATE."""
    return F.to_date(text, "yyyy-MM-dd")


def hour_key(text) -> F.Column:
    """An hour key ``yyyy-MM-dd HH:mm:ss`` (UTC) as TIMESTAMP, on any session zone."""
    return F.to_timestamp(F.concat(text, F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")


def typed_snapshot(peaks: DataFrame, report: str) -> DataFrame:
    """One report's snapshot with its key column named and typed as published."""
    of_report = peaks.where(F.col("report") == report)
    key = F.col("report_key")
    typed = {
        "brand": key.alias("productBrand"),
        "payment": key.alias("payment_method"),
        "day": day_key(key).alias("transaction_date"),
        "hour": hour_key(key).alias("transaction_hour"),
    }[report]
    return of_report.select(typed, "total_sales")
