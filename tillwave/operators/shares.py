"""Shares of a total, computed without moving every row to one task.

The denominator is a scalar subquery: a global aggregate that Spark evaluates
once (partial sums per task, one final row) and inlines into the projection.
A window over the whole frame would instead gather all rows in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwave.functions.labels import share_label


def with_share(df: DataFrame, total: str = "total_sales", out: str = "share") -> DataFrame:
    """Add ``total / sum(total)``; null when the total is null or the sum is 0 or null."""
    denominator = df.select(F.sum(total)).scalar()
    return df.withColumn(out, F.try_divide(F.col(total), denominator))


def with_share_label(df: DataFrame, key: str, share: str = "share",
                     out: str = "share_label") -> DataFrame:
    """Add ``key – 12.3%`` beside the share (null when the share is null)."""
    return df.withColumn(out, share_label(F.col(key), F.col(share)))


def share_report(snapshot: DataFrame, key: str, total: str = "total_sales") -> DataFrame:
    """Snapshot rows with share and label, ordered by key; null keys left out."""
    rows = snapshot.where(F.col(key).isNotNull())
    return with_share_label(with_share(rows, total), key).orderBy(key)


def share_within(df: DataFrame, group: list[str], total: str = "total_sales",
                 out: str = "share") -> DataFrame:
    """Share of each row's total within its group (e.g. of its day).

    The group totals are a second aggregate joined back on the group key, so
    each group is reduced in its own task and no group is materialised whole.
    """
    totals = df.groupBy(*group).agg(F.sum(total).alias("_group_total"))
    joined = df.join(totals, on=group, how="inner")
    return joined.withColumn(out, F.try_divide(F.col(total), F.col("_group_total"))).drop("_group_total")
