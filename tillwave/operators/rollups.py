"""Revenue rollups: one generic grouped sum and the report presets built on it.

Every rollup is ``groupBy(keys).agg(sum(totalPrice))``. Spark plans it as a
partial aggregate in each map task followed by a final aggregate after the
shuffle, so a key that holds a third of all rows (a hot brand, the guest
account, one busy day) reaches the shuffle as one row per map task. The same
functions serve batch DataFrames and streaming ones.

A null key is a group of its own; null amounts are skipped; a group whose
amounts are all null sums to null; refunds (negative amounts) reduce the sum.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwave.functions.time import (
    as_utc_instant,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
    utc_month,
    utc_year,
)


@dataclass(frozen=True)
class Key:
    """One output key column: its name, the sale field it reads, and how it is derived."""

    name: str
    field: str
    make: Callable[[], Column]


@dataclass(frozen=True)
class Rollup:
    """A named grouping of sales by one or more keys."""

    report: str
    keys: tuple[Key, ...]

    @property
    def key_names(self) -> list[str]:
        return [k.name for k in self.keys]

    def key_columns(self) -> list[Column]:
        return [k.make().alias(k.name) for k in self.keys]

    def fields(self) -> list[str]:
        """Sale fields this rollup reads, so a decode can parse only those."""
        return sorted({"totalPrice", *(k.field for k in self.keys)})


def _brand() -> Column:
    return F.col("productBrand")


def _payment() -> Column:
    return F.col("paymentMethod")


def _day() -> Column:
    return utc_date("transactionDate")


def _hour() -> Column:
    return utc_hour_start("transactionDate")


def _hour_of_day() -> Column:
    return utc_hour_of_day("transactionDate")


def _year() -> Column:
    return utc_year("transactionDate")


def _month() -> Column:
    return utc_month("transactionDate")


BRAND = Key("productBrand", "productBrand", _brand)
PAYMENT = Key("payment_method", "paymentMethod", _payment)
DAY = Key("transaction_date", "transactionDate", _day)
HOUR = Key("transaction_hour", "transactionDate", _hour)
HOUR_OF_DAY = Key("hour_of_day", "transactionDate", _hour_of_day)
YEAR = Key("year", "transactionDate", _year)
MONTH = Key("month", "transactionDate", _month)

BY_BRAND = Rollup("brand", (BRAND,))
BY_DAY = Rollup("day", (DAY,))
BY_HOUR = Rollup("hour", (HOUR,))
BY_PAYMENT = Rollup("payment", (PAYMENT,))
BY_MONTH = Rollup("month", (YEAR, MONTH))
BY_HOUR_OF_DAY = Rollup("hour_of_day", (HOUR_OF_DAY,))
BY_BRAND_DAY = Rollup("brand_day", (BRAND, DAY))
BY_BRAND_HOUR = Rollup("brand_hour", (BRAND, HOUR))
BY_BRAND_MONTH = Rollup("brand_month", (BRAND, YEAR, MONTH))
BY_PAYMENT_DAY = Rollup("payment_day", (PAYMENT, DAY))
BY_BRAND_PAYMENT = Rollup("brand_payment", (BRAND, PAYMENT))

# The four running totals the processing job publishes.
LIVE_ROLLUPS = (BY_BRAND, BY_DAY, BY_HOUR, BY_PAYMENT)


def revenue(sales: DataFrame, rollup: Rollup, measure: str = "totalPrice",
            out: str = "total_sales") -> DataFrame:
    """``sum(measure)`` per key of ``rollup``."""
    sales = as_utc_instant(sales)
    return sales.groupBy(*rollup.key_columns()).agg(F.sum(measure).alias(out))


def row_count(sales: DataFrame, keys: list[str], out: str = "transactions") -> DataFrame:
    """Number of rows per key (rows, not units); the null key is one group."""
    return sales.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def units(sales: DataFrame, keys: list[str], out: str = "units") -> DataFrame:
    """Sum of quantities per key, returns included; null if every quantity is null."""
    return sales.groupBy(*keys).agg(F.sum("productQuantity").alias(out))


def keyed_summary(sales: DataFrame, key: str, with_units: bool = False) -> DataFrame:
    """Rows, optionally units, and revenue per key in one pass over the sales."""
    aggs = [F.count(F.lit(1)).alias("transactions")]
    if with_units:
        aggs.append(F.sum("productQuantity").cast("long").alias("units"))
    aggs.append(F.sum("totalPrice").alias("total_sales"))
    return sales.groupBy(key).agg(*aggs)
