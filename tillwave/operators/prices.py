"""Prices as they were charged: an as-of join of sales with the price history.

The history is what customers paid, product by product. A sale takes the last price at or
before its own time. Sales and prices are dealt by product and hour, so a product that makes
up much of the trade is spread over many tasks; what was charged last before an hour is
carried into it as its opening price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwave.operators.enrich import line_total

MICROS_PER_HOUR = 3_600_000_000


def charged_prices(messages: DataFrame) -> DataFrame:
    """One row per product and instant with the price charged: ``productId``, ``at``
    (microseconds) and ``price``.

    ``messages`` are decoded sales with ``timestamp``, ``partition`` and ``offset``; of several
    prices at one instant the one delivered last counts.
    """
    known = messages.where("productId is not null and productPrice is not null and transactionDate is not null")
    return (known.groupBy("productId", F.unix_micros("transactionDate").alias("at"))
            .agg(F.max_by("productPrice", F.struct("timestamp", "partition", "offset")).alias("price")))


def price_at_sale(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """``sales`` with the ``productPrice`` charged for the product by the time of the sale,
    and ``totalPrice``.

    ``prices`` come from ``charged_prices``. Without an earlier price, a product id or a time
    both are null. Every sale stays, repeated ones too.
    """
    columns = sales.columns
    hour = F.floor(F.col("at") / MICROS_PER_HOUR)
    datable = F.col("productId").isNotNull() & F.col("transactionDate").isNotNull()
    asked = (sales.where(datable).select("productId", F.unix_micros("transactionDate").alias("at"),
                                         F.lit(None).cast("double").alias("price"), F.struct(*columns).alias("sale"))
             .withColumn("hour", hour))
    charged = prices.withColumns({"sale": F.lit(None).cast(asked.schema["sale"].dataType), "hour": hour})

    # One row per product and hour with any sale or price; null where nothing was charged.
    closing = (charged.select("productId", "hour", "at", "price").unionByName(
        asked.select("productId", "hour", "at", "price"))
        .groupBy("productId", "hour").agg(F.max_by("price", F.when(F.col("price").isNotNull(), F.col("at"))).alias("price")))
    before = Window.partitionBy("productId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = (closing.withColumn("price", F.last("price", ignorenulls=True).over(before)).where("price is not null")
               .select("productId", (F.col("hour") * MICROS_PER_HOUR - 1).alias("at"), "price", "hour"))

    # Prices come before the sales of the same instant.
    so_far = (Window.partitionBy("productId", "hour").orderBy("at", F.col("sale").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    priced = (charged.unionByName(asked).unionByName(opening, allowMissingColumns=True)
              .withColumn("productPrice", F.last("price", ignorenulls=True).over(so_far))
              .where("sale is not null").select("sale.*", "productPrice"))
    undated = sales.where(~datable).withColumn("productPrice", F.lit(None).cast("double"))
    return priced.unionByName(undated).select(*columns, "productPrice", line_total().alias("totalPrice"))
