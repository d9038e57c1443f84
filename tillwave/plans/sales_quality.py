"""Data-quality reports on the sales stream: refunds, late arrivals, redeliveries, top sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwave.functions.time import MICROS_PER_SECOND, utc_date
from tillwave.operators.messages import decode_sales
from tillwave.plans.reference_sql import decoded_sales_sql
from tillwave.sources.tables import read_table

# A sale is late when its event time is more than this behind its arrival.
LATE_AFTER_SECONDS = 60
TOP_PRODUCTS = 10


def refunds_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds (negative line totals) per brand beside gross and net revenue."""
    archive = read_table(spark, tables_dir, "sale_archive")
    total = F.col("totalPrice")
    return archive.groupBy("productBrand").agg(
        F.count(F.when(total < 0, 1)).alias("refunds"),
        F.sum(F.when(total < 0, total)).alias("refund_total"),
        F.sum(F.when(total > 0, total)).alias("gross_sales"),
        F.sum(total).alias("net_sales"))


REFUNDS_BY_BRAND_SQL = """
SELECT productBrand,
       count(*) FILTER (WHERE totalPrice < 0) AS refunds,
       sum(totalPrice) FILTER (WHERE totalPrice < 0) AS refund_total,
       sum(totalPrice) FILTER (WHERE totalPrice > 0) AS gross_sales,
       sum(totalPrice) AS net_sales
FROM sale_archive GROUP BY 1
"""


def late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: messages, sales more than a minute late, sales dated ahead.

    Lateness is broker time minus the sale's own time, in whole seconds; the
    largest lag of the day shows how far behind a watermark would have to reach
    for no sale to count as late.
    """
    sales = decode_sales(read_table(spark, tables_dir, "transaction_messages"),
                         keep=("timestamp",), fields=["transactionDate"])
    lag = F.floor((F.unix_micros("timestamp") - F.unix_micros("transactionDate"))
                  / F.lit(MICROS_PER_SECOND)).cast("long")
    return (sales.withColumn("lag", lag).groupBy(utc_date("timestamp").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("late"),
                 F.count(F.when(F.col("lag") < 0, 1)).alias("ahead"),
                 F.max("lag").alias("max_lag_seconds")))


LATE_SALES_SQL = f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date,
       count(*) AS messages,
       count(*) FILTER (WHERE lag > {LATE_AFTER_SECONDS}) AS late,
       count(*) FILTER (WHERE lag < 0) AS ahead,
       max(lag) AS max_lag_seconds
FROM (SELECT "timestamp",
             CAST(floor((epoch_us("timestamp") - epoch_us(transactionDate)) / 1e6) AS BIGINT) AS lag
      FROM ({decoded_sales_sql("transaction_messages", ["timestamp"])}))
GROUP BY 1
"""


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once: same key and value at several offsets of a partition.

    A message is identified by its key and a SHA-256 digest of its value, so the
    shuffle carries a short digest instead of the payload. Copies of one stored
    row (same topic, partition and offset) are one delivery. Messages without a
    value carry nothing to compare and are left out.
    """
    messages = read_table(spark, tables_dir, "transaction_messages").where(
        F.col("value").isNotNull())
    digest = F.sha2(F.col("value"), 256)
    grouped = messages.groupBy("topic", "partition", "key", digest.alias("digest")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.countDistinct("offset").alias("deliveries"))
    return grouped.where(F.col("deliveries") > 1).select(
        "topic", "partition", "key", "first_offset", "last_offset", "deliveries")


REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", key, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS deliveries
FROM transaction_messages
WHERE value IS NOT NULL
GROUP BY topic, "partition", key, sha256(value)
HAVING count(DISTINCT "offset") > 1
"""


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most revenue in the archive, ranked.

    The limit is the report: Spark keeps a running top ten in every task and
    merges those, so no task ever holds more than ten candidates per partition.
    Ties in revenue go to the smaller product id.
    """
    archive = read_table(spark, tables_dir, "sale_archive").where(F.col("productId").isNotNull())
    per_product = archive.groupBy("productId").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("totalPrice").alias("total_sales"))
    order = [F.col("total_sales").desc_nulls_last(), F.col("productId").asc()]
    top = per_product.orderBy(*order).limit(TOP_PRODUCTS)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "productId", "transactions", "total_sales")


TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, productId) AS INTEGER) AS rank,
       productId, transactions, total_sales
FROM (SELECT productId, count(*) AS transactions, sum(totalPrice) AS total_sales
      FROM sale_archive WHERE productId IS NOT NULL GROUP BY 1)
ORDER BY total_sales DESC NULLS LAST, productId
LIMIT {TOP_PRODUCTS}
"""


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest purchase and the number of active UTC days per customer account.

    Active days are a distinct count, which Spark plans in two phases: rows first
    collapse to one per (account, day) in every task, so an account holding a
    third of all rows reaches the second shuffle as one row per day per task.
    """
    archive = read_table(spark, tables_dir, "sale_archive")
    return archive.groupBy("customerId").agg(
        F.min("transactionDate").alias("first_purchase"),
        F.max("transactionDate").alias("latest_purchase"),
        F.countDistinct(utc_date("transactionDate")).alias("active_days"),
        F.count(F.lit(1)).alias("transactions"))


CUSTOMER_ACTIVITY_SQL = """
SELECT customerId, timezone('UTC', min(transactionDate)) AS first_purchase,
       timezone('UTC', max(transactionDate)) AS latest_purchase,
       count(DISTINCT CAST(timezone('UTC', transactionDate) AS DATE)) AS active_days,
       count(*) AS transactions
FROM sale_archive GROUP BY 1
"""


def basket_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sales of each quantity each payment method sees, returns and nulls included."""
    archive = read_table(spark, tables_dir, "sale_archive")
    return archive.groupBy(F.col("paymentMethod").alias("payment_method"), "productQuantity").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("totalPrice").alias("total_sales"))


BASKET_SIZES_SQL = """
SELECT paymentMethod AS payment_method, productQuantity, count(*) AS sales,
       sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1, 2
"""
