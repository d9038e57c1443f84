"""Different customers per brand and day, and per month without rereading the sales.

Counting a month's customers exactly means keeping every id. A HyperLogLog sketch of each
brand and day takes a few kilobytes instead, and sketches of several days merge into that of
their month, where a customer of many days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.functions.time import as_utc_instant, utc_date
from tillwave.session import new_work_dir
from tillwave.sources.tables import read_table

# 2^14 registers: a standard error of 0.8 %, so 5 % is six standard errors away.
SKETCH_BITS = 14


def daily_sketches(archive: DataFrame) -> DataFrame:
    """One sketch of customer ids per UTC ``sale_day`` and ``productBrand``; null if all ids are.

    Ids are hashed first, as a sketch would leave out empty text.
    """
    customer = F.when(F.col("customerId").isNotNull(), F.xxhash64("customerId"))
    return (as_utc_instant(archive).groupBy(utc_date("transactionDate").alias("sale_day"), "productBrand")
            .agg(F.hll_sketch_agg(customer, F.lit(SKETCH_BITS)).alias("customers")))


def customer_counts(days: DataFrame) -> DataFrame:
    """Approximate customers per day and per month from daily sketches."""
    def counted(period: str, start) -> DataFrame:
        count = F.hll_sketch_estimate(F.hll_union_agg("customers"))
        return (days.groupBy(start.alias("period_start"), "productBrand").agg(count.alias("customers"))
                .select(F.lit(period).alias("period"), "period_start", "productBrand",
                        F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))

    month = F.trunc("sale_day", "month")
    return counted("day", F.col("sale_day")).unionByName(counted("month", month))


def unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the archive's daily sketches as a table, and count days and months from it."""
    summary = f"{new_work_dir(spark, 'customers')}/brand_day_customers.parquet"
    daily_sketches(read_table(spark, tables_dir, "sale_archive")).write.parquet(summary)
    return customer_counts(spark.read.parquet(summary))


# Exact counts in SQL (DuckDB), which the approximate ones come near.
EXACT_CUSTOMERS_SQL = """
WITH sales AS (SELECT CAST(timezone('UTC', transactionDate) AS DATE) AS day, productBrand, customerId FROM sale_archive)
SELECT 'day' AS period, day AS period_start, productBrand, count(DISTINCT customerId) AS customers
FROM sales GROUP BY ALL
UNION ALL
SELECT 'month', CAST(date_trunc('month', day) AS DATE), productBrand, count(DISTINCT customerId) FROM sales GROUP BY ALL
"""
