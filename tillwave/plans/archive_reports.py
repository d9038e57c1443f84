"""Revenue reports over the sale archive (the append-only table of decoded sales).

Every report is one grouped aggregate: Spark reads only the two or three
columns it needs from Parquet, pre-aggregates in each scan task and shuffles one
row per key per task. Keys are compared as exact text (no trimming or case
folding) and times are bucketed in UTC.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the archive
table; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.functions.labels import hour_range_label
from tillwave.operators import rollups
from tillwave.operators.shares import share_within, with_share, with_share_label
from tillwave.sources.tables import read_table

ARCHIVE = "sale_archive"


def _archive(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The archived sales: from a folder of tables, or as a frame read elsewhere (a database)."""
    return source if isinstance(source, DataFrame) else read_table(spark, source, ARCHIVE)


def revenue_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time revenue per brand text (the null brand is one row)."""
    return rollups.revenue(_archive(spark, tables_dir), rollups.BY_BRAND)


REVENUE_BY_BRAND_SQL = """
SELECT productBrand, sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY productBrand
"""


def revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per UTC calendar day."""
    return rollups.revenue(_archive(spark, tables_dir), rollups.BY_DAY)


REVENUE_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', transactionDate) AS DATE) AS transaction_date,
       sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1
"""


def revenue_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per dated UTC clock hour."""
    return rollups.revenue(_archive(spark, tables_dir), rollups.BY_HOUR)


REVENUE_BY_HOUR_SQL = """
SELECT date_trunc('hour', timezone('UTC', transactionDate)) AS transaction_hour,
       sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1
"""


def revenue_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time revenue per payment method text."""
    return rollups.revenue(_archive(spark, tables_dir), rollups.BY_PAYMENT)


REVENUE_BY_PAYMENT_SQL = """
SELECT paymentMethod AS payment_method, sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1
"""


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per UTC calendar (year, month)."""
    return rollups.revenue(_archive(spark, tables_dir), rollups.BY_MONTH)


REVENUE_BY_MONTH_SQL = """
SELECT CAST(year(timezone('UTC', transactionDate)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', transactionDate)) AS INTEGER) AS month,
       sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1, 2
"""


def count_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows per brand (rows, not units); all-null rows fall in the null brand."""
    return rollups.row_count(_archive(spark, tables_dir), ["productBrand"])


COUNT_PER_BRAND_SQL = """
SELECT productBrand, count(*) AS transactions FROM sale_archive GROUP BY 1
"""


def brand_day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per brand per UTC day."""
    return rollups.revenue(_archive(spark, tables_dir), rollups.BY_BRAND_DAY)


BRAND_DAY_REVENUE_SQL = """
SELECT productBrand, CAST(timezone('UTC', transactionDate) AS DATE) AS transaction_date,
       sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1, 2
"""


def brand_hour_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per brand per dated UTC hour."""
    return rollups.revenue(_archive(spark, tables_dir), rollups.BY_BRAND_HOUR)


BRAND_HOUR_REVENUE_SQL = """
SELECT productBrand, date_trunc('hour', timezone('UTC', transactionDate)) AS transaction_hour,
       sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1, 2
"""


def brand_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per brand per UTC (year, month)."""
    return rollups.revenue(_archive(spark, tables_dir), rollups.BY_BRAND_MONTH)


BRAND_MONTH_REVENUE_SQL = """
SELECT productBrand,
       CAST(year(timezone('UTC', transactionDate)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', transactionDate)) AS INTEGER) AS month,
       sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1, 2, 3
"""


def payment_day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per payment method per UTC day."""
    return rollups.revenue(_archive(spark, tables_dir), rollups.BY_PAYMENT_DAY)


PAYMENT_DAY_REVENUE_SQL = """
SELECT paymentMethod AS payment_method,
       CAST(timezone('UTC', transactionDate) AS DATE) AS transaction_date,
       sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1, 2
"""


def payment_brand_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per (brand, payment method)."""
    return rollups.revenue(_archive(spark, tables_dir), rollups.BY_BRAND_PAYMENT)


PAYMENT_BRAND_REVENUE_SQL = """
SELECT productBrand, paymentMethod AS payment_method, sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1, 2
"""


def hour_of_day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per UTC hour of day over all days, with its ``9:00 - 10:00`` label."""
    by_hour = rollups.revenue(_archive(spark, tables_dir), rollups.BY_HOUR_OF_DAY)
    return by_hour.select("hour_of_day", hour_range_label(F.col("hour_of_day")).alias("hour_range"),
                          "total_sales")


HOUR_OF_DAY_REVENUE_SQL = """
SELECT h AS hour_of_day,
       CASE WHEN h IS NOT NULL THEN printf('%d:00 - %d:00', h, h + 1) END AS hour_range,
       total_sales
FROM (SELECT CAST(hour(timezone('UTC', transactionDate)) AS INTEGER) AS h,
             sum(totalPrice) AS total_sales
      FROM sale_archive GROUP BY 1)
"""


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, units (returns included) and revenue per product id."""
    return rollups.keyed_summary(_archive(spark, tables_dir), "productId", with_units=True)


PRODUCT_REVENUE_SQL = """
SELECT productId, count(*) AS transactions, CAST(sum(productQuantity) AS BIGINT) AS units,
       sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1
"""


def units_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per brand, returns reducing it."""
    per_brand = rollups.units(_archive(spark, tables_dir), ["productBrand"])
    return per_brand.select("productBrand", F.col("units").cast("long").alias("units"))


UNITS_PER_BRAND_SQL = """
SELECT productBrand, CAST(sum(productQuantity) AS BIGINT) AS units FROM sale_archive GROUP BY 1
"""


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per customer account, compared as exact text.

    One account may hold a large share of all rows; the partial aggregate in
    each scan task reduces it to one row per task before the shuffle.
    """
    return rollups.keyed_summary(_archive(spark, tables_dir), "customerId")


CUSTOMER_REVENUE_SQL = """
SELECT customerId, count(*) AS transactions, sum(totalPrice) AS total_sales
FROM sale_archive GROUP BY 1
"""


def daily_payment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment method's share of its UTC day's revenue."""
    known = _archive(spark, tables_dir).where(
        F.col("transactionDate").isNotNull() & F.col("paymentMethod").isNotNull())
    per_day = rollups.revenue(known, rollups.BY_PAYMENT_DAY)
    shared = share_within(per_day, ["transaction_date"])
    return shared.select("transaction_date", "payment_method", "total_sales", "share")


DAILY_PAYMENT_SHARE_SQL = """
WITH per_day AS (
  SELECT CAST(timezone('UTC', transactionDate) AS DATE) AS transaction_date,
         paymentMethod AS payment_method, sum(totalPrice) AS total_sales
  FROM sale_archive
  WHERE transactionDate IS NOT NULL AND paymentMethod IS NOT NULL
  GROUP BY 1, 2)
SELECT transaction_date, payment_method, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY transaction_date) = 0 THEN NULL
            ELSE total_sales / sum(total_sales) OVER (PARTITION BY transaction_date) END AS share
FROM per_day
"""


def brand_day_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's share of its UTC day's revenue, for a stacked daily chart."""
    known = _archive(spark, tables_dir).where(
        F.col("transactionDate").isNotNull() & F.col("productBrand").isNotNull())
    shared = share_within(rollups.revenue(known, rollups.BY_BRAND_DAY), ["transaction_date"])
    return shared.select("transaction_date", "productBrand", "total_sales", "share")


BRAND_DAY_SHARE_SQL = """
WITH per_day AS (
  SELECT CAST(timezone('UTC', transactionDate) AS DATE) AS transaction_date, productBrand,
         sum(totalPrice) AS total_sales
  FROM sale_archive
  WHERE transactionDate IS NOT NULL AND productBrand IS NOT NULL
  GROUP BY 1, 2)
SELECT transaction_date, productBrand, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY transaction_date) = 0 THEN NULL
            ELSE total_sales / sum(total_sales) OVER (PARTITION BY transaction_date) END AS share
FROM per_day
"""


def brand_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per brand with its share of all branded revenue and a label."""
    branded = _archive(spark, tables_dir).where(F.col("productBrand").isNotNull())
    per_brand = rollups.revenue(branded, rollups.BY_BRAND)
    return with_share_label(with_share(per_brand), "productBrand")


BRAND_REVENUE_SHARE_SQL = """
WITH per_brand AS (
  SELECT productBrand, sum(totalPrice) AS total_sales
  FROM sale_archive WHERE productBrand IS NOT NULL GROUP BY 1),
shared AS (
  SELECT productBrand, total_sales,
         CASE WHEN (SELECT sum(total_sales) FROM per_brand) = 0 THEN NULL
              ELSE total_sales / (SELECT sum(total_sales) FROM per_brand) END AS share
  FROM per_brand)
SELECT productBrand, total_sales, share,
       CASE WHEN share IS NOT NULL THEN productBrand || ' – ' || printf('%.1f', share * 100) || '%' END
         AS share_label
FROM shared
"""


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by brand, payment method and month in every combination, with the grand total.

    The flags ``by_brand``, ``by_payment`` and ``by_month`` tell what a row is grouped by, so
    a null key differs from a subtotal. The sales are summed once at the finest level; the
    eight combinations are built from those few rows.
    """
    finest = rollups.revenue(_archive(spark, tables_dir), rollups.Rollup(
        "cube", (rollups.BRAND, rollups.PAYMENT, rollups.YEAR, rollups.MONTH)))
    month = F.struct("year", "month")
    cube = finest.withColumn("dated", month).cube("productBrand", "payment_method", "dated").agg(
        *[(F.grouping(key) == 0).alias(flag) for key, flag in (
            ("productBrand", "by_brand"), ("payment_method", "by_payment"), ("dated", "by_month"))],
        F.sum("total_sales").alias("total_sales"))
    return cube.select("by_brand", "by_payment", "by_month", "productBrand",
                       F.col("payment_method").alias("paymentMethod"), "dated.year", "dated.month", "total_sales")


REVENUE_CUBE_SQL = """
SELECT grouping(productBrand) = 0 AS by_brand, grouping(paymentMethod) = 0 AS by_payment, grouping(dated) = 0 AS by_month,
       productBrand, paymentMethod, dated.year AS year, dated.month AS month, sum(totalPrice) AS total_sales
FROM (SELECT productBrand, paymentMethod, totalPrice, {
        'year': CAST(year(timezone('UTC', transactionDate)) AS INTEGER),
        'month': CAST(month(timezone('UTC', transactionDate)) AS INTEGER)} AS dated FROM sale_archive)
GROUP BY CUBE (productBrand, paymentMethod, dated)
"""
