"""Jobs over the sales topic as landed: decode, quarantine, catalog checks, re-encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.operators import rollups
from tillwave.operators.enrich import price_checks, with_catalog_brand
from tillwave.operators.messages import decode_sales, encode_sales, quarantine_sales_messages
from tillwave.operators.prices import charged_prices, price_at_sale
from tillwave.plans.reference_sql import decoded_sales_sql
from tillwave.session import new_work_dir
from tillwave.sources.tables import read_table

MESSAGES = "transaction_messages"
CATALOG = "product_catalog"


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed sale per message, identified by (partition, offset); nothing dropped."""
    return decode_sales(read_table(spark, tables_dir, MESSAGES), keep=("partition", "offset"))


def write_quarantine(messages: DataFrame, out_dir: str) -> None:
    """Write the messages that decode to nothing, unchanged, to ``out_dir``."""
    quarantine_sales_messages(messages).write.mode("errorifexists").parquet(out_dir)


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set unreadable sales messages aside in their own table and return that table."""
    out_dir = f"{new_work_dir(spark, 'quarantine')}/quarantined_messages"
    write_quarantine(read_table(spark, tables_dir, MESSAGES), out_dir)
    return spark.read.parquet(out_dir)


def encode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived sales back as keyed JSON messages (decoding them gives the rows again)."""
    return encode_sales(read_table(spark, tables_dir, "sale_archive"))


def revenue_by_catalog_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per brand, the brand looked up in the catalog by product id."""
    sales = decode_sales(read_table(spark, tables_dir, MESSAGES), fields=["productId", "totalPrice"])
    branded = with_catalog_brand(sales, read_table(spark, tables_dir, CATALOG))
    return rollups.revenue(branded, rollups.BY_BRAND)


def price_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued sales messages whose price or line total looks wrong."""
    sales = decode_sales(read_table(spark, tables_dir, MESSAGES), keep=("partition", "offset"),
                         fields=["productId", "productPrice", "productQuantity", "totalPrice"])
    checked = price_checks(sales, read_table(spark, tables_dir, CATALOG))
    flagged = checked.where(F.col("price_differs") | F.col("total_differs"))
    return flagged.select("partition", "offset", "productId", "productPrice", "catalog_price",
                          "totalPrice", "price_differs", "total_differs")




# Reference SQL (DuckDB) for the jobs above, over the landed message tables.
_DECODED = decoded_sales_sql("transaction_messages", ["partition", "offset", "key", "value"])

DECODE_MESSAGES_SQL = f"""
SELECT * EXCLUDE (key, value) FROM ({_DECODED})
"""

QUARANTINE_MESSAGES_SQL = f"""
SELECT "partition", "offset", key, value FROM ({_DECODED})
WHERE coalesce(transactionId, productId, productName, productBrand, customerId, paymentMethod) IS NULL
  AND productPrice IS NULL AND productQuantity IS NULL AND totalPrice IS NULL
  AND transactionDate IS NULL
"""

REVENUE_BY_CATALOG_BRAND_SQL = f"""
SELECT c.productBrand, sum(d.totalPrice) AS total_sales
FROM ({_DECODED}) d LEFT JOIN product_catalog c ON d.productId = c.productId
GROUP BY 1
"""

PRICE_MISMATCH_SQL = f"""
SELECT * FROM (
  SELECT d."partition", d."offset", d.productId, d.productPrice, c.productPrice AS catalog_price,
         d.totalPrice,
         coalesce(d.productPrice <> c.productPrice, false) AS price_differs,
         coalesce(d.totalPrice <> d.productPrice * d.productQuantity, false) AS total_differs
  FROM ({_DECODED}) d JOIN product_catalog c ON d.productId = c.productId)
WHERE price_differs OR total_differs
"""


def price_at_sale_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpriced sales with the price that was charged when they took place."""
    history = decode_sales(read_table(spark, tables_dir, MESSAGES), keep=("timestamp", "partition", "offset"),
                           fields=["productId", "productPrice", "transactionDate"])
    return price_at_sale(read_table(spark, tables_dir, "unpriced_sales"), charged_prices(history))


PRICE_AT_SALE_TIME_SQL = f"""
WITH history AS (
  SELECT productId, transactionDate AS sold_at, arg_max(productPrice, ("timestamp", "partition", "offset")) AS price
  FROM ({decoded_sales_sql(MESSAGES, ["timestamp", "partition", "offset"])})
  WHERE productPrice IS NOT NULL AND transactionDate IS NOT NULL GROUP BY ALL)
SELECT s.transactionId, s.productId, s.productQuantity, s.customerId,
       timezone('UTC', s.transactionDate) AS transactionDate, s.paymentMethod,
       h.price AS productPrice, h.price * s.productQuantity AS totalPrice
FROM unpriced_sales s ASOF LEFT JOIN history h
  ON s.productId = h.productId AND timezone('UTC', s.transactionDate) >= h.sold_at
"""
