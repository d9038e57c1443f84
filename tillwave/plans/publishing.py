"""The publishing side: price unpriced sales from the catalog and publish them as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwave.operators.enrich import price_sales, unpriced_leftovers
from tillwave.operators.messages import encode_sales
from tillwave.session import new_work_dir
from tillwave.sources.tables import read_table
from tillwave.sources.topics import Topic

SALES_TOPIC = "pos_transactions"


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpriced sales with catalog name, brand, price and line total."""
    return price_sales(read_table(spark, tables_dir, "unpriced_sales"),
                       read_table(spark, tables_dir, "product_catalog"))


def unmatched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpriced sales the catalog cannot price (null or unknown product id)."""
    return unpriced_leftovers(read_table(spark, tables_dir, "unpriced_sales"),
                              read_table(spark, tables_dir, "product_catalog"))


def publish_priced_sales(spark: SparkSession, tables_dir: str, topic: Topic) -> None:
    """Price the unpriced sales and publish each, keyed by its transaction id, to ``topic``."""
    topic.publish(encode_sales(enrich_sales(spark, tables_dir)))


def publish_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish priced sales to a folder topic and return its ``key``/``value`` messages."""
    topic = Topic(SALES_TOPIC, folder=f"{new_work_dir(spark, 'publish')}/{SALES_TOPIC}")
    publish_priced_sales(spark, tables_dir, topic)
    return topic.read(spark).select("key", "value")


# Reference SQL (DuckDB): exact-id lookup of unpriced sales in the catalog.
ENRICH_SALES_SQL = """
SELECT s.transactionId, s.productId, c.productName, c.productBrand, c.productPrice,
       s.productQuantity, c.productPrice * s.productQuantity AS totalPrice, s.customerId,
       timezone('UTC', s.transactionDate) AS transactionDate, s.paymentMethod
FROM unpriced_sales s JOIN product_catalog c ON s.productId = c.productId
"""

UNMATCHED_SALES_SQL = """
SELECT s.transactionId, s.productId, s.productQuantity, s.customerId,
       timezone('UTC', s.transactionDate) AS transactionDate, s.paymentMethod
FROM unpriced_sales s
WHERE s.productId IS NULL
   OR NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.productId = s.productId)
"""
