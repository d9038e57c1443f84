"""Pricing sales from the product catalog.

The catalog is a dimension table of a few hundred products, but nothing here
assumes it: it is broadcast only after a bounded read proves it small, and
otherwise joined by a shuffle (where AQE splits a hot product's partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwave.schemas import SALE_COLUMNS

# Largest dimension broadcast to every executor: rows, and bytes of payload.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

CATALOG_ATTRIBUTES = ["productId", "productName", "productBrand", "productPrice"]


def _row_bytes(dimension: DataFrame):
    """Payload bytes of a row: text and binary by length, other values at 8 bytes."""
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
             if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.lit(8)
             for f in dimension.schema.fields]
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0)


def bounded_broadcast(dimension: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``dimension`` with a broadcast hint if it holds at most ``max_rows`` rows and
    ``max_bytes`` of payload.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table turns out to be; a larger table is left to the planner.
    Long text (product names of several KB) counts by its length.
    """
    rows, payload = dimension.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.sum(_row_bytes(dimension))).first()
    fits = rows <= max_rows and (payload or 0) <= max_bytes
    return F.broadcast(dimension) if fits else dimension


def line_total(price: str = "productPrice", quantity: str = "productQuantity"):
    """Price times quantity; null when either is null."""
    return F.col(price) * F.col(quantity)


def price_sales(sales: DataFrame, catalog: DataFrame,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add name, brand, price and line total to sales whose product is in the catalog.

    The product id must match exactly; sales with a null or unknown id are left
    out (see ``unpriced_leftovers``). Repeated sales are priced once each.
    """
    products = bounded_broadcast(catalog.select(*CATALOG_ATTRIBUTES), max_broadcast_rows)
    priced = sales.join(products, on="productId", how="inner")
    return priced.withColumn("totalPrice", line_total()).select(*SALE_COLUMNS)


def unpriced_leftovers(sales: DataFrame, catalog: DataFrame,
                       max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Sales the catalog cannot price: null product id or no exact match."""
    products = bounded_broadcast(catalog.select("productId"), max_broadcast_rows)
    return sales.join(products, on="productId", how="left_anti").select(*sales.columns)


def with_catalog_brand(sales: DataFrame, catalog: DataFrame,
                       max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Replace the sale's brand text by the catalog brand of its product id (null if none)."""
    brands = bounded_broadcast(
        catalog.select("productId", F.col("productBrand").alias("catalogBrand")), max_broadcast_rows)
    joined = sales.join(brands, on="productId", how="left")
    return joined.drop("productBrand").withColumnRenamed("catalogBrand", "productBrand")


def price_checks(sales: DataFrame, catalog: DataFrame,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Catalog price beside each catalogued sale, with two never-null flags.

    ``price_differs``: the sale's price and the catalog price are both known and
    differ. ``total_differs``: price, quantity and total are known and the total
    is not price times quantity.
    """
    prices = bounded_broadcast(
        catalog.select("productId", F.col("productPrice").alias("catalog_price")), max_broadcast_rows)
    joined = sales.join(prices, on="productId", how="inner")
    price_differs = F.coalesce(F.col("productPrice") != F.col("catalog_price"), F.lit(False))
    total_differs = F.coalesce(F.col("totalPrice") != line_total(), F.lit(False))
    return joined.withColumn("price_differs", price_differs).withColumn("total_differs", total_differs)
