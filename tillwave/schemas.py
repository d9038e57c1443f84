"""Schemas of the sales record, the catalog, the message envelope and the changelogs."""

from pyspark.sql import types as T

# The ten fields of one sale, in wire order.
SALE_FIELDS = [
    T.StructField("transactionId", T.StringType()),
    T.StructField("productId", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("productBrand", T.StringType()),
    T.StructField("productPrice", T.DoubleType()),
    T.StructField("productQuantity", T.IntegerType()),
    T.StructField("totalPrice", T.DoubleType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("transactionDate", T.TimestampType()),
    T.StructField("paymentMethod", T.StringType()),
]
SALE_SCHEMA = T.StructType(SALE_FIELDS)
SALE_COLUMNS = [f.name for f in SALE_FIELDS]

# A sale before pricing: what the shop till records.
UNPRICED_SALE_COLUMNS = ["transactionId", "productId", "productQuantity", "customerId",
                         "transactionDate", "paymentMethod"]

CATALOG_SCHEMA = T.StructType([
    T.StructField("productId", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("productBrand", T.StringType()),
    T.StructField("productPrice", T.DoubleType()),
    T.StructField("storage", T.StringType()),
    T.StructField("colour", T.StringType()),
])

# The columns of a message as a broker hands it over (Kafka's source columns).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Value of a running-total message: one key field per topic plus the total.
CHANGELOG_VALUE_SCHEMA = T.StructType([
    T.StructField("productBrand", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("transaction_hour", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("total_sales", T.DoubleType()),
])
