"""Refunds matched with the purchase they return, in whatever order both arrive.

The purchase of a refund is the customer's latest one of the product within the time allowed
for returns. "Latest" is a maximum, so matches found in different micro-batches add up: each
micro-batch looks for the purchases of its refunds among all stored so far, and offers its
purchases to the refunds stored before. Both searches read only the dates that can matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tillwave.operators.messages import decode_sales
from tillwave.sources.files import read_batches, write_batch
from tillwave.sources.topics import Topic
from tillwave.streaming.triggers import query_name, trigger_options

RETURN_HOURS = 720
_MICROS_PER_HOUR = 3_600_000_000
_RETURN_MICROS = RETURN_HOURS * _MICROS_PER_HOUR
_FIELDS = ["transactionId", "productId", "productQuantity", "customerId", "transactionDate"]
_PURCHASE = "struct<at: long, id: string>"
PURCHASE_SCHEMA = f"customerId string, productId string, at long, purchase {_PURCHASE}"
REFUND_SCHEMA = "customerId string, productId string, at long, partition int, offset long, transactionId string"
MATCH_SCHEMA = f"partition int, offset long, transactionId string, purchase {_PURCHASE}"


def purchases_and_refunds(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two sides of the match, from decoded sales with their ``partition`` and ``offset``.

    A purchase without a customer, product or time can't be matched and is left out.
    """
    dated = sales.withColumn("at", F.unix_micros("transactionDate"))
    purchases = dated.where("productQuantity > 0 and customerId is not null and productId is not null and at is not null")
    return (purchases.select("customerId", "productId", "at", F.struct("at", F.col("transactionId").alias("id")).alias("purchase")),
            dated.where("productQuantity < 0").select("customerId", "productId", "at", "partition", "offset", "transactionId"))


def match_refunds(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every refund with its ``purchase`` (time and id), null if there is none.

    Both sides are dealt by customer, product and hour, so a busy account is spread over many
    tasks; the latest purchase before an hour is carried into it.
    """
    hour = F.floor(F.col("at") / _MICROS_PER_HOUR)
    matchable = F.col("customerId").isNotNull() & F.col("productId").isNotNull() & F.col("at").isNotNull()
    sides = (purchases.unionByName(refunds.where(matchable), allowMissingColumns=True).withColumn("hour", hour))
    before = (Window.partitionBy("customerId", "productId").orderBy("hour")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = (sides.groupBy("customerId", "productId", "hour").agg(F.max("purchase").alias("purchase"))
               .withColumn("purchase", F.max("purchase").over(before)).where("purchase is not null")
               .withColumn("at", F.col("hour") * _MICROS_PER_HOUR - 1))
    # Purchases of the refund's own instant count, wherever they stand in the hour.
    so_far = (Window.partitionBy("customerId", "productId", "hour").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    latest = (sides.unionByName(carried, allowMissingColumns=True)
              .withColumn("purchase", F.max("purchase").over(so_far)).where("offset is not null"))
    in_time = F.when(F.col("purchase.at") >= F.col("at") - _RETURN_MICROS, F.col("purchase"))
    unmatchable = refunds.where(~matchable).withColumn("purchase", F.lit(None).cast(_PURCHASE))
    return (latest.withColumn("purchase", in_time).unionByName(unmatchable, allowMissingColumns=True)
            .select("partition", "offset", "transactionId", "purchase"))


def _dated_near(rows: DataFrame, others: DataFrame, earlier: int, later: int) -> DataFrame:
    """``rows`` dated at most ``earlier`` before the first and ``later`` after the last of ``others``."""
    first, last = others.agg(F.min("at"), F.max("at")).first()
    return rows.where(F.lit(False) if first is None else F.col("at").between(first - earlier, last + later))


def start_refund_matching(spark: SparkSession, sales_topic: Topic, folder: str, checkpoint: str,
                          interval: str | None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Start matching the topic's refunds; purchases, refunds and matches are kept in ``folder``."""
    def match(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        batch.persist()
        purchases, refunds = purchases_and_refunds(batch)
        write_batch(purchases, f"{folder}/purchases", number)
        write_batch(refunds, f"{folder}/refunds", number)
        known = read_batches(session, f"{folder}/purchases", PURCHASE_SCHEMA).where(F.col("batch") <= number)
        waiting = read_batches(session, f"{folder}/refunds", REFUND_SCHEMA).where(F.col("batch") < number)
        found = match_refunds(refunds, _dated_near(known.drop("batch"), refunds, _RETURN_MICROS, 0))
        revised = match_refunds(_dated_near(waiting.drop("batch"), purchases, 0, _RETURN_MICROS), purchases)
        write_batch(found.unionByName(revised.where("purchase is not null")), f"{folder}/matches", number)
        batch.unpersist()

    sales = decode_sales(sales_topic.read_stream(spark, max_per_trigger), keep=("partition", "offset"), fields=_FIELDS)
    return (sales.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(interval)).queryName(query_name("refunds")).start())


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every refund message so far with the id and time of its purchase, both null if none is known."""
    matches = read_batches(spark, f"{folder}/matches", MATCH_SCHEMA)
    best = matches.groupBy("partition", "offset").agg(F.max("transactionId").alias("transactionId"),
                                                      F.max("purchase").alias("purchase"))
    return best.select("partition", "offset", "transactionId", F.col("purchase.id").alias("purchase_id"),
                       F.timestamp_micros("purchase.at").alias("purchase_date"))
