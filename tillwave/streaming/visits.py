"""Customer visits: sales of one customer with at most half an hour between neighbours.

A late sale can lengthen a visit or join two, so visits are never closed. What the stream
stores are half-hour slots instead: all of a customer's sales within one slot belong to the
same visit whatever else arrives, so a slot's first and last sale, count and revenue are
enough, and slots of any micro-batches add up. Reading joins neighbouring slots to visits.
A customer has at most 48 slots a day however much they buy, so a busy account stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tillwave.sources.files import read_batches, write_batch
from tillwave.sources.topics import Topic
from tillwave.streaming.deliveries import once_delivered
from tillwave.streaming.totals import DEFAULT_STATE_PARTITIONS, stateful_query_settings
from tillwave.streaming.triggers import query_name, trigger_options

# The longest pause within a visit, and the length of a slot.
PAUSE_MICROS = 30 * 60 * 1_000_000
SLOT_SCHEMA = ("customerId string, slot long, visit_start timestamp, visit_end timestamp, "
               "purchases long, total_sales double")


def visit_slots(sales: DataFrame) -> DataFrame:
    """Sales summed up per customer and half hour; those without a customer or time are left out."""
    slot = F.floor(F.unix_micros("transactionDate") / PAUSE_MICROS).alias("slot")
    return (sales.where("customerId is not null and transactionDate is not null").groupBy("customerId", slot)
            .agg(F.min("transactionDate").alias("visit_start"), F.max("transactionDate").alias("visit_end"),
                 F.count("*").alias("purchases"), F.sum("totalPrice").alias("total_sales")))


def _added_up(slots: DataFrame, *keys: str) -> DataFrame:
    return slots.groupBy(*keys).agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        F.sum("purchases").alias("purchases"), F.sum("total_sales").alias("total_sales"))


def customer_visits(slots: DataFrame) -> DataFrame:
    """``customerId``, ``visit_start``, ``visit_end``, ``purchases`` and ``total_sales`` of every
    visit, from slots that may come in several parts."""
    in_order = Window.partitionBy("customerId").orderBy("slot")
    pause = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(in_order))
    begun = (_added_up(slots, "customerId", "slot")
             .withColumn("begins", F.coalesce(pause > PAUSE_MICROS, F.lit(True)).cast("int"))
             .withColumn("visit", F.sum("begins").over(in_order)))
    return _added_up(begun, "customerId", "visit").drop("visit")


def start_visits(spark: SparkSession, sales_topic: Topic, folder: str, checkpoint: str,
                 interval: str | None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Start adding the slots of each micro-batch to ``folder``; redelivered sales count once."""
    sales = once_delivered(sales_topic.read_stream(spark, max_per_trigger))
    writer = (sales.writeStream.foreachBatch(lambda batch, number: write_batch(visit_slots(batch), folder, number))
              .option("checkpointLocation", checkpoint).trigger(**trigger_options(interval))
              .queryName(query_name("visits")))
    with stateful_query_settings(spark, DEFAULT_STATE_PARTITIONS):
        return writer.start()


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The visits as of the last micro-batch."""
    return customer_visits(read_batches(spark, folder, SLOT_SCHEMA))
