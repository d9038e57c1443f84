"""Running revenue totals over a stream of sales, published as changelogs.

Each running total is a streaming ``groupBy(key).agg(sum(totalPrice))`` in
``update`` mode: after every micro-batch the totals of the keys that batch
touched are published, one JSON message per key, keyed by the key's text. The
state holds one row per key (brands, payment methods, days, hours), so it stays
small however many sales pass through.

The one-minute watermark on ``transactionDate`` bounds nothing here: no
grouping key is the event-time column itself, so late sales are always added to
their own day or hour and no total is ever closed. Windowing by ``window()``
would evict old hours and drop late sales, which the reports must not do.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillwave.functions.time import utc_text
from tillwave.operators import rollups
from tillwave.operators.messages import DECODE_OPTIONS, message_text
from tillwave.sources.topics import Topic, checkpoint_writer, kafka_sink_options
from tillwave.streaming.triggers import query_name, trigger_options

WATERMARK_DELAY = "1 minute"
# Topic of each published running total.
TOTALS_TOPICS = {
    "brand": "totals_brand",
    "day": "totals_day",
    "hour": "totals_hour",
    "payment": "totals_payment",
    "month": "totals_month",
}
# State partitions of a running total. The keys are few (brands, methods, days,
# hours), so a handful of state stores serve any input rate; the cluster-wide
# shuffle partition count would instead create thousands of near-empty stores,
# each committed on every micro-batch.
DEFAULT_STATE_PARTITIONS = 8
# Options for the changelog JSON: hours are written as UTC instants.
CHANGELOG_JSON_OPTIONS = {"timeZone": "UTC"}

_KEY_TYPES = {
    "productBrand": T.StringType(), "payment_method": T.StringType(),
    "transaction_date": T.DateType(), "transaction_hour": T.TimestampType(),
    "year": T.IntegerType(), "month": T.IntegerType(),
}


def stream_fields(rollup: rollups.Rollup) -> list[str]:
    """Sale fields a streaming rollup decodes: its own plus the watermarked event time."""
    return sorted({*rollup.fields(), "transactionDate"})


def running_totals(sales: DataFrame, rollup: rollups.Rollup,
                   watermark: str | None = WATERMARK_DELAY) -> DataFrame:
    """The running total per key of ``rollup`` over a (streaming) sales frame."""
    if watermark is not None:
        sales = sales.withWatermark("transactionDate", watermark)
    return rollups.revenue(sales, rollup)


def changelog_schema(rollup: rollups.Rollup) -> T.StructType:
    """Schema of the JSON value of one published total."""
    return T.StructType([T.StructField(n, _KEY_TYPES[n]) for n in rollup.key_names]
                        + [T.StructField("total_sales", T.DoubleType())])


def key_text(rollup: rollups.Rollup) -> Column:
    """Message key of a published total: the key's text (null for the null group).

    Days are ``yyyy-MM-dd``, hours ``yyyy-MM-dd HH:mm:ss`` in UTC, months ``yyyy-MM``.
    """
    names = rollup.key_names
    if names == ["year", "month"]:
        known = F.col("year").isNotNull() & F.col("month").isNotNull()
        return F.when(known, F.format_string("%04d-%02d", F.col("year"), F.col("month")))
    parts = []
    for name in names:
        c = F.col(name)
        if name == "transaction_date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif name == "transaction_hour":
            c = utc_text(c)
        parts.append(c.cast("string"))
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def as_changelog(totals: DataFrame, rollup: rollups.Rollup) -> DataFrame:
    """``key``/``value`` messages of updated totals (null fields are left out of the JSON)."""
    value = F.to_json(F.struct(*rollup.key_names, "total_sales"), CHANGELOG_JSON_OPTIONS)
    return totals.select(key_text(rollup).cast("binary").alias("key"),
                         value.cast("binary").alias("value"))


def publish_batches(topic: Topic, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes each micro-batch of a checkpoint's query once."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        topic.publish(batch, batch_id, checkpoint_writer(batch.sparkSession, checkpoint))
    return publish


def publish_totals(totals: DataFrame, rollup: rollups.Rollup, topic: Topic, checkpoint: str,
                   interval: str | None = None, name: str | None = None,
                   state_partitions: int = DEFAULT_STATE_PARTITIONS) -> StreamingQuery:
    """Start publishing each micro-batch's updated totals to ``topic``.

    On Kafka this is the Kafka sink in ``update`` mode. On a folder topic each
    micro-batch is written by ``foreachBatch`` into its own sub-folder, which a
    replay of the same batch overwrites, so every batch is published once.
    ``state_partitions`` applies when the checkpoint is new; a resumed query
    keeps the partitioning its checkpoint recorded.
    """
    messages = as_changelog(totals, rollup)
    writer = (messages.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(interval)).queryName(query_name(name or f"totals_{rollup.report}")))
    if topic.on_kafka:
        writer = writer.format("kafka").options(
            **kafka_sink_options(topic.bootstrap_servers, topic.name))
    else:
        writer = writer.foreachBatch(publish_batches(topic, checkpoint))
    with stateful_query_settings(totals.sparkSession, state_partitions):
        return writer.start()


@contextmanager
def stateful_query_settings(spark: SparkSession, partitions: int):
    """Start a stateful query with ``partitions`` state partitions and no empty batches.

    A streaming query copies the session configuration when it starts, so these
    settings hold for that query only and the session's own are restored.
    Empty (no-data) micro-batches only advance the watermark to evict state; no
    total here is ever evicted, so they would be pure overhead.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions),
                "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def final_totals(changelog: DataFrame, rollup: rollups.Rollup) -> DataFrame:
    """The last published total of every key, read back from a changelog topic.

    Messages are ordered by (partition, offset); within one run of the totals
    job a key's last message carries its current total.
    """
    parsed = changelog.select(
        F.from_json(message_text("value"), changelog_schema(rollup), DECODE_OPTIONS).alias("v"),
        F.struct("partition", "offset").alias("position"))
    flat = parsed.select(*[F.col(f"v.{n}").alias(n) for n in rollup.key_names],
                         F.col("v.total_sales").alias("total_sales"), "position")
    return flat.groupBy(*rollup.key_names).agg(
        F.max_by("total_sales", "position").alias("total_sales"))
