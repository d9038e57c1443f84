"""Recovery of the running totals after their checkpoints are lost.

The archive still holds every sale from before the loss. Its totals, one row per key, are
written once as seeds and become part of the new query's input: a stream over the seed files
joined to the stream of sales. The new checkpoint records the seed files like any other
input, so they count once however often the query is stopped and resumed, and the first
micro-batch publishes every archived total again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwave.functions.time import as_utc_instant
from tillwave.operators import rollups
from tillwave.operators.messages import decode_sales
from tillwave.sources.files import folder_names
from tillwave.sources.topics import Topic
from tillwave.streaming.processing import Layout
from tillwave.streaming.totals import changelog_schema, publish_totals


def written_seeds(spark: SparkSession, archive: DataFrame, rollup: rollups.Rollup, checkpoint: str) -> str:
    """The folder of the archive's totals for the query that owns ``checkpoint``.

    They lie with the checkpoint, because they belong to it: a resumed query finds the seeds
    it started from, whatever was archived since, and a lost checkpoint takes its seeds along.
    An attempt that broke off while writing is never read.
    """
    seeds = f"{checkpoint}/seeds"
    whole = [n for n in sorted(folder_names(spark, seeds)) if "_SUCCESS" in folder_names(spark, f"{seeds}/{n}")]
    if not whole:
        whole = [f"attempt-{uuid.uuid4().hex}"]
        rollups.revenue(archive, rollup).write.parquet(f"{seeds}/{whole[0]}")
    return f"{seeds}/{whole[0]}"


def continued_totals(seeds: DataFrame, sales: DataFrame, rollup: rollups.Rollup) -> DataFrame:
    """The running total per key over seeded totals and further sales, both streams."""
    amounts = as_utc_instant(sales).select(*rollup.key_columns(), F.col("totalPrice").alias("total_sales"))
    return (seeds.unionByName(amounts).groupBy(*rollup.key_names)
            .agg(F.sum("total_sales").alias("total_sales")))


def start_continued_rollups(spark: SparkSession, archive: DataFrame, sales_topic: Topic, layout: Layout,
                            intervals: dict[str, str | None], max_per_trigger: int | None = None,
                            starting_offsets: str = "earliest") -> list[StreamingQuery]:
    """Start the four running totals from ``archive`` and go on with ``sales_topic``.

    On Kafka, ``starting_offsets`` names the first message that is not archived yet. No
    watermark is needed: a key's total is never closed, so late sales always count.
    """
    queries = []
    for rollup in rollups.LIVE_ROLLUPS:
        checkpoint = layout.checkpoint(f"totals_{rollup.report}")
        seeds = (spark.readStream.schema(changelog_schema(rollup))
                 .parquet(written_seeds(spark, archive, rollup, checkpoint)))
        sales = decode_sales(sales_topic.read_stream(spark, max_per_trigger, starting_offsets),
                             fields=rollup.fields())
        queries.append(publish_totals(continued_totals(seeds, sales, rollup), rollup,
                                      layout.totals_topic(rollup.report), checkpoint, intervals[rollup.report]))
    return queries
