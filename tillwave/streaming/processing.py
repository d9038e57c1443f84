"""The processing job: decode the sales topic, archive it, keep four running totals.

The topic is read and decoded once, by the archive query. The four rollups
(brand, day, hour, payment) stream from the archive's committed files, so each
reads two typed Parquet columns instead of parsing every JSON message again.
Every query has its own checkpoint; a failure of any one ends the job and is
raised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwave.operators import rollups
from tillwave.operators.messages import decode_changelog, decode_sales
from tillwave.schemas import SALE_SCHEMA
from tillwave.sources.files import ensure_folder
from tillwave.sources.topics import Topic
from tillwave.streaming.archive import (
    archive_stream_source,
    archive_to_files,
    archive_to_jdbc,
    read_archive,
)
from tillwave.streaming.totals import TOTALS_TOPICS, publish_totals, running_totals, stream_fields
from tillwave.streaming.triggers import DEFAULT_INTERVAL, await_all, run_until_caught_up

# Brand, day and hour publish as soon as a batch is done; payment every interval.
AS_FAST_AS_POSSIBLE = "0 seconds"


@dataclass(frozen=True)
class Layout:
    """Where one deployment of the processing job keeps its tables and checkpoints.

    The archive is ``<root>/sale_archive.parquet`` and, unless ``totals_servers``
    names Kafka brokers for them, the four totals topics live together in
    ``<root>/rollup_messages.parquet`` (one ``changelog=<topic>`` folder each).
    That is the layout the batch jobs read, so every archive report and every
    serving report runs directly on ``root``.
    """

    root: str
    totals_servers: str | None = None

    @property
    def archive_dir(self) -> str:
        return f"{self.root}/sale_archive.parquet"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    def totals_topic(self, report: str) -> Topic:
        name = TOTALS_TOPICS[report]
        if self.totals_servers is not None:
            return Topic(name, bootstrap_servers=self.totals_servers)
        return Topic(name, folder=f"{self.root}/rollup_messages.parquet/changelog={name}")


def start_archive(spark: SparkSession, sales_topic: Topic, layout: Layout,
                  interval: str | None = DEFAULT_INTERVAL,
                  max_per_trigger: int | None = None) -> StreamingQuery:
    """Start the archive query: decode with the fixed schema, append every row."""
    sales = decode_sales(sales_topic.read_stream(spark, max_per_trigger))
    return archive_to_files(sales, layout.archive_dir, layout.checkpoint("archive"), interval)


def start_rollups(spark: SparkSession, layout: Layout, intervals: dict[str, str | None],
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the four running totals over the archive, one checkpoint each."""
    ensure_folder(spark, layout.archive_dir)
    archived = archive_stream_source(spark, layout.archive_dir, SALE_SCHEMA, max_files_per_trigger)
    queries = []
    for rollup in rollups.LIVE_ROLLUPS:
        totals = running_totals(archived.select(*stream_fields(rollup)), rollup)
        queries.append(publish_totals(
            totals, rollup, layout.totals_topic(rollup.report),
            layout.checkpoint(f"totals_{rollup.report}"), intervals[rollup.report]))
    return queries


def start_topic_rollups(spark: SparkSession, sales_topic: Topic, layout: Layout,
                        intervals: dict[str, str | None],
                        max_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the four running totals straight from the sales topic, one checkpoint each.

    Each decodes only the fields it needs. This serves deployments whose archive
    is a database table, which a stream cannot read back.
    """
    queries = []
    for rollup in rollups.LIVE_ROLLUPS:
        sales = decode_sales(sales_topic.read_stream(spark, max_per_trigger),
                             fields=stream_fields(rollup))
        queries.append(publish_totals(
            running_totals(sales, rollup), rollup, layout.totals_topic(rollup.report),
            layout.checkpoint(f"totals_{rollup.report}"), intervals[rollup.report]))
    return queries


def live_intervals(interval: str = DEFAULT_INTERVAL) -> dict[str, str | None]:
    return {"brand": AS_FAST_AS_POSSIBLE, "day": AS_FAST_AS_POSSIBLE,
            "hour": AS_FAST_AS_POSSIBLE, "payment": interval}


def start_processing(spark: SparkSession, sales_topic: Topic, layout: Layout,
                     interval: str = DEFAULT_INTERVAL,
                     jdbc: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Start all five queries on their production triggers; they run until stopped.

    With ``jdbc`` options the archive is a database table (see
    ``archive.jdbc_options``) and the rollups read the topic themselves.
    """
    if jdbc is None:
        archive = start_archive(spark, sales_topic, layout, interval)
        return [archive, *start_rollups(spark, layout, live_intervals(interval))]
    sales = decode_sales(sales_topic.read_stream(spark))
    archive = archive_to_jdbc(sales, jdbc, layout.checkpoint("archive"), interval)
    return [archive, *start_topic_rollups(spark, sales_topic, layout, live_intervals(interval))]


def run_processing(spark: SparkSession, sales_topic: Topic, layout: Layout) -> None:
    """Run all five queries on their production triggers until every present message is in."""
    run_until_caught_up(start_processing(spark, sales_topic, layout))


def backfill(spark: SparkSession, sales_topic: Topic, layout: Layout,
             max_per_trigger: int | None = None) -> None:
    """Process everything already in the topic, from the earliest offset, then stop.

    The archive runs first and stops once caught up; the rollups then take the
    archive's committed batches and stop in turn. A second run with the same
    checkpoints and no new messages finds nothing to do. ``max_per_trigger`` caps a
    micro-batch (offsets on Kafka, files otherwise), which bounds what a failure repeats;
    it changes no total.
    """
    archive = start_archive(spark, sales_topic, layout, None, max_per_trigger)
    await_all(spark, [archive])
    files = None if sales_topic.on_kafka else max_per_trigger
    await_all(spark, start_rollups(spark, layout, dict.fromkeys(TOTALS_TOPICS), files))


def published_totals(spark: SparkSession, layout: Layout,
                     reports: tuple[str, ...] = ("brand", "day", "hour", "payment")) -> DataFrame:
    """The last published total of every key of the four changelogs, as text keys."""
    frames = []
    for report in reports:
        rows = decode_changelog(layout.totals_topic(report).read(spark))
        last = rows.groupBy("report", "report_key").agg(
            F.max_by("total_sales", F.struct("partition", "offset")).alias("total_sales"))
        frames.append(last)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def archived_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_archive(spark, layout.archive_dir)
