"""The whole system in one run: priced sales out, running totals kept, dashboard reports built.

Three stages run at the same time, each a stream over what the one before it wrote:
publishing prices incoming sales and adds them to the sales topic, the archive decodes that
topic, and four running totals follow the archive. A stage may stop only once it has caught
up with a stage that has finished before it, so nothing is left half way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwave.operators.enrich import price_sales
from tillwave.operators.messages import decode_changelog, encode_sales
from tillwave.operators.snapshots import latest_totals
from tillwave.plans.changelog_reports import REPORTS, latest_report_version, write_reports
from tillwave.sources.files import ensure_folder
from tillwave.sources.topics import Topic, kafka_sink_options
from tillwave.streaming.processing import AS_FAST_AS_POSSIBLE, Layout, start_archive, start_rollups
from tillwave.streaming.totals import publish_batches
from tillwave.streaming.triggers import query_name, run_until_caught_up, trigger_options


def start_publishing(incoming: DataFrame, catalog: DataFrame, topic: Topic, checkpoint: str,
                     interval: str | None = None) -> StreamingQuery:
    """Start pricing the ``incoming`` sales stream from ``catalog`` and publishing it to ``topic``."""
    writer = (encode_sales(price_sales(incoming, catalog)).writeStream
              .option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(interval)).queryName(query_name("publish_sales")))
    if topic.on_kafka:
        return writer.format("kafka").options(**kafka_sink_options(topic.bootstrap_servers, topic.name)).start()
    return writer.foreachBatch(publish_batches(topic, checkpoint)).start()


def latest_published(spark: SparkSession, layout: Layout) -> DataFrame:
    """The last total of every known key of the four changelogs.

    A total can fall after refunds, so the latest counts, not the peak.
    """
    rows = None
    for report in REPORTS:
        messages = decode_changelog(layout.totals_topic(report).read(spark),
                                    keep=("topic", "partition", "offset", "timestamp"))
        rows = messages if rows is None else rows.unionByName(messages)
    return latest_totals(rows)


def run_dashboard(spark: SparkSession, incoming: DataFrame, catalog: DataFrame, topic: Topic, layout: Layout,
                  reports_dir: str, interval: str = AS_FAST_AS_POSSIBLE) -> None:
    """Take every incoming sale through all stages, then write the next version of the reports.

    Run again with the same folders, it goes on with the sales that came in since.
    """
    if not topic.on_kafka:
        ensure_folder(spark, topic.folder)
    stages = [start_publishing(incoming, catalog, topic, layout.checkpoint("publish"), interval),
              start_archive(spark, topic, layout, interval),
              *start_rollups(spark, layout, dict.fromkeys(REPORTS, interval))]
    run_until_caught_up(stages)
    latest = latest_published(spark, layout).persist()
    write_reports(latest, reports_dir, latest_report_version(spark, reports_dir) + 1)
    latest.unpersist()
