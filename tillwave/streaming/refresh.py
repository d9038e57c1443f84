"""Report refresh: rebuild the four report tables from the totals changelogs.

On demand, ``changelog_reports.rebuild_reports`` reads every totals topic in
full and rewrites the tables once. On a timer, a streaming query keeps the peak
total per key as state (``complete`` mode, so each trigger sees the whole
snapshot, not only the keys that changed) and rewrites the tables after every
trigger, every 10 seconds unless set otherwise (5 to 60 seconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwave.operators.messages import decode_changelog
from tillwave.operators.snapshots import REPORT_KEY
from tillwave.plans.changelog_reports import REPORTS, write_reports
from tillwave.sources.topics import Topic
from tillwave.streaming.totals import DEFAULT_STATE_PARTITIONS, stateful_query_settings
from tillwave.streaming.triggers import query_name

DEFAULT_REFRESH_SECONDS = 10
MIN_REFRESH_SECONDS = 5
MAX_REFRESH_SECONDS = 60


def refresh_interval(seconds: int = DEFAULT_REFRESH_SECONDS) -> str:
    """The trigger interval for a refresh every ``seconds`` (5 to 60)."""
    if not MIN_REFRESH_SECONDS <= seconds <= MAX_REFRESH_SECONDS:
        raise ValueError(f"refresh interval must be {MIN_REFRESH_SECONDS} to "
                         f"{MAX_REFRESH_SECONDS} seconds, not {seconds}")
    return f"{seconds} seconds"


def running_peaks(changelog_stream: DataFrame) -> DataFrame:
    """Peak total per (report, report_key) over a stream of totals messages."""
    rows = decode_changelog(changelog_stream)
    known = rows.where(F.col("report").isin(*REPORTS) & F.col("report_key").isNotNull())
    return known.groupBy(*REPORT_KEY).agg(F.max("total_sales").alias("total_sales"))


def start_report_refresh(spark: SparkSession, changelogs: Topic, out_dir: str, checkpoint: str,
                         seconds: int = DEFAULT_REFRESH_SECONDS) -> StreamingQuery:
    """Start rewriting the report tables at ``out_dir`` every ``seconds``.

    Trigger ``n`` writes report version ``n + 1``; a folder of reports should be
    kept by one refresher (timed or on demand), so that versions follow triggers.
    """
    peaks = running_peaks(changelogs.read_stream(spark))

    def rebuild(snapshot: DataFrame, batch_id: int) -> None:
        current = snapshot.persist()
        write_reports(current, out_dir, batch_id + 1)
        current.unpersist()

    writer = (peaks.writeStream.outputMode("complete").foreachBatch(rebuild)
              .option("checkpointLocation", checkpoint)
              .trigger(processingTime=refresh_interval(seconds)).queryName(query_name("report_refresh")))
    with stateful_query_settings(spark, DEFAULT_STATE_PARTITIONS):
        return writer.start()
