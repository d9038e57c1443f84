"""Restarts, failures, reruns and connector options of the streaming jobs."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest

from tests.compare import  normalise
from tillwave.operators import rollups
from tillwave.plans import changelog_reports
from tillwave.sources.tables import stream_path
from tillwave.sources.topics import Topic, kafka_sink_options, kafka_source_options
from tillwave.streaming import processing, refresh
from tillwave.streaming.archive import jdbc_options
from tillwave.streaming.triggers import await_all


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_a_failing_query_ends_the_wait_and_is_reported(spark, scratch):
    source = spark.readStream.format("rate").option("rowsPerSecond", 5).load()

    def explode(batch, batch_id):
        raise ValueError("made-up failure for the test")

    healthy = (source.writeStream.format("noop").trigger(processingTime="1 second")
               .option("checkpointLocation", os.path.join(scratch, "ok")).start())
    failing = (source.writeStream.foreachBatch(explode)
               .option("checkpointLocation", os.path.join(scratch, "bad")).start())
    with pytest.raises(RuntimeError, match="failed"):
        await_all(spark, [healthy, failing])
    assert not healthy.isActive


def test_the_timed_refresh_writes_the_reports(spark, odd, scratch):
    changelogs = Topic("totals", folder=stream_path(odd, "rollup_messages"))
    out = os.path.join(scratch, "reports")
    query = refresh.start_report_refresh(spark, changelogs, out, os.path.join(scratch, "ck"), 5)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert _rows(changelog_reports.read_reports(spark, out)) == \
        _rows(changelog_reports.refresh_reports(spark, odd))


@pytest.mark.parametrize("seconds,ok", [(4, False), (5, True), (10, True), (60, True), (61, False)])
def test_refresh_interval_bounds(seconds, ok):
    if ok:
        assert refresh.refresh_interval(seconds) == f"{seconds} seconds"
    else:
        with pytest.raises(ValueError):
            refresh.refresh_interval(seconds)


def test_connector_options():
    source = kafka_source_options("broker:29092", "pos_transactions", max_offsets_per_trigger=1000)
    assert source == {"kafka.bootstrap.servers": "broker:29092", "subscribe": "pos_transactions",
                      "startingOffsets": "earliest", "failOnDataLoss": "true",
                      "maxOffsetsPerTrigger": "1000"}
    assert kafka_sink_options("b:1", "totals_brand") == {"kafka.bootstrap.servers": "b:1",
                                                         "topic": "totals_brand"}
    assert jdbc_options("jdbc:postgresql://db:5432/shop", "sale_archive", user="u") == {
        "url": "jdbc:postgresql://db:5432/shop", "dbtable": "sale_archive", "user": "u"}


def test_totals_topics_go_to_kafka_when_brokers_are_named():
    on_kafka = processing.Layout("/shared/job", totals_servers="broker:29092").totals_topic("hour")
    assert (on_kafka.name, on_kafka.bootstrap_servers, on_kafka.folder) == (
        "totals_hour", "broker:29092", None)
    in_folder = processing.Layout("/shared/job").totals_topic("hour")
    assert in_folder.folder == "/shared/job/rollup_messages.parquet/changelog=totals_hour"
    assert not in_folder.on_kafka
