"""Folder topics: idempotent publishes, unique offsets, whole-topic reads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillwave.sources.topics import Topic


def _messages(spark, n: int, parts: int = 3):
    """Messages made up for the tests: key ``n``, value ``{"n": n}``."""
    return spark.range(n).repartition(parts).select(
        F.col("id").cast("string").cast("binary").alias("key"),
        F.format_string('{"n": %d}', "id").cast("binary").alias("value"))


def test_publishing_a_batch_again_replaces_it(spark, scratch):
    topic = Topic("t", folder=os.path.join(scratch, "t"))
    topic.publish(_messages(spark, 50), publish_id=0)
    topic.publish(_messages(spark, 30), publish_id=1)
    topic.publish(_messages(spark, 30), publish_id=1)
    assert topic.read(spark).count() == 80


def test_offsets_identify_messages_and_rise_with_each_publish(spark, scratch):
    topic = Topic("t", folder=os.path.join(scratch, "t"))
    for publish_id in range(3):
        topic.publish(_messages(spark, 40), publish_id)
    rows = topic.read(spark)
    assert rows.select("partition", "offset").distinct().count() == 120
    per_publish = rows.groupBy(F.shiftright("offset", 33).alias("publish")).agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")).orderBy("publish").collect()
    assert [r.publish for r in per_publish] == [0, 1, 2]
    assert all(a.hi < b.lo for a, b in zip(per_publish, per_publish[1:]))
    assert rows.where(F.col("topic") != "t").count() == 0


def test_a_topic_never_published_reads_empty(spark, scratch):
    topic = Topic("t", folder=os.path.join(scratch, "never"))
    assert topic.read(spark).count() == 0
