"""Landed tables stored as folders, repeated publishes, strict decoding and endings of queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import  normalise
from tillwave.operators.messages import decode_changelog, decode_sales
from tillwave.plans.snapshot_store import offset_batches, offset_ranges
from tillwave.sources.topics import Topic
from tillwave.streaming.triggers import await_all


@pytest.fixture(scope="module")
def part_files(spark, odd, tmp_path_factory):
    """The stream jobs' tables, each stored as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("transaction_messages", "unpriced_sales", "product_catalog"):
        table = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _messages(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string").select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def test_publishes_add_to_a_topic_and_replays_do_not(spark, scratch):
    topic = Topic("sales", folder=f"{scratch}/sales")
    topic.publish(_messages(spark, ["a", "b"]))
    topic.publish(_messages(spark, ["c"]))
    for _ in range(2):  # a micro-batch and its replay
        topic.publish(_messages(spark, ["d"]), 0, "first-checkpoint")
    topic.publish(_messages(spark, ["e"]), 0, "new-checkpoint")
    rows = topic.read(spark).select(F.col("value").cast("string"), "partition", "offset").collect()
    assert sorted(r[0] for r in rows) == ["a", "b", "c", "d", "e"]
    assert len({(r[1], r[2]) for r in rows}) == 5


def _decoded(spark, text):
    return decode_sales(_messages(spark, [text])).first().asDict()


@pytest.mark.parametrize("text", [
    "{'productBrand':'Arvena'}", '{"productBrand":"Arvena"} trailing', '{"productBrand":"A"}{"productBrand":"B"}',
    '{"productBrand":"A"},{"productBrand":"B"}', '[{"productBrand":"A"}]', "", "nul", "{",
])
def test_text_that_is_not_one_json_object_decodes_to_nulls(spark, text):
    assert set(_decoded(spark, text).values()) == {None}


def test_quoted_not_a_number_is_null_and_its_neighbours_stay(spark):
    for word in ("NaN", "Infinity", "-Infinity"):
        sale = _decoded(spark, f'{{"productBrand":"Arvena","totalPrice":"{word}"}}')
        assert sale["productBrand"] == "Arvena" and sale["totalPrice"] is None
    changelog = _messages(spark, ['{"productBrand":"A","total_sales":"NaN"}', "{'productBrand':'A'}"]).select(
        "*", F.lit("totals_brand").alias("topic"), F.lit(0).alias("partition"), F.lit(0).alias("offset"))
    assert [r["total_sales"] for r in decode_changelog(changelog).collect()] == [None, None]


def test_iso_times_may_leave_out_seconds(spark):
    found = decode_sales(_messages(spark, ['{"transactionDate":"2025-04-23T09:10+07:00"}']))
    assert found.select(F.unix_seconds("transactionDate")).first()[0] == 1_745_374_200


class _Ended:
    """A query that has ended already, as one that ends between two looks at it."""

    id = name = "ended"
    isActive = False

    def awaitTermination(self, timeout=None):
        return True


def test_waiting_returns_for_queries_that_ended_unseen(spark):
    await_all(spark, [_Ended(), _Ended()])


def test_offset_ranges_follow_gaps_not_messages(spark):
    offsets = [*range(100), *range(1 << 33, (1 << 33) + 50), 1 << 55]
    messages = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    found = sorted(tuple(r)[2:4] for r in offset_ranges(messages).collect())
    assert found == [(0, 99), (1 << 33, (1 << 33) + 49), (1 << 55, 1 << 55)]
    assert {r["batch"] for r in offset_batches(messages, 4).collect()} <= set(range(4))
