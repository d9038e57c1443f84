"""Redelivered messages count once, over any cut between a message and its copy; rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tillwave.schemas import MESSAGE_SCHEMA
from tillwave.sources.topics import Topic
from tillwave.streaming import deliveries, processing
from tillwave.streaming.archive import read_archive
from tillwave.streaming.triggers import await_all

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
# Key, sale and minute of each message of one partition, in offset order; whether it counts.
MESSAGES = [
    ("k1", "a", 0, True), ("k1", "a", 1, False), ("k2", "a", 2, True), (None, "a", 3, True), (None, "a", 63, False),
    ("k1", "a", 61, False), ("k1", "a", 122, True), ("", "a", 123, True), (None, "a", 124, True),
    ("k3", None, 125, True), ("k3", None, 125, True), ("k1", "b", 126, True), ("k1", "a", 182, False),
    ("k4", "not json", 183, True), ("k4", "not json", 184, False),
]


def _batch(spark, folder, number, rows, partition=0):
    values = [(key.encode() if key is not None else None,
               None if sale is None else sale.encode() if sale == "not json" else f'{{"productId":"{sale}"}}'.encode(),
               "sales", partition, offset, START + dt.timedelta(minutes=minute), 0)
              for offset, (key, sale, minute, _) in rows]
    spark.createDataFrame(values, MESSAGE_SCHEMA).repartition(1).write.parquet(f"{folder}/batch={number:012d}")


@pytest.mark.parametrize("cuts", [[], [1], [5, 6, 12], list(range(1, len(MESSAGES)))])
def test_copies_within_the_hour_count_once(spark, scratch, cuts):
    layout, topic = processing.Layout(f"{scratch}/job"), Topic("sales", folder=f"{scratch}/sales")
    rows = list(enumerate(MESSAGES))
    for number, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        # The rows of a micro-batch come in any order; the query is started anew for each.
        _batch(spark, topic.folder, number, rows[start:end][::-1])
        await_all(spark, [deliveries.start_deduplicated_archive(spark, topic, layout, None)])
    found = sorted(str(r["productId"]) for r in read_archive(spark, layout.archive_dir).collect())
    assert found == sorted(str(s if s != "not json" else None) for _, s, _, counts in MESSAGES if counts)


def test_partitions_keep_their_own_deliveries_and_old_ones_are_forgotten(spark, scratch):
    layout, topic = processing.Layout(f"{scratch}/job"), Topic("sales", folder=f"{scratch}/sales")
    _batch(spark, topic.folder, 0, [(0, ("k", "a", 6000, True))])
    await_all(spark, [deliveries.start_deduplicated_archive(spark, topic, layout, None)])
    # Another partition lags four days behind the first.
    _batch(spark, topic.folder, 1, [(0, ("k", "a", 0, True)), (1, ("k", "a", 1, False))], partition=1)
    await_all(spark, [deliveries.start_deduplicated_archive(spark, topic, layout, None)])
    assert read_archive(spark, layout.archive_dir).count() == 2


def test_the_state_holds_one_hour():
    import io

    import numpy as np
    import pandas as pd

    class State:
        exists, value = False, None

        @property
        def get(self):
            return self.value

        def update(self, value):
            self.exists, self.value = True, value

    state, minute = State(), 60_000_000
    for start in range(0, 500, 50):
        rows = pd.DataFrame({"message": range(start, start + 50), "check": 0, "offset": range(start, start + 50), "readable": True,
                             "sent": [i * minute for i in range(start, start + 50)]})
        for column in deliveries.SALE_COLUMNS:
            rows[column] = None
        assert len(next(deliveries._first_deliveries((), iter([rows]), state))) == 50
    assert len(np.load(io.BytesIO(state.value[0]))) == 61
