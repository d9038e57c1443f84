"""Sales counted once although the topic delivered some of their messages twice.

A producer that gets no answer sends its message again, so the same key and value follow
shortly at a higher offset of the same partition. Each partition's recent deliveries are kept
as state, dealt over a fixed number of groups by the message itself, and forgotten an hour
after the newest message of their group. Unlike a watermark over all partitions this needs no
clock of its own: a partition that lags behind, or a job resumed days later, loses nothing.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillwave.operators.messages import decode_sales
from tillwave.schemas import SALE_COLUMNS, SALE_SCHEMA
from tillwave.sources.topics import Topic
from tillwave.streaming.archive import archive_to_files
from tillwave.streaming.processing import Layout
from tillwave.streaming.totals import DEFAULT_STATE_PARTITIONS, stateful_query_settings

# A copy this long after the one before is a sale of its own.
REDELIVERY_SECONDS = 3600
# Groups per partition of the topic; each keeps its share of the last hour's messages.
GROUPS = 32
_DELIVERY = ["message", "check", "offset", "sent"]


def once_delivered(messages: DataFrame, groups: int = GROUPS) -> DataFrame:
    """The decoded sales of a message stream without redeliveries.

    A redelivery has the key and the non-null value of an earlier message of its partition,
    sent at most an hour before. A partition's messages must arrive in offset order from one
    micro-batch to the next, as a broker hands them over; within one any order will do.
    Two hashes stand for key and value in the state.
    """
    known = messages.withColumns({
        "message": F.xxhash64(F.col("key").isNull(), "key", "value"), "check": F.xxhash64("value", "key"),
        "sent": F.unix_micros("timestamp"), "readable": F.col("value").isNotNull()})
    sales = decode_sales(known, keep=("topic", "partition", "readable", *_DELIVERY))
    dealt = sales.withColumn("group", F.pmod(F.when(F.col("readable"), F.col("message")).otherwise(F.col("offset")),
                                             F.lit(groups)))
    return dealt.groupBy("topic", "partition", "group").applyInPandasWithState(
        _first_deliveries, SALE_SCHEMA, T.StructType([T.StructField("recent", T.BinaryType())]),
        "append", GroupStateTimeout.NoTimeout)


def _first_deliveries(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one group that are no redeliveries; ``state`` keeps the recent ones."""
    rows = pd.concat(list(batches))
    new = rows.loc[rows["readable"], _DELIVERY].assign(row=np.flatnonzero(rows["readable"]))
    recent = pd.DataFrame(np.load(io.BytesIO(state.get[0])) if state.exists else np.zeros((0, 4), np.int64),
                          columns=_DELIVERY).assign(row=-1)
    seen = pd.concat([recent, new]).sort_values(["message", "check", "offset"])
    again = ((seen[["message", "check"]] == seen[["message", "check"]].shift(fill_value=0)).all(axis=1)
             & (seen["sent"].diff() <= REDELIVERY_SECONDS * 1_000_000) & (seen["row"] >= 0))
    last = seen.drop_duplicates(["message", "check"], keep="last")
    last = last[last["sent"] >= last["sent"].max() - REDELIVERY_SECONDS * 1_000_000]
    kept = io.BytesIO()
    np.save(kept, last[_DELIVERY].to_numpy(np.int64))
    state.update((kept.getvalue(),))
    counted = np.ones(len(rows), bool)
    counted[seen.loc[again, "row"].to_numpy(int)] = False
    yield rows.loc[counted, SALE_COLUMNS]


def start_deduplicated_archive(spark: SparkSession, sales_topic: Topic, layout: Layout, interval: str | None,
                               max_per_trigger: int | None = None) -> StreamingQuery:
    """Start archiving every sale of the topic once; the running totals follow the archive as usual."""
    sales = once_delivered(sales_topic.read_stream(spark, max_per_trigger))
    with stateful_query_settings(spark, DEFAULT_STATE_PARTITIONS):
        return archive_to_files(sales, layout.archive_dir, layout.checkpoint("archive"), interval)
