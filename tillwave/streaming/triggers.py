"""Triggers and supervision of streaming queries."""

from __future__ import annotations

import uuid

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

# How often the archive and the payment totals run in production.
DEFAULT_INTERVAL = "10 seconds"


def query_name(base: str) -> str:
    """A name for a new streaming query: ``base`` plus a short unique suffix.

    Names must be unique among a session's active queries, so two runs of the
    same job in one session never clash.
    """
    return f"{base}-{uuid.uuid4().hex[:8]}"


def trigger_options(interval: str | None = DEFAULT_INTERVAL) -> dict:
    """``processingTime`` every ``interval``; ``None`` means process what is there and stop."""
    if interval is None:
        return {"availableNow": True}
    return {"processingTime": interval}


# How long one look at a running query waits for its end.
POLL_SECONDS = 0.2


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for every query; the first failure stops the others and is raised.

    Each query is asked in turn, so no ending can be missed and the session's other
    queries are left alone.
    """
    pending = list(queries)
    while pending:
        for query in list(pending):
            try:
                if query.awaitTermination(POLL_SECONDS):
                    pending.remove(query)
            except StreamingQueryException as failure:
                stop_all(queries)
                raise RuntimeError(f"streaming query {query.name or query.id} failed") from failure


def stop_midway(query: StreamingQuery, batches: int) -> None:
    """Stop a running query as soon as it has finished ``batches`` micro-batches."""
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < batches):
        if query.awaitTermination(POLL_SECONDS):
            break
    query.stop()


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Let running queries process everything available now, in order, then stop them.

    A failure of any query stops the others and is raised.
    """
    try:
        for q in queries:
            q.processAllAvailable()
    except StreamingQueryException as failure:
        stop_all(queries)
        raise RuntimeError("a streaming query failed") from failure
    stop_all(queries)


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()
