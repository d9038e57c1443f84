"""A stored peak snapshot, kept current by merging changelog batches into it.

Instead of rereading every totals topic, each new batch of messages is merged
into a stored table keyed by (report, report_key): a stored total is replaced
only by a larger incoming total, so the result is the same for any split of
the messages into batches and any order of the batches.

The store is two Parquet tables below one folder:

* ``snapshot/<attempt>``: the whole snapshot written by one merge attempt;
* ``ledger``: which offsets each merge applied, per topic and partition, as
  ranges, with the merge's version and the folder of its snapshot. Messages
  inside an applied range are skipped, so a batch applied twice changes nothing.

A merge writes its snapshot to a folder of its own first and appends its ledger
rows last, which is the commit; a merge cut off in between leaves an orphaned
folder that no reader looks at, and is redone in full next time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillwave.operators.enrich import bounded_broadcast
from tillwave.operators.messages import decode_changelog
from tillwave.operators.snapshots import REPORT_KEY, peak_totals
from tillwave.plans.reference_sql import decoded_changelog_sql
from tillwave.session import new_work_dir
from tillwave.sources.tables import read_table

LEDGER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()), T.StructField("last_offset", T.LongType()),
    T.StructField("version", T.LongType()), T.StructField("snapshot", T.StringType()),
])
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("report_key", T.StringType()),
    T.StructField("total_sales", T.DoubleType()),
])
POSITION = ["topic", "partition"]


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Offset ranges applied so far, with the version each merge wrote."""
    return _read_or_empty(spark, f"{store_dir}/ledger", LEDGER_SCHEMA)


def _latest(applied: DataFrame) -> tuple[int, str | None]:
    row = applied.agg(F.max("version"), F.max_by("snapshot", "version")).first()
    return (int(row[0]), row[1]) if row[0] is not None else (0, None)


def current_version(spark: SparkSession, store_dir: str, applied: DataFrame | None = None) -> int:
    """The version written by the last completed merge (0 before the first)."""
    return _latest(ledger(spark, store_dir) if applied is None else applied)[0]


def _snapshot_at(spark: SparkSession, store_dir: str, folder: str | None) -> DataFrame:
    if folder is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{store_dir}/snapshot/{folder}")


def stored_snapshot(spark: SparkSession, store_dir: str) -> DataFrame:
    """The snapshot as of the last completed merge (empty before the first)."""
    return _snapshot_at(spark, store_dir, _latest(ledger(spark, store_dir))[1])


def unapplied(messages: DataFrame, applied: DataFrame) -> DataFrame:
    """Messages whose offset lies in no applied range of their topic and partition.

    The join is on (topic, partition) with the range as an extra condition. The
    ledger holds one range per merge and partition; the planner broadcasts it
    while its files are below the broadcast threshold and shuffles it otherwise.
    """
    ranges = applied.select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), "first_offset", "last_offset")
    inside = ((messages["topic"] == ranges["_t"]) & (messages["partition"] == ranges["_p"])
              & messages["offset"].between(ranges["first_offset"], ranges["last_offset"]))
    return messages.join(ranges, inside, "left_anti")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Applied offsets as unbroken ranges.

    A range begins where the offset before is missing and ends where the next one is, so
    their number depends on the gaps, not on the messages: a folder topic has one range
    per publish and writing task. The n-th beginning belongs to the n-th end.
    """
    offsets = messages.select(*POSITION, "offset").distinct()

    def edges(step: int, name: str) -> DataFrame:
        beside = offsets.select(*POSITION, (F.col("offset") + step).alias("offset"))
        alone = offsets.join(beside, on=[*POSITION, "offset"], how="left_anti")
        place = F.row_number().over(Window.partitionBy(*POSITION).orderBy("offset"))
        return alone.select(*POSITION, F.col("offset").alias(name), place.alias("place"))

    return (edges(1, "first_offset").join(edges(-1, "last_offset"), on=[*POSITION, "place"])
            .select(*POSITION, "first_offset", "last_offset"))


def merge_batch(spark: SparkSession, messages: DataFrame, store_dir: str) -> int:
    """Merge one batch of totals messages into the store; return the version now current."""
    applied = ledger(spark, store_dir)
    version, folder = _latest(applied)
    fresh = unapplied(messages.select("topic", "partition", "offset", "value"), applied).persist()
    try:
        if fresh.isEmpty():
            return version
        incoming = peak_totals(decode_changelog(fresh).where(F.col("report").isNotNull()))
        merged = (_snapshot_at(spark, store_dir, folder).unionByName(incoming)
                  .groupBy(*REPORT_KEY).agg(F.max("total_sales").alias("total_sales")))
        new_version = version + 1
        attempt = f"version={new_version:012d}-{uuid.uuid4().hex[:12]}"
        merged.write.mode("errorifexists").parquet(f"{store_dir}/snapshot/{attempt}")
        (offset_ranges(fresh).withColumn("version", F.lit(new_version).cast("long"))
         .withColumn("snapshot", F.lit(attempt))
         .write.mode("append").parquet(f"{store_dir}/ledger"))
        return new_version
    finally:
        fresh.unpersist()


def offset_batches(messages: DataFrame, batches: int) -> DataFrame:
    """Number each message's batch: ``batches`` equal offset ranges per topic and partition."""
    spans = messages.groupBy(*POSITION).agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    joined = messages.join(bounded_broadcast(spans), on=POSITION, how="inner")
    # Whole numbers throughout: offsets can span more than a double tells apart.
    batch = F.expr(f"cast((offset - _lo) div ((_hi - _lo) div {batches} + 1) as int)")
    return joined.withColumn("batch", batch).drop("_lo", "_hi")


def merge_in_batches(spark: SparkSession, messages: DataFrame, store_dir: str, batches: int,
                     order: list[int] | None = None) -> DataFrame:
    """Split ``messages`` into offset-range batches and merge them one by one.

    The batched messages are written once, partitioned by batch, to a folder of
    this call's own, so each merge reads only its own batch.
    """
    staged_dir = f"{store_dir}/incoming/{uuid.uuid4().hex[:12]}"
    offset_batches(messages, batches).write.mode("errorifexists").partitionBy("batch").parquet(staged_dir)
    staged = spark.read.parquet(staged_dir)
    for batch in order if order is not None else range(batches):
        merge_batch(spark, staged.where(F.col("batch") == batch).drop("batch"), store_dir)
    return stored_snapshot(spark, store_dir)


def snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a stored peak snapshot of all four totals topics by merging four offset batches."""
    store_dir = f"{new_work_dir(spark, 'snapshot-store')}/store"
    return merge_in_batches(spark, read_table(spark, tables_dir, "rollup_messages"), store_dir, 4)


# Reference SQL (DuckDB): after every batch is merged, the store equals the peak
# snapshots of the four totals topics.
SNAPSHOT_MERGE_SQL = f"""
SELECT report, report_key, max(total_sales) AS total_sales
FROM ({decoded_changelog_sql("rollup_messages")})
WHERE report_key IS NOT NULL AND report IS NOT NULL GROUP BY 1, 2
"""
