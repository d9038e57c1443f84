"""The archive: every decoded sales message appended, batch by batch.

The default sink is Spark's Parquet file sink. It records each committed
micro-batch in the folder's ``_spark_metadata`` log, and readers of the folder
(batch or streaming) see only committed files, so a batch replayed after a
failure, or cut off mid-write, ends up in the archive exactly once.

A database archive goes through ``foreachBatch`` and JDBC appends; that path is
at-least-once, as a replayed batch is appended again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwave.schemas import SALE_COLUMNS
from tillwave.streaming.compaction import read_compacted
from tillwave.streaming.triggers import DEFAULT_INTERVAL, query_name, trigger_options


def archive_to_files(sales: DataFrame, archive_dir: str, checkpoint: str,
                     interval: str | None = DEFAULT_INTERVAL,
                     name: str = "archive") -> StreamingQuery:
    """Start appending the decoded sales stream to the Parquet archive at ``archive_dir``."""
    return (sales.select(*SALE_COLUMNS).writeStream.format("parquet").outputMode("append")
            .option("path", archive_dir).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(interval)).queryName(query_name(name)).start())


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None) -> dict[str, str]:
    """Options of ``format("jdbc")`` for the archive table."""
    opts = {"url": url, "dbtable": table}
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            opts[key] = value
    return opts


def jdbc_batch_writer(options: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch to a JDBC table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*SALE_COLUMNS).write.format("jdbc").options(**options).mode("append").save()
    return write


def archive_to_jdbc(sales: DataFrame, options: dict[str, str], checkpoint: str,
                    interval: str | None = DEFAULT_INTERVAL, name: str = "archive") -> StreamingQuery:
    """Start appending the decoded sales stream to a database table."""
    return (sales.writeStream.foreachBatch(jdbc_batch_writer(options)).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(interval))
            .queryName(query_name(name)).start())


def read_jdbc_archive(spark: SparkSession, options: dict[str, str], partition_column: str | None = None,
                      bounds: tuple[str, str] | None = None, partitions: int = 1) -> DataFrame:
    """The archive kept in a database table, ready for every archive report.

    With a ``partition_column`` (a number, date or time) and its ``bounds`` the table is
    read by ``partitions`` tasks at once; rows outside the bounds are read all the same.
    """
    reader = spark.read.format("jdbc").options(**jdbc_read_options(options, partition_column, bounds, partitions))
    return reader.load().select(*SALE_COLUMNS)


def jdbc_read_options(options: dict[str, str], partition_column: str | None = None,
                      bounds: tuple[str, str] | None = None, partitions: int = 1) -> dict[str, str]:
    """``options`` extended by what a parallel read needs."""
    if partition_column is None:
        return dict(options)
    if bounds is None:
        raise ValueError("a partitioned read needs the column's bounds")
    return {**options, "partitionColumn": partition_column, "lowerBound": bounds[0],
            "upperBound": bounds[1], "numPartitions": str(partitions)}


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The committed rows of a Parquet archive, compacted or not."""
    return read_compacted(spark, archive_dir)


def archive_stream_source(spark: SparkSession, archive_dir: str, schema,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive's committed files as a stream (new micro-batches as they commit)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(archive_dir)
