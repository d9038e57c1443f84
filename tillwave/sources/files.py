"""Folder helpers on the cluster's file system (HDFS, object stores, local disk)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in ``path``; none if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing, through Hadoop's FileSystem API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store what a stream's micro-batch gave; a repeated micro-batch replaces its own rows."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id:012d}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all stored micro-batches, with the number of each in ``batch``; none before the first."""
    if not folder_names(spark, folder):
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").parquet(folder)
