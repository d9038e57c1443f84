"""Tables stored as Parquet in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The path of a table for a streaming read, as a pattern that only this table matches.

    A file stream takes a folder or a pattern, not a single file; the pattern covers a
    table stored as one file and one stored as a folder of part files.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
