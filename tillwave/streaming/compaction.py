"""Compaction of the archive: many small files per micro-batch become files of one day each.

The archive's small files stay where they are, since the streams that read the archive know
them by name. A compaction run writes the rows of all files that no earlier run took as day
files beside the archive, and last of all the list of those files. With that list the run
takes effect at once: readers take the day files of every listed run, and of the small files
only those on no list. A run that broke off has no list and is ignored, and a reader that
started earlier goes on with the files it found, so every row is seen exactly once.

    <archive>-days/rows/run=<number>-<id>/sale_day=<date>/part-*.parquet
    <archive>-days/sources/run=<number>-<id>/part-*.parquet
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwave.functions.time import utc_date
from tillwave.schemas import SALE_COLUMNS, SALE_SCHEMA
from tillwave.sources.files import folder_names

_DAY_SCHEMA = T.StructType([*SALE_SCHEMA.fields, T.StructField("run", T.StringType()),
                            T.StructField("sale_day", T.StringType())])


def days_dir(archive_dir: str) -> str:
    return f"{archive_dir.rstrip('/')}-days"


def finished_runs(spark: SparkSession, archive_dir: str) -> dict[str, set[str]]:
    """The names of the files each effective run took.

    If two runs ever overlapped and took the same file, the later number is ignored.
    """
    lists = f"{days_dir(archive_dir)}/sources"
    runs = [n for n in sorted(folder_names(spark, lists)) if "_SUCCESS" in folder_names(spark, f"{lists}/{n}")]
    files: dict[str, set[str]] = {n.removeprefix("run="): set() for n in runs}
    if runs:
        listed = spark.read.schema("file string, run string").parquet(lists).where(F.col("run").isin(*files))
        for row in listed.collect():
            files[row["run"]].add(row["file"])
    taken: set[str] = set()
    effective = {}
    for run, names in files.items():
        if not names & taken:
            effective[run] = names
            taken |= names
    return effective


def small_files(spark: SparkSession, archive_dir: str, runs: dict[str, set[str]]) -> list[str]:
    """Paths of the archive's committed files that none of ``runs`` took."""
    taken = set().union(*runs.values())
    committed = spark.read.schema(SALE_SCHEMA).parquet(archive_dir).inputFiles()
    return sorted(unquote(f) for f in committed if _name(f) not in taken)


def _name(path: str) -> str:
    return unquote(path).rsplit("/", 1)[-1]


def compact_archive(spark: SparkSession, archive_dir: str) -> int:
    """Compact what was archived since the last run; return the number of files taken.

    Every file written holds sales of one UTC date, or only sales without a date. A day far
    above the usual partition size is spread over several tasks and files. The archive may
    be written to and read meanwhile; runs should not overlap, which only wastes work.
    """
    base = days_dir(archive_dir)
    files = small_files(spark, archive_dir, finished_runs(spark, archive_dir))
    if not files:
        return 0
    started = [int(n[4:16]) for n in folder_names(spark, f"{base}/rows") if n.startswith("run=")]
    run = f"run={max(started, default=0) + 1:012d}-{uuid.uuid4().hex}"
    rows = (spark.read.schema(SALE_SCHEMA).parquet(*files)
            .withColumn("sale_day", utc_date("transactionDate").cast("string")))
    rows.hint("rebalance", "sale_day").write.partitionBy("sale_day").parquet(f"{base}/rows/{run}")
    names = spark.createDataFrame([(_name(f),) for f in files], "file string")
    names.coalesce(1).write.parquet(f"{base}/sources/{run}")
    return len(files)


def read_compacted(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every committed row of the archive once, from day files where there are any."""
    runs = finished_runs(spark, archive_dir)
    if not runs:
        return spark.read.parquet(archive_dir).select(*SALE_COLUMNS)
    days = (spark.read.schema(_DAY_SCHEMA).parquet(f"{days_dir(archive_dir)}/rows")
            .where(F.col("run").isin(*runs)).select(*SALE_COLUMNS))
    rest = small_files(spark, archive_dir, runs)
    return days.unionByName(spark.read.schema(SALE_SCHEMA).parquet(*rest)) if rest else days
