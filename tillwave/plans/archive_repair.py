"""Repair of the archive after appends that were repeated.

An append that is retried after a lost answer adds the same sales once more, which inflates
every revenue report. Rows that agree in all ten columns are one sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwave.operators.messages import all_fields_null
from tillwave.schemas import SALE_COLUMNS
from tillwave.session import new_work_dir
from tillwave.sources.tables import read_table, table_path


def without_repeats(archive: DataFrame) -> DataFrame:
    """Each distinct row of ``archive`` once; rows without any value hold no sale and go.

    Nulls equal nulls and text is compared exactly. Repeats collapse within each task
    before the shuffle, so a row appended very often is no burden for one task.
    """
    return archive.select(*SALE_COLUMNS).where(~all_fields_null()).distinct()


def repair_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired archive to a folder of its own and return it.

    The folder holds it under the archive's usual table name, so every archive report runs
    on it; the archive itself is left as it is.
    """
    repaired = table_path(new_work_dir(spark, "repaired"), "sale_archive")
    without_repeats(read_table(spark, tables_dir, "sale_archive")).write.parquet(repaired)
    return spark.read.parquet(repaired)


# The same rows in SQL (DuckDB).
REPAIR_ARCHIVE_SQL = f"""
SELECT DISTINCT {', '.join(c if c != 'transactionDate' else "timezone('UTC', transactionDate) AS transactionDate"
                           for c in SALE_COLUMNS)}
FROM sale_archive WHERE coalesce({', '.join(f'CAST({c} AS VARCHAR)' for c in SALE_COLUMNS)}) IS NOT NULL
"""
