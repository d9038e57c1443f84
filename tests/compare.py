"""Compare a Spark result with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["product_catalog", "transaction_messages", "sale_archive", "unpriced_sales",
          "rollup_messages", "documents", "labels"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


# DuckDB's name for each Spark result type.
DUCK_TYPES = {
    "IntegerType()": "INTEGER", "LongType()": "BIGINT", "DoubleType()": "DOUBLE",
    "StringType()": "VARCHAR", "DateType()": "DATE", "TimestampType()": "TIMESTAMP",
    "BooleanType()": "BOOLEAN", "BinaryType()": "BLOB",
}


def assert_same_rows(spark_df, con, sql: str) -> None:
    """The Spark frame and the SQL give the same columns, types and multiset of rows."""
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    spark_types = [DUCK_TYPES.get(repr(f.dataType), repr(f.dataType)) for f in spark_df.schema.fields]
    assert spark_types == [str(t) for t in rel.types], (spark_types, rel.types)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
