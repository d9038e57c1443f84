"""UTC calendar buckets of an instant, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``, so
the same job would put a sale in different days on differently configured
sessions. These helpers work on the epoch microseconds of the instant instead:
plain integer arithmetic, so they stay inside whole-stage codegen and give UTC
buckets on every session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    # Subtracting the non-negative remainder first makes the division exact,
    # and flooring (not truncating) keeps instants before 1970 correct.
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, as DATE."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant floored to its UTC clock hour (date and hour kept), as TIMESTAMP."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(ts: Column | str) -> Column:
    """The UTC hour of day, 0 to 23, as INT."""
    of_day = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return _floor_div(of_day, MICROS_PER_HOUR).cast("int")


def utc_year(ts: Column | str) -> Column:
    """The UTC calendar year, as INT."""
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    """The UTC calendar month, 1 to 12, as INT."""
    return F.month(utc_date(ts))


def utc_text(ts: Column | str) -> Column:
    """The instant as ``yyyy-MM-dd HH:mm:ss`` in UTC; fractions of a second are dropped."""
    micros = F.unix_micros(_col(ts))
    of_day = _floor_div(F.pmod(micros, F.lit(MICROS_PER_DAY)), MICROS_PER_SECOND)
    clock = F.format_string("%02d:%02d:%02d", (of_day / 3600).cast("int"),
                            ((of_day % 3600) / 60).cast("int"), (of_day % 60).cast("int"))
    return F.when(micros.isNotNull(),
                  F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), clock))


def as_utc_instant(df: DataFrame, column: str = "transactionDate") -> DataFrame:
    """``df`` with ``column`` as an instant: a zone-less TIMESTAMP_NTZ is read as UTC.

    The wall-clock text with a ``Z`` suffix casts to the same instant on every
    session zone; a TIMESTAMP column is returned unchanged.
    """
    if column not in df.columns or not isinstance(df.schema[column].dataType, T.TimestampNTZType):
        return df
    text = F.concat(F.col(column).cast("string"), F.lit("Z"))
    return df.withColumn(column, text.cast("timestamp"))
