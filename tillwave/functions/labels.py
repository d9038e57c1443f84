"""Printable labels of the report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwave.functions.time import utc_date, utc_hour_of_day

# Separator of a share label: space, en dash (U+2013), space.
SHARE_SEPARATOR = " – "


def hour_range_label(hour: Column) -> Column:
    """``9:00 - 10:00`` for hour 9: unpadded, so hour 23 ends at ``24:00``."""
    return F.when(hour.isNotNull(), F.format_string("%d:00 - %d:00", hour, hour + 1))


def day_hour_label(ts: Column) -> Column:
    """Two-digit UTC day of month and hour, e.g. ``13 14:00``."""
    return F.when(ts.isNotNull(), F.format_string(
        "%02d %02d:00", F.dayofmonth(utc_date(ts)), utc_hour_of_day(ts)))


def share_label(key: Column, share: Column) -> Column:
    """``Acme – 47.0%``: the share times 100 to one decimal, ties to even.

    ``format_number`` rounds the exact binary value half-to-even (a share of
    1/16 prints 6.2, where ``format_string('%.1f')`` would print 6.3); its digit
    grouping is removed so that large values print as plain numbers.
    """
    percent = F.regexp_replace(F.format_number(share * F.lit(100.0), 1), ",", "")
    return F.when(share.isNotNull(),
                  F.concat(key, F.lit(SHARE_SEPARATOR), percent, F.lit("%")))
