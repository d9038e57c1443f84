"""Column expressions shared by the jobs: UTC time buckets, labels, shares."""

from tillwave.functions.labels import day_hour_label, hour_range_label, share_label
from tillwave.functions.time import (
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
    utc_month,
    utc_text,
    utc_year,
)

__all__ = [
    "day_hour_label", "hour_range_label", "share_label", "utc_date", "utc_hour_of_day",
    "utc_hour_start", "utc_month", "utc_text", "utc_year",
]
