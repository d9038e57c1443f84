"""The serving side: running-total changelogs reduced to report tables.

All reports start from one decode of the four totals topics. The peak (or
latest) total per key is a single grouped aggregate; shares divide by a scalar
subquery; the reports are ordered by key only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwave.functions.labels import day_hour_label, hour_range_label, share_label
from tillwave.functions.time import (
    as_utc_instant,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
    utc_text,
)
from tillwave.operators.messages import REPORT_TOPICS, decode_changelog
from tillwave.operators.shares import share_report, with_share
from tillwave.operators.snapshots import (
    REPORT_KEY,
    hour_key,
    latest_totals,
    peak_totals,
    typed_snapshot,
)
from tillwave.operators.snapshots import stale_peaks as find_stale_peaks
from tillwave.plans.reference_sql import decoded_changelog_sql
from tillwave.session import new_work_dir
from tillwave.sources.files import folder_names
from tillwave.sources.tables import read_table

CHANGELOGS = "rollup_messages"
REPORTS = ("day", "brand", "payment", "hour")


def changelog_rows(spark: SparkSession, tables_dir: str,
                   reports: tuple[str, ...] | None = None) -> DataFrame:
    """Totals messages as (topic, partition, offset, timestamp, report, report_key, total_sales).

    ``reports`` keeps only those reports' topics; the filter is on the topic
    column, so it reaches the Parquet scan before any JSON is parsed.
    """
    messages = read_table(spark, tables_dir, CHANGELOGS)
    if reports is not None:
        topics = [topic for topic, report in REPORT_TOPICS.items() if report in reports]
        messages = messages.where(F.col("topic").isin(*topics))
    return decode_changelog(messages, keep=("topic", "partition", "offset", "timestamp"))


def decode_changelog_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals messages as rows of key text and total, one per message."""
    return changelog_rows(spark, tables_dir).select(
        "topic", "partition", "offset", "report_key", "total_sales")


def _peaks(spark: SparkSession, tables_dir: str, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    return peak_totals(changelog_rows(spark, tables_dir, reports))


def _snapshot(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    return typed_snapshot(_peaks(spark, tables_dir, (report,)), report)


def brand_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak total per brand text, by brand."""
    return _snapshot(spark, tables_dir, "brand").orderBy("productBrand")


def payment_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak total per payment method text, by method."""
    return _snapshot(spark, tables_dir, "payment").orderBy("payment_method")


def day_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series: peak total per day, in date order (gaps are not filled)."""
    return _snapshot(spark, tables_dir, "day").orderBy("transaction_date")


def hour_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly series: peak total per dated hour, in time order."""
    return _snapshot(spark, tables_dir, "hour").orderBy("transaction_hour")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's most recent total (by broker time, partition, offset), all four reports."""
    return latest_totals(changelog_rows(spark, tables_dir, REPORTS))


def stale_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest total is below their peak, so the peak report overstates them."""
    return find_stale_peaks(changelog_rows(spark, tables_dir, REPORTS)).select(
        "report", "report_key", "peak_total", "latest_total")


def brand_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's share of the brand snapshot's total, with a printable label."""
    return share_report(_snapshot(spark, tables_dir, "brand"), "productBrand")


def payment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment method's share of the payment snapshot's total, with a label."""
    return share_report(_snapshot(spark, tables_dir, "payment"), "payment_method")


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals with ``9:00 - 10:00`` and ``13 14:00`` labels, in time order."""
    hours = _snapshot(spark, tables_dir, "hour")
    hour = F.col("transaction_hour")
    return hours.select(hour, hour_range_label(utc_hour_of_day(hour)).alias("hour_range"),
                        day_hour_label(hour).alias("day_hour"), "total_sales").orderBy(hour)


def grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total behind the brand and the payment share reports: always two rows."""
    names = ("brand", "payment")
    totals = _peaks(spark, tables_dir, names).agg(*[
        F.sum(F.when(F.col("report") == name, F.col("total_sales"))).alias(name) for name in names])
    rows = F.array(*[F.struct(F.lit(n).alias("report"), F.col(n).alias("grand_total")) for n in names])
    return totals.select(F.inline(rows))


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published running totals beside the archived sales, key by key.

    A difference tells of lost, repeated or reset totals. A key known to one side only has
    a null on the other; null keys are left out. The archive is read once for all four reports.
    """
    published = latest_snapshot(spark, tables_dir).select(
        "report", "report_key", F.col("total_sales").alias("published_total"))
    sold_at = F.col("transactionDate")
    keys = {"brand": F.col("productBrand"), "payment": F.col("paymentMethod"),
            "day": utc_date(sold_at).cast("string"), "hour": utc_text(utc_hour_start(sold_at))}
    entries = F.array(*[F.struct(F.lit(n).alias("report"), k.alias("report_key")) for n, k in keys.items()])
    archived = (as_utc_instant(read_table(spark, tables_dir, "sale_archive")).select("totalPrice", F.inline(entries))
                .where("report_key is not null").groupBy("report", "report_key")
                .agg(F.sum("totalPrice").alias("archived_total")))
    return archived.join(published, ["report", "report_key"], "full").select(
        "report", "report_key", "archived_total", "published_total",
        (F.col("published_total") - F.col("archived_total")).alias("difference"))


def report_rows(peaks: DataFrame) -> DataFrame:
    """The four reports as one table of (report, report_key, label, total_sales, share).

    Brand and payment rows carry their share within their own report and the
    share label; day rows are labelled by the date, hour rows by hour range.
    """
    def shared(name: str) -> DataFrame:
        rows = with_share(peaks.where(F.col("report") == name))
        return rows.select("report", "report_key",
                           share_label(F.col("report_key"), F.col("share")).alias("label"),
                           "total_sales", "share")

    day = peaks.where(F.col("report") == "day").select(
        "report", "report_key", F.col("report_key").alias("label"), "total_sales",
        F.lit(None).cast("double").alias("share"))
    hour = peaks.where(F.col("report") == "hour").select(
        "report", "report_key",
        hour_range_label(utc_hour_of_day(hour_key(F.col("report_key")))).alias("label"),
        "total_sales", F.lit(None).cast("double").alias("share"))
    return day.unionByName(shared("brand")).unionByName(shared("payment")).unionByName(hour)


def write_reports(peaks: DataFrame, out_dir: str, version: int) -> None:
    """Write the four report tables as ``version`` below ``out_dir``, in one job.

    Each version is its own folder (``version=<n>/report=<name>``); writing a
    version again replaces that folder only, so a repeated refresh is
    idempotent and nothing else below ``out_dir`` is touched.
    """
    (report_rows(peaks).write.mode("overwrite").partitionBy("report")
     .parquet(f"{out_dir}/version={version:012d}"))


REPORT_TABLE_SCHEMA = T.StructType([
    T.StructField("report_key", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("total_sales", T.DoubleType()), T.StructField("share", T.DoubleType()),
    T.StructField("report", T.StringType()),
])


def _newest_folder(spark: SparkSession, out_dir: str) -> str | None:
    """The newest version that was written to its end; older ones are not looked into."""
    folders = sorted((n for n in folder_names(spark, out_dir) if n.startswith("version=")), reverse=True)
    return next((n for n in folders if "_SUCCESS" in folder_names(spark, f"{out_dir}/{n}")), None)


def latest_report_version(spark: SparkSession, out_dir: str) -> int:
    """The newest report version below ``out_dir`` (0 when there is none)."""
    newest = _newest_folder(spark, out_dir)
    return int(newest.removeprefix("version=")) if newest else 0


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of the report tables below ``out_dir``, ordered by report and key."""
    newest = _newest_folder(spark, out_dir)
    rows = (spark.read.schema(REPORT_TABLE_SCHEMA).parquet(f"{out_dir}/{newest}") if newest
            else spark.createDataFrame([], REPORT_TABLE_SCHEMA))
    return rows.select("report", "report_key", "label", "total_sales", "share").orderBy(*REPORT_KEY)


def rebuild_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Read every totals topic in full and write the next version of the four report tables.

    The peaks, a row per key, are written once, so the topics are read and parsed once.
    """
    peaks_dir = new_work_dir(spark, "report-peaks")
    _peaks(spark, tables_dir).write.parquet(peaks_dir)
    write_reports(spark.read.parquet(peaks_dir), out_dir, latest_report_version(spark, out_dir) + 1)
    return read_reports(spark, out_dir)


def refresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the day, brand, payment and hour reports once, into a fresh folder."""
    return rebuild_reports(spark, tables_dir, f"{new_work_dir(spark, 'reports')}/reports")


# Reference SQL (DuckDB) for the reports above, over the landed totals topics.
_ROWS = decoded_changelog_sql("rollup_messages")
_PEAKS = f"""
SELECT report, report_key, max(total_sales) AS total_sales
FROM ({_ROWS}) WHERE report_key IS NOT NULL GROUP BY 1, 2
"""

DECODE_CHANGELOG_SQL = f"""
SELECT topic, "partition", "offset", report_key, total_sales FROM ({_ROWS})
"""

RECONCILE_TOTALS_SQL = f"""
WITH archived AS (
  SELECT report, report_key, sum(totalPrice) AS archived_total FROM (
    SELECT 'brand' AS report, productBrand AS report_key, totalPrice FROM sale_archive
    UNION ALL SELECT 'payment', paymentMethod, totalPrice FROM sale_archive
    UNION ALL SELECT 'day', strftime(timezone('UTC', transactionDate), '%Y-%m-%d'), totalPrice FROM sale_archive
    UNION ALL SELECT 'hour', strftime(timezone('UTC', transactionDate), '%Y-%m-%d %H:00:00'), totalPrice
    FROM sale_archive)
  WHERE report_key IS NOT NULL GROUP BY 1, 2),
published AS (
  SELECT report, report_key,
         arg_max(total_sales, ("timestamp", "partition", "offset")) AS published_total
  FROM ({_ROWS}) WHERE report_key IS NOT NULL AND total_sales IS NOT NULL GROUP BY 1, 2)
SELECT report, report_key, archived_total, published_total, published_total - archived_total AS difference
FROM archived FULL JOIN published USING (report, report_key)
"""

BRAND_SNAPSHOT_SQL = f"""
SELECT report_key AS productBrand, total_sales FROM ({_PEAKS}) WHERE report = 'brand'
"""

PAYMENT_SNAPSHOT_SQL = f"""
SELECT report_key AS payment_method, total_sales FROM ({_PEAKS}) WHERE report = 'payment'
"""

DAY_SNAPSHOT_SQL = f"""
SELECT CAST(report_key AS DATE) AS transaction_date, total_sales FROM ({_PEAKS}) WHERE report = 'day'
"""

HOUR_SNAPSHOT_SQL = f"""
SELECT CAST(report_key AS TIMESTAMP) AS transaction_hour, total_sales
FROM ({_PEAKS}) WHERE report = 'hour'
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT report, report_key,
       arg_max(total_sales, ("timestamp", "partition", "offset")) AS total_sales
FROM ({_ROWS}) WHERE report_key IS NOT NULL AND total_sales IS NOT NULL GROUP BY 1, 2
"""

STALE_PEAKS_SQL = f"""
SELECT p.report, p.report_key, p.total_sales AS peak_total, l.total_sales AS latest_total
FROM ({_PEAKS}) p JOIN ({LATEST_SNAPSHOT_SQL}) l USING (report, report_key)
WHERE l.total_sales < p.total_sales
"""


def _share_sql(report: str, key: str) -> str:
    return f"""
SELECT {key}, total_sales, share,
       CASE WHEN share IS NOT NULL THEN {key} || ' – ' || printf('%.1f', share * 100) || '%' END
         AS share_label
FROM (SELECT report_key AS {key}, total_sales,
             CASE WHEN sum(total_sales) OVER () = 0 THEN NULL
                  ELSE total_sales / sum(total_sales) OVER () END AS share
      FROM ({_PEAKS}) WHERE report = '{report}')
"""


BRAND_SHARE_SQL = _share_sql("brand", "productBrand")
PAYMENT_SHARE_SQL = _share_sql("payment", "payment_method")

HOURLY_REPORT_SQL = f"""
SELECT h AS transaction_hour, printf('%d:00 - %d:00', hour(h), hour(h) + 1) AS hour_range,
       strftime(h, '%d %H:00') AS day_hour, total_sales
FROM (SELECT CAST(report_key AS TIMESTAMP) AS h, total_sales FROM ({_PEAKS}) WHERE report = 'hour')
"""

GRAND_TOTAL_SQL = f"""
SELECT r.report, (SELECT sum(total_sales) FROM ({_PEAKS}) p WHERE p.report = r.report) AS grand_total
FROM (VALUES ('brand'), ('payment')) r(report)
"""

REFRESH_REPORTS_SQL = f"""
SELECT report, report_key,
       CASE report WHEN 'day' THEN report_key
                   WHEN 'hour' THEN printf('%d:00 - %d:00', hour(CAST(report_key AS TIMESTAMP)),
                                           hour(CAST(report_key AS TIMESTAMP)) + 1)
                   ELSE CASE WHEN share IS NOT NULL
                             THEN report_key || ' – ' || printf('%.1f', share * 100) || '%' END END
         AS label,
       total_sales, share
FROM (SELECT report, report_key, total_sales,
             CASE WHEN report IN ('brand', 'payment') THEN
               CASE WHEN sum(total_sales) OVER (PARTITION BY report) = 0 THEN NULL
                    ELSE total_sales / sum(total_sales) OVER (PARTITION BY report) END END AS share
      FROM ({_PEAKS}))
"""
