"""Every runnable job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwave.plans import (
    archive_repair,
    archive_reports,
    changelog_reports,
    customer_counts,
    publishing,
    sales_messages,
    sales_quality,
    snapshot_store,
)
from tillwave.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]


def _public_jobs(module, names: list[str]) -> dict[str, Job]:
    return {name: getattr(module, name) for name in names}


JOBS: dict[str, Job] = {
    **_public_jobs(archive_reports, [
        "revenue_by_brand", "revenue_by_day", "revenue_by_hour", "revenue_by_payment",
        "revenue_by_month", "count_per_brand", "brand_day_revenue", "brand_hour_revenue",
        "brand_month_revenue", "payment_day_revenue", "payment_brand_revenue",
        "hour_of_day_revenue", "product_revenue", "units_per_brand", "customer_revenue",
        "daily_payment_share", "brand_day_share", "brand_revenue_share", "revenue_cube"]),
    **_public_jobs(sales_messages, [
        "decode_messages", "quarantine_messages", "encode_transactions",
        "revenue_by_catalog_brand", "price_mismatch", "price_at_sale_time"]),
    **_public_jobs(publishing, ["enrich_sales", "publish_sales", "unmatched_sales"]),
    **_public_jobs(changelog_reports, [
        "brand_snapshot", "payment_snapshot", "day_snapshot", "hour_snapshot", "latest_snapshot",
        "stale_peaks", "brand_share", "payment_share", "hourly_report", "grand_total",
        "reconcile_totals", "refresh_reports"]),
    "decode_changelog": changelog_reports.decode_changelog_messages,
    "snapshot_merge": snapshot_store.snapshot_merge,
    "repair_archive": archive_repair.repair_archive,
    "unique_customers": customer_counts.unique_customers,
    **_public_jobs(sales_quality, [
        "refunds_by_brand", "late_sales", "redelivered_messages", "top_products",
        "customer_activity", "basket_sizes"]),
    **_public_jobs(stream_jobs, [
        "archive_stream", "restart_archive_stream", "brand_totals_stream", "day_totals_stream",
        "hour_totals_stream", "payment_totals_stream", "month_totals_stream", "late_rows_stream",
        "restart_stream", "process_stream", "backfill_stream", "update_changelog",
        "brand_report_stream", "publish_sales_stream", "live_dashboard", "reseed_totals_stream",
        "archive_compaction", "deduplicated_totals_stream"]),
}
