"""Each batch job equals its reference SQL, on the regular tables and on the odd copy."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tillwave.plans import archive_repair
from tillwave.plans import archive_reports as archive
from tillwave.plans import changelog_reports as reports
from tillwave.plans import publishing
from tillwave.plans import sales_messages as messages
from tillwave.plans import sales_quality as quality

CASES = [
    (archive.revenue_by_brand, archive.REVENUE_BY_BRAND_SQL),
    (archive.revenue_by_day, archive.REVENUE_BY_DAY_SQL),
    (archive.revenue_by_hour, archive.REVENUE_BY_HOUR_SQL),
    (archive.revenue_by_payment, archive.REVENUE_BY_PAYMENT_SQL),
    (archive.revenue_by_month, archive.REVENUE_BY_MONTH_SQL),
    (archive.count_per_brand, archive.COUNT_PER_BRAND_SQL),
    (archive.brand_day_revenue, archive.BRAND_DAY_REVENUE_SQL),
    (archive.brand_hour_revenue, archive.BRAND_HOUR_REVENUE_SQL),
    (archive.brand_month_revenue, archive.BRAND_MONTH_REVENUE_SQL),
    (archive.payment_day_revenue, archive.PAYMENT_DAY_REVENUE_SQL),
    (archive.payment_brand_revenue, archive.PAYMENT_BRAND_REVENUE_SQL),
    (archive.hour_of_day_revenue, archive.HOUR_OF_DAY_REVENUE_SQL),
    (archive.product_revenue, archive.PRODUCT_REVENUE_SQL),
    (archive.units_per_brand, archive.UNITS_PER_BRAND_SQL),
    (archive.customer_revenue, archive.CUSTOMER_REVENUE_SQL),
    (archive.daily_payment_share, archive.DAILY_PAYMENT_SHARE_SQL),
    (archive.brand_day_share, archive.BRAND_DAY_SHARE_SQL),
    (archive.brand_revenue_share, archive.BRAND_REVENUE_SHARE_SQL),
    (archive.revenue_cube, archive.REVENUE_CUBE_SQL),
    (messages.price_at_sale_time, messages.PRICE_AT_SALE_TIME_SQL),
    (archive_repair.repair_archive, archive_repair.REPAIR_ARCHIVE_SQL),
    (messages.decode_messages, messages.DECODE_MESSAGES_SQL),
    (messages.quarantine_messages, messages.QUARANTINE_MESSAGES_SQL),
    (messages.revenue_by_catalog_brand, messages.REVENUE_BY_CATALOG_BRAND_SQL),
    (messages.price_mismatch, messages.PRICE_MISMATCH_SQL),
    (publishing.enrich_sales, publishing.ENRICH_SALES_SQL),
    (publishing.unmatched_sales, publishing.UNMATCHED_SALES_SQL),
    (reports.decode_changelog_messages, reports.DECODE_CHANGELOG_SQL),
    (reports.brand_snapshot, reports.BRAND_SNAPSHOT_SQL),
    (reports.payment_snapshot, reports.PAYMENT_SNAPSHOT_SQL),
    (reports.day_snapshot, reports.DAY_SNAPSHOT_SQL),
    (reports.hour_snapshot, reports.HOUR_SNAPSHOT_SQL),
    (reports.latest_snapshot, reports.LATEST_SNAPSHOT_SQL),
    (reports.stale_peaks, reports.STALE_PEAKS_SQL),
    (reports.brand_share, reports.BRAND_SHARE_SQL),
    (reports.payment_share, reports.PAYMENT_SHARE_SQL),
    (reports.hourly_report, reports.HOURLY_REPORT_SQL),
    (reports.grand_total, reports.GRAND_TOTAL_SQL),
    (reports.reconcile_totals, reports.RECONCILE_TOTALS_SQL),
    (reports.refresh_reports, reports.REFRESH_REPORTS_SQL),
    (quality.refunds_by_brand, quality.REFUNDS_BY_BRAND_SQL),
    (quality.late_sales, quality.LATE_SALES_SQL),
    (quality.redelivered_messages, quality.REDELIVERED_MESSAGES_SQL),
    (quality.top_products, quality.TOP_PRODUCTS_SQL),
    (quality.customer_activity, quality.CUSTOMER_ACTIVITY_SQL),
    (quality.basket_sizes, quality.BASKET_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_equals_reference_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)
