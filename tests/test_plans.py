"""Plan shape: pushdown, pruning, bounded broadcasts, no Python in the hot path."""

from __future__ import annotations

import pytest

from tillwave.operators.enrich import bounded_broadcast, price_sales
from tillwave.plans import archive_reports, changelog_reports, publishing, sales_messages
from tillwave.plans.changelog_reports import changelog_rows
from tillwave.sources.tables import read_table

BATCH_JOBS = [
    archive_reports.revenue_by_brand, archive_reports.customer_revenue,
    archive_reports.daily_payment_share, archive_reports.brand_revenue_share,
    sales_messages.decode_messages, sales_messages.price_mismatch,
    sales_messages.revenue_by_catalog_brand, publishing.enrich_sales, publishing.unmatched_sales,
    changelog_reports.brand_share, changelog_reports.latest_snapshot, changelog_reports.stale_peaks,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation_in_any_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize("job", BATCH_JOBS + [
    archive_reports.product_revenue, changelog_reports.refresh_reports,
    changelog_reports.grand_total, changelog_reports.hourly_report,
], ids=lambda j: j.__name__)
def test_no_cross_product_or_nested_loop_join(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_applied_offset_ranges_join_on_topic_and_partition(spark, sf0001, scratch):
    import os

    from tillwave.plans import snapshot_store

    store = os.path.join(scratch, "store")
    messages = read_table(spark, sf0001, "rollup_messages")
    snapshot_store.merge_batch(spark, messages, store)
    plan = _plan(snapshot_store.unapplied(messages, snapshot_store.ledger(spark, store)))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_rollups_read_only_their_columns(spark, sf0001):
    plan = _plan(archive_reports.revenue_by_payment(spark, sf0001))
    assert "ReadSchema: struct<totalPrice:double,paymentMethod:string>" in plan


def test_catalog_lookup_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in _plan(publishing.enrich_sales(spark, sf0001))


def test_a_dimension_over_the_bound_is_not_broadcast(spark, sf0001):
    catalog = read_table(spark, sf0001, "product_catalog")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = bounded_broadcast(catalog, max_rows=10)
        sales = read_table(spark, sf0001, "unpriced_sales")
        plan = _plan(price_sales(sales, catalog, max_broadcast_rows=10))
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert "broadcast" not in hinted._jdf.queryExecution().logical().toString().lower()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_a_dimension_over_the_byte_bound_is_not_broadcast(spark, sf0001):
    catalog = read_table(spark, sf0001, "product_catalog")
    hinted = bounded_broadcast(catalog, max_bytes=1000)
    assert "broadcast" not in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" in bounded_broadcast(catalog)._jdf.queryExecution().logical().toString().lower()


def test_topic_filters_reach_the_scan(spark, sf0001):
    one = _plan(changelog_rows(spark, sf0001, ("brand",)))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,totals_brand)]" in one
    two = _plan(changelog_rows(spark, sf0001, ("brand", "payment")))
    assert "In(topic, [totals_brand,totals_payment])" in two


def test_the_command_line_writes_a_job_result(spark, sf0001, scratch):
    import os

    from tillwave.__main__ import main

    out = os.path.join(scratch, "brand")
    main(["revenue_by_brand", "--tables", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["productBrand", "total_sales"]
    assert written.count() == archive_reports.revenue_by_brand(spark, sf0001).count()


def test_a_hot_key_is_pre_aggregated_before_the_shuffle(spark, sf0001, scratch):
    import os

    # Invented archive rows: one account holds a third of all sales.
    rows = [("hot" if i % 3 == 0 else f"c{i}", float(i)) for i in range(3000)]
    tables = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, "customerId string, totalPrice double").write.parquet(
        os.path.join(tables, "sale_archive.parquet"))
    result = archive_reports.customer_revenue(spark, tables)
    plan = _plan(result)
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning(customerId")
    hot = result.where("customerId = 'hot'").first()
    assert (hot.transactions, hot.total_sales) == (1000, float(sum(range(0, 3000, 3))))


def test_grand_total_reads_the_changelogs_once(spark, sf0001):
    plan = changelog_reports.grand_total(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_reports_take_an_archive_read_from_a_database(spark, sf0001):
    from tillwave.streaming.archive import jdbc_options, jdbc_read_options

    frame = spark.read.parquet(f"{sf0001}/sale_archive.parquet")
    assert (archive_reports.count_per_brand(spark, frame).count()
            == archive_reports.count_per_brand(spark, sf0001).count())
    options = jdbc_options("jdbc:postgresql://db/shop", "sales")
    assert jdbc_read_options(options) == options
    parallel = jdbc_read_options(options, "transactionDate", ("2025-01-01", "2026-01-01"), 12)
    assert parallel["partitionColumn"] == "transactionDate" and parallel["numPartitions"] == "12"
