"""Peak and latest snapshots, stale peaks, and the stored snapshot kept by merges."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tests.compare import normalise
from tillwave.operators.messages import decode_changelog
from tillwave.operators.snapshots import latest_totals, peak_totals, stale_peaks
from tillwave.plans import changelog_reports, snapshot_store
from tillwave.sources.tables import read_table

T0 = dt.datetime(2025, 4, 23, 10, 0, 0)


def _changelog(spark, totals: list[tuple[str, str | None, float | None]]):
    """Totals messages for (topic, key, total), one second apart, offsets in order.

    The messages are made up for the tests.
    """
    field = {"totals_brand": "productBrand", "totals_payment": "payment_method"}
    rows = []
    for i, (topic, key, total) in enumerate(totals):
        value = {} if key is None else {field[topic]: key}
        if total is not None:
            value["total_sales"] = total
        rows.append((None, bytearray(json.dumps(value).encode()), topic, 0, i,
                     T0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestampType int")


def _rows(spark, totals):
    return decode_changelog(_changelog(spark, totals),
                            keep=("topic", "partition", "offset", "timestamp"))


def test_a_refund_keeps_the_peak_and_the_latest_is_lower(spark):
    rows = _rows(spark, [("totals_brand", "Acme", 100.0), ("totals_brand", "Acme", 150.0),
                         ("totals_brand", "Acme", 120.0)])
    assert peak_totals(rows).first().total_sales == 150.0
    assert latest_totals(rows).first().total_sales == 120.0
    stale = stale_peaks(rows).first()
    assert (stale.peak_total, stale.latest_total) == (150.0, 120.0)


def test_a_redelivered_message_changes_nothing(spark):
    once = _rows(spark, [("totals_brand", "Acme", 100.0), ("totals_brand", "Acme", 150.0)])
    twice = _rows(spark, [("totals_brand", "Acme", 100.0), ("totals_brand", "Acme", 150.0),
                          ("totals_brand", "Acme", 150.0)])
    for reduce in (peak_totals, latest_totals):
        assert reduce(once).collect() == reduce(twice).collect()
    assert stale_peaks(twice).count() == 0


def test_null_keys_are_dropped_and_null_totals_skipped(spark):
    rows = _rows(spark, [("totals_brand", None, 99.0), ("totals_brand", "Acme", None),
                         ("totals_brand", "Cobalt", 10.0)])
    peaks = {r.report_key: r.total_sales for r in peak_totals(rows).collect()}
    assert peaks == {"Acme": None, "Cobalt": 10.0}
    assert {r.report_key for r in latest_totals(rows).collect()} == {"Cobalt"}


def test_an_empty_changelog_gives_empty_reports(spark, scratch):
    tables = os.path.join(scratch, "tables")
    _changelog(spark, []).write.parquet(os.path.join(tables, "rollup_messages.parquet"))
    for report in (changelog_reports.brand_share, changelog_reports.hourly_report,
                   changelog_reports.refresh_reports):
        assert report(spark, tables).count() == 0
    totals = changelog_reports.grand_total(spark, tables).collect()
    assert [(r.report, r.grand_total) for r in totals] == [("brand", None), ("payment", None)]


def _peaks_of(spark, tables_dir):
    rows = changelog_reports.changelog_rows(spark, tables_dir, changelog_reports.REPORTS)
    return normalise(tuple(r) for r in peak_totals(rows).collect())


def test_merging_batches_in_any_order_and_twice_gives_the_peaks(spark, odd, scratch):
    messages = read_table(spark, odd, "rollup_messages")
    store = os.path.join(scratch, "store")
    merged = snapshot_store.merge_in_batches(spark, messages, store, 5, order=[3, 0, 4, 1, 2])
    assert normalise(tuple(r) for r in merged.collect()) == _peaks_of(spark, odd)
    version = snapshot_store.current_version(spark, store)
    batch_two = snapshot_store.offset_batches(messages, 5).where(F.col("batch") == 2).drop("batch")
    again = snapshot_store.merge_batch(spark, batch_two, store)
    assert again == version
    assert normalise(tuple(r) for r in snapshot_store.stored_snapshot(spark, store).collect()) == \
        _peaks_of(spark, odd)


def test_the_ledger_records_the_applied_ranges(spark, scratch):
    messages = _changelog(spark, [("totals_brand", "Acme", 1.0), ("totals_brand", "Acme", 2.0),
                                  ("totals_payment", "cash", 3.0)])
    store = os.path.join(scratch, "store")
    snapshot_store.merge_batch(spark, messages.where(F.col("offset") != 1), store)
    ranges = sorted(tuple(r)[:5] for r in snapshot_store.ledger(spark, store).collect())
    assert ranges == [("totals_brand", 0, 0, 0, 1), ("totals_payment", 0, 2, 2, 1)]
    snapshot_store.merge_batch(spark, messages, store)
    stored = {r.report_key: r.total_sales
              for r in snapshot_store.stored_snapshot(spark, store).collect()}
    assert stored == {"Acme": 2.0, "cash": 3.0}


def test_a_merge_cut_off_before_its_ledger_entry_is_redone(spark, scratch):
    messages = _changelog(spark, [("totals_brand", "Acme", 5.0)])
    store = os.path.join(scratch, "store")
    # A snapshot written without its ledger rows, as after a crash mid-merge.
    spark.createDataFrame([("brand", "Acme", 999.0)], snapshot_store.SNAPSHOT_SCHEMA).write.parquet(
        os.path.join(store, "snapshot", "version=000000000001-cut-off"))
    assert snapshot_store.merge_batch(spark, messages, store) == 1
    stored = [tuple(r) for r in snapshot_store.stored_snapshot(spark, store).collect()]
    assert stored == [("brand", "Acme", 5.0)]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=st.data())
def test_any_split_and_order_of_merges_gives_the_peaks(spark, odd, data):
    batches = data.draw(st.integers(min_value=1, max_value=6), label="batches")
    order = data.draw(st.permutations(list(range(batches))), label="order")
    repeat = data.draw(st.lists(st.sampled_from(order), max_size=2), label="repeated")
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    messages = read_table(spark, odd, "rollup_messages")
    merged = snapshot_store.merge_in_batches(spark, messages, store, batches, order=order + repeat)
    assert normalise(tuple(r) for r in merged.collect()) == _peaks_of(spark, odd)


def test_rebuilding_reports_adds_a_version_and_reads_the_newest(spark, odd, scratch):
    out = os.path.join(scratch, "reports")
    first = normalise(tuple(r) for r in changelog_reports.rebuild_reports(spark, odd, out).collect())
    second = normalise(tuple(r) for r in changelog_reports.rebuild_reports(spark, odd, out).collect())
    assert first == second and changelog_reports.latest_report_version(spark, out) == 2
    assert sorted(os.listdir(out))[:2] == ["version=000000000001", "version=000000000002"]
