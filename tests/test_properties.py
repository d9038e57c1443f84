"""Properties of the column functions over many generated values, checked in one job each."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwave.functions import share_label, utc_date, utc_hour_of_day, utc_text

SHARES = st.lists(st.one_of(st.floats(min_value=0, max_value=1), st.integers(0, 10_000).map(
    lambda k: k / 10_000), st.integers(0, 64).map(lambda k: k / 64)), min_size=1, max_size=300)
INSTANTS = st.lists(st.integers(min_value=-2_000_000_000_000_000, max_value=4_000_000_000_000_000),
                    min_size=1, max_size=300)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(shares=SHARES)
def test_share_labels_match_half_even_formatting_of_the_binary_value(spark, shares):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(shares)], "i int, s double")
    got = {r.i: r.label for r in df.select("i", share_label(F.lit("k"), F.col("s")).alias("label"))
           .collect()}
    assert got == {i: f"k – {s * 100:.1f}%" for i, s in enumerate(shares)}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(micros=INSTANTS)
def test_utc_buckets_match_python_on_a_non_utc_session(spark, micros):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Adelaide")
    try:
        df = spark.createDataFrame([(i, m) for i, m in enumerate(micros)], "i int, m long")
        ts = F.timestamp_micros("m")
        rows = df.select("i", utc_text(ts).alias("text"), utc_date(ts).alias("day"),
                         utc_hour_of_day(ts).alias("hour")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    epoch = dt.datetime(1970, 1, 1)
    for r in rows:
        when = epoch + dt.timedelta(microseconds=micros[r.i])
        assert (r.text, r.day, r.hour) == (when.strftime("%Y-%m-%d %H:%M:%S"), when.date(), when.hour)


# Generated sales messages, made up for the test: every field takes a JSON value of a
# random type, or is missing, so the decode rules meet far more cases than the tables hold.
_STRING_VALUES = st.one_of(st.text(max_size=8), st.integers(-10**6, 10**6), st.none())
_NUMBER_VALUES = st.one_of(st.integers(-10**12, 10**12), st.floats(-1e9, 1e9, allow_nan=False),
                           st.text(alphabet="0123456789.", max_size=6), st.none())
_QUANTITY_VALUES = st.one_of(st.integers(-2**32, 2**32), st.floats(-100, 100, allow_nan=False),
                             st.text(alphabet="0123456789x", max_size=4), st.none())
_TIME_VALUES = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:%M:%S+07:00")),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1)).map(
        lambda t: t.strftime("%d/%m/%Y %H:%M")),
    st.integers(0, 3_000_000_000), st.floats(0, 1e9, allow_nan=False), st.none())
_FIELDS = {"transactionId": _STRING_VALUES, "productId": _STRING_VALUES,
           "productName": _STRING_VALUES, "productBrand": _STRING_VALUES,
           "productPrice": _NUMBER_VALUES, "productQuantity": _QUANTITY_VALUES,
           "totalPrice": _NUMBER_VALUES, "customerId": _STRING_VALUES,
           "transactionDate": _TIME_VALUES, "paymentMethod": _STRING_VALUES}
_MISSING = object()
_MESSAGE = st.fixed_dictionaries({name: st.one_of(st.just(_MISSING), values)
                                  for name, values in _FIELDS.items()})


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(messages=st.lists(_MESSAGE, min_size=1, max_size=200))
def test_decoding_generated_messages_agrees_with_the_sql(spark, messages):
    import json
    import os
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests.compare import assert_same_rows, duck
    from tillwave.plans import sales_messages

    values = [json.dumps({k: v for k, v in m.items() if v is not _MISSING}).encode()
              for m in messages]
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pa.table({
        "key": pa.array([None] * len(values), pa.binary()), "value": pa.array(values, pa.binary()),
        "topic": ["pos_transactions"] * len(values), "partition": pa.array([0] * len(values), pa.int32()),
        "offset": pa.array(range(len(values)), pa.int64()),
        "timestamp": pa.array([0] * len(values), pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(values), pa.int32())}),
        os.path.join(tables, "transaction_messages.parquet"))
    assert_same_rows(sales_messages.decode_messages(spark, tables), duck(tables),
                     sales_messages.DECODE_MESSAGES_SQL)


# Generated running-total messages, made up for the test, some cut short on purpose.
_TOTAL_TOPICS = {"totals_brand": "productBrand", "totals_payment": "payment_method",
                 "totals_day": "transaction_date", "totals_hour": "transaction_hour"}
_KEY_TEXT = {
    "productBrand": st.one_of(st.text(max_size=6), st.none()),
    "payment_method": st.one_of(st.text(max_size=6), st.none()),
    "transaction_date": st.dates(dt.date(2020, 1, 1), dt.date(2030, 1, 1)).map(str),
    "transaction_hour": st.datetimes(dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:00:00.000Z")),
}
_TOTAL = st.one_of(st.integers(-10**9, 10**9).map(float), st.floats(-1e12, 1e12, allow_nan=False),
                   st.none())


@st.composite
def _changelog_message(draw):
    topic = draw(st.sampled_from(sorted(_TOTAL_TOPICS)))
    field = _TOTAL_TOPICS[topic]
    body = {}
    if draw(st.booleans()):
        body[field] = draw(_KEY_TEXT[field])
    total = draw(_TOTAL)
    if total is not None:
        body["total_sales"] = total
    import json

    text = json.dumps(body)
    if draw(st.integers(0, 9)) == 0:
        text = text[: len(text) // 2]
    return topic, text.encode()


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(messages=st.lists(_changelog_message(), min_size=1, max_size=200))
def test_decoding_generated_totals_agrees_with_the_sql(spark, messages):
    import os
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests.compare import assert_same_rows, duck
    from tillwave.plans import changelog_reports

    n = len(messages)
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array([v for _, v in messages], pa.binary()),
        "topic": [t for t, _ in messages], "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(n), pa.int64()),
        "timestamp": pa.array(range(n), pa.timestamp("s", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32())}),
        os.path.join(tables, "rollup_messages.parquet"))
    con = duck(tables)
    assert_same_rows(changelog_reports.decode_changelog_messages(spark, tables), con,
                     changelog_reports.DECODE_CHANGELOG_SQL)
    assert_same_rows(changelog_reports.latest_snapshot(spark, tables), con,
                     changelog_reports.LATEST_SNAPSHOT_SQL)
