"""Decoding and encoding sales messages, edge cases included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwave.operators.messages import (
    decode_changelog,
    decode_sales,
    encode_sales,
    quarantine_sales_messages,
)
from tillwave.plans import publishing, sales_messages
from tillwave.schemas import SALE_COLUMNS
from tillwave.sources.tables import read_table

# Sales messages in this file, the broken ones included, are made up for the tests.
BASE = ('"transactionId": "t1", "productId": "P1", "productName": "Phone", "productBrand": "Acme", '
        '"customerId": "c1", "paymentMethod": "cash"')


def _messages(spark, values: list[bytes | None]):
    rows = [(bytearray(v) if v is not None else None, "pos_transactions", 0, i)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")


def _decode_one(spark, value: bytes):
    return decode_sales(_messages(spark, [value])).collect()[0]


@pytest.mark.parametrize("field,text,expected", [
    ("productPrice", "10000", 10000.0),
    ("productPrice", '"10000"', None),
    ("productPrice", "1.63275E7", 16327500.0),
    ("productQuantity", "3", 3),
    ("productQuantity", '"x"', None),
    ("productQuantity", "2.5", None),
    ("productQuantity", "3000000000", None),
    ("productQuantity", "-2", -2),
    ("transactionDate", '"2025-04-23 09:10:00"', dt.datetime(2025, 4, 23, 9, 10)),
    ("transactionDate", '"2025-04-23T09:10:00+07:00"', dt.datetime(2025, 4, 23, 2, 10)),
    ("transactionDate", "1745399400", dt.datetime(2025, 4, 23, 9, 10)),
    ("transactionDate", '"23/04/2025 09:10"', None),
    ("transactionDate", '"2025-04-23T09:10:00Z"', dt.datetime(2025, 4, 23, 9, 10)),
    ("transactionDate", '"2025-04-23T09:10:00.250-0530"', dt.datetime(2025, 4, 23, 14, 40, 0, 250000)),
    ("transactionDate", '"2025-04-23"', None),
    ("transactionDate", '"2025-04-23T09:10:00"', None),
    ("transactionDate", '"2025-04-23 09:10"', None),
    ("transactionDate", '"1745399400"', None),
    ("transactionDate", "1745399400.5", None),
    ("transactionDate", "99999999999999", None),
    ("transactionDate", '"2025-13-45 09:10:00"', None),
    ("transactionDate", "true", None),
])
def test_a_mistyped_field_is_null_and_the_others_survive(spark, field, text, expected):
    row = _decode_one(spark, ("{" + BASE + f', "{field}": {text}' + "}").encode())
    assert row[field] == expected
    assert row.transactionId == "t1" and row.productBrand == "Acme"


def test_field_names_are_case_sensitive_and_unknown_fields_ignored(spark):
    row = _decode_one(spark, b'{"TransactionId": "x", "productId": "P1", "storeId": "S9"}')
    assert row.transactionId is None and row.productId == "P1"


@pytest.mark.parametrize("sent, expected", [
    ("7", "7"), ("1.50", "1.50"), ("1E5", "1E5"), ("-0.0", "-0.0"), ("12345678901234567890123", "12345678901234567890123"),
    ("true", None), ("false", None), ("null", None), ('{"customerId": "x"}', None), ('[1, "x"]', None),
    (r'"\"customerId\": 1.50, true"', '"customerId": 1.50, true'), ('"5"', "5"), ('""', "")])
def test_string_fields_take_strings_and_numbers_as_sent(spark, sent, expected):
    row = _decode_one(spark, ('{"productBrand": 2.0 , "customerId" : ' + sent + ', "productPrice": 1.50}').encode())
    assert (row.productBrand, row.customerId, row.productPrice) == ("2.0", expected, 1.5)
    total = decode_changelog(spark.createDataFrame(
        [(bytearray(b'{"productBrand":' + sent.encode() + b',"total_sales":1E5}'), "totals_brand", 0, 1)],
        "value binary, topic string, partition int, offset bigint")).first()
    assert (total.report_key, total.total_sales) == (expected, 100000.0)


@pytest.mark.parametrize("value", [
    # Broken on purpose: more or less than one object.
    '{"transactionId":"x"}] junk', '{"transactionId":"x"}]', '{"transactionId":"x"},{"~end":1}]', '[{"transactionId":"x"}]',
    '{"transactionId":"x"},{"transactionId":"y"}', '{"transactionId":"x"} 5', '{"transactionId":"x"', '{"transactionId":1.2.3}',
    '{"transactionId":01}', '{"transactionId":tru}'])
def test_text_that_is_not_one_object_decodes_to_nothing(spark, value):
    assert set(_decode_one(spark, value.encode())) == {None}
    changelog = spark.createDataFrame([(bytearray(value.replace("transactionId", "productBrand").encode()), "totals_brand", 0, 1)],
                                      "value binary, topic string, partition int, offset bigint")
    row = decode_changelog(changelog).first()
    assert row.report_key is None and row.total_sales is None


def test_text_is_kept_as_sent(spark):
    row = _decode_one(spark, '{"productBrand": "Kärnö ", "customerId": " guest"}'.encode())
    assert row.productBrand == "Kärnö " and row.customerId == " guest"


@pytest.mark.parametrize("value", [
    # Deliberately unreadable values, made up for the test.
    None, b"", b"null", b"{}", b"not json", b'{"transactionId": "t1"', b'[{"transactionId": "t1"}]',
    b'{"transactionId": "\xff\xfe"}',
])
def test_unreadable_values_decode_to_all_null_and_are_quarantined(spark, value):
    messages = _messages(spark, [value]).withColumn("key", F.lit(None).cast("binary"))
    row = decode_sales(messages).collect()[0]
    assert all(row[c] is None for c in SALE_COLUMNS)
    assert quarantine_sales_messages(messages).count() == 1


def test_a_readable_message_is_not_quarantined(spark):
    messages = _messages(spark, [b'{"paymentMethod": "cash"}']).withColumn(
        "key", F.lit(None).cast("binary"))
    assert quarantine_sales_messages(messages).count() == 0


def test_every_message_gives_one_row(spark, odd):
    messages = read_table(spark, odd, "transaction_messages")
    assert sales_messages.decode_messages(spark, odd).count() == messages.count()


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_encoding_then_decoding_gives_the_archive_back(spark, odd):
    archive = read_table(spark, odd, "sale_archive")
    encoded = encode_sales(archive)
    assert encoded.where(F.col("key").isNull()).count() == archive.where(
        F.col("transactionId").isNull()).count()
    decoded = decode_sales(encoded).select(*SALE_COLUMNS)
    assert _multiset(decoded) == _multiset(archive.select(*SALE_COLUMNS))


def test_keys_are_the_transaction_ids(spark, odd):
    encoded = encode_sales(read_table(spark, odd, "sale_archive").where(
        F.col("transactionId").isNotNull()))
    decoded = decode_sales(encoded, keep=("key",))
    assert decoded.where(F.col("key").cast("string") != F.col("transactionId")).count() == 0


def test_published_sales_decode_to_the_priced_sales_with_whole_seconds(spark, odd):
    published = publishing.publish_sales(spark, odd)
    decoded = decode_sales(published).select(*SALE_COLUMNS)
    expected = publishing.enrich_sales(spark, odd).withColumn(
        "transactionDate", F.timestamp_seconds(F.unix_seconds("transactionDate")))
    assert _multiset(decoded) == _multiset(expected.select(*SALE_COLUMNS))


def test_priced_and_unmatched_sales_cover_every_sale_once(spark, odd):
    total = read_table(spark, odd, "unpriced_sales").count()
    assert (publishing.enrich_sales(spark, odd).count()
            + publishing.unmatched_sales(spark, odd).count()) == total


# Running-total messages made up for the test, one truncated on purpose.
@pytest.mark.parametrize("topic,value,key,total", [
    ("totals_brand", b'{"productBrand":"Arvena","total_sales":640500.0}', "Arvena", 640500.0),
    ("totals_brand", b'{"total_sales":99.0}', None, 99.0),
    ("totals_brand", b'{"productBrand":"Arvena"}', "Arvena", None),
    ("totals_day", b'{"transaction_date":"2025-04-23","total_sales":1.63275E7}', "2025-04-23",
     16327500.0),
    ("totals_hour", b'{"transaction_hour":"2025-04-23T09:00:00.000Z","total_sales":5.0}',
     "2025-04-23 09:00:00", 5.0),
    ("totals_payment", b'{"payment_method":"cash","total_sales":1.0}', "cash", 1.0),
    ("totals_payment", b'{"payment_method":"cash","total_sa', None, None),
])
def test_changelog_messages_decode_to_key_text_and_total(spark, topic, value, key, total):
    messages = spark.createDataFrame([(bytearray(value), topic, 0, 1)],
                                     "value binary, topic string, partition int, offset bigint")
    row = decode_changelog(messages).collect()[0]
    assert (row.report_key, row.total_sales) == (key, total)
