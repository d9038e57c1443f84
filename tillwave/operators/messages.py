"""Sales records to and from keyed JSON messages, and running-total messages to rows.

Decoding is permissive and never drops a message: a value that is not UTF-8, not
JSON or not an object yields a row whose ten fields are all null, and a field
that is missing or of the wrong JSON type is null while its neighbours survive.
That is ``from_json`` with a fixed schema, run JVM-side inside the scan stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwave.functions.time import utc_text
from tillwave.schemas import CHANGELOG_VALUE_SCHEMA, SALE_COLUMNS, SALE_SCHEMA

# Wire format of timestamps written by the producer: second precision, UTC, no zone.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Options for decoding: zone-less times are UTC, whatever the session zone.
# Single quotes, NaN and Infinity are not JSON.
DECODE_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE", "allowSingleQuotes": "false",
                  "allowNonNumericNumbers": "false"}
ENCODE_OPTIONS = {"timeZone": "UTC", "timestampFormat": WIRE_TIME_FORMAT}

# Topic of each running-total report, as the totals job names them.
REPORT_TOPICS = {
    "totals_brand": "brand",
    "totals_day": "day",
    "totals_hour": "hour",
    "totals_payment": "payment",
    "totals_month": "month",
}


def message_text(value: Column | str = "value") -> Column:
    """The message value as text; null when it is null or not valid UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(value.cast("string"))


# The two text forms a sale time may take: the producer's wire format (UTC),
# and ISO-8601 with a zone offset.
WIRE_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_OFFSET_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
# Epoch seconds from year 1 to year 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


# A JSON number with the blanks and the comma or bracket that end it.
JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?(?=\s*[,}])"


def parse_objects(messages: DataFrame, schema: T.StructType, keep: tuple[str, ...], name: str) -> DataFrame:
    """The message value as exactly one JSON object in column ``name``; null if it is anything else.

    The parser stops at the end of the first value it finds, so text is parsed as the first
    element of an array whose second is an end mark: whatever follows the object loses the
    mark or moves it. The mark is a hash of the text, which no text can hold itself.
    String fields take strings and the exact text of numbers; other JSON types give null.
    Each step is a projection of its own, so that the parser runs once per message.
    """
    mark = F.xxhash64("~text")
    ended = T.StructType([*schema.fields, T.StructField("~end", T.LongType())])
    array = F.concat(F.lit("["), _strings_as_sent(F.col("~text"), schema), F.lit(',{"~end":'),
                     mark.cast("string"), F.lit("}]"))
    parsed = (messages.select(*keep, message_text("value").alias("~text"))
              .select(*keep, "~text", F.from_json(array, T.ArrayType(ended), DECODE_OPTIONS).alias("~parsed")))
    whole = (F.size("~parsed") == 2) & (F.get("~parsed", F.lit(1))["~end"] == mark)
    return parsed.select(*keep, F.when(whole, F.get("~parsed", F.lit(0))).alias(name))


def _strings_as_sent(text: Column, schema: T.StructType) -> Column:
    """``text`` with the numbers in string fields quoted, which keeps their digits as sent,
    and fields that hold another type renamed, so that they are missing.

    Patterns are slow, so they run only where a plain search doesn't find every field with
    a string in an object without inner ones.
    """
    names = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    if not names:
        return text
    strings = reduce(lambda a, b: a & b, [F.contains(text, F.lit(f'"{n}": "')) | F.contains(text, F.lit(f'"{n}":"'))
                                          for n in names])
    field = rf'(?<!\\)"({"|".join(names)})"(\s*:\s*)'
    quoted = F.regexp_replace(text, f"{field}({JSON_NUMBER})", '"$1"$2"$3"')
    return (F.when(strings & (F.locate("{", text, 2) == 0), text)
            .otherwise(F.regexp_replace(quoted, rf"{field}(?=[tf\[{{])", '"~$1"$2')))


def sale_schema(fields: list[str] | None = None) -> T.StructType:
    """The sale schema as parsed, narrowed to ``fields`` so the parser converts only those.

    ``transactionDate`` is parsed as a VARIANT, which keeps the JSON type of the
    value (integer or string) for ``sale_time`` to decide on.
    """
    wanted = [f for f in SALE_SCHEMA.fields if fields is None or f.name in set(fields)]
    return T.StructType([T.StructField(f.name, T.VariantType()) if f.name == "transactionDate"
                         else f for f in wanted])


def sale_time(value: Column) -> Column:
    """A sale time from its JSON value; null unless it is one of the three accepted forms.

    A JSON integer is epoch seconds; a string is either ``yyyy-MM-dd HH:mm:ss``,
    read as UTC, or ISO-8601 with an offset, converted to UTC. Other strings,
    numbers with a fraction and every other JSON type give null.
    """
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    # Casts that fail raise and are caught per row, which is slow; so the integer
    # cast runs only on JSON integers, and each parse only on text of its shape.
    seconds = text.try_cast("long")
    epoch = F.when(seconds.between(*EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds))
    return (F.when(kind == "BIGINT", epoch)
            .when((kind == "STRING") & text.rlike(WIRE_TIME_TEXT),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
            .when((kind == "STRING") & text.rlike(ISO_OFFSET_TEXT),
                  F.regexp_replace(text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00").try_cast("timestamp")))


def decode_sales(messages: DataFrame, keep: tuple[str, ...] = (),
                 fields: list[str] | None = None) -> DataFrame:
    """One typed sale row per message, with the ``keep`` columns of the message.

    ``fields`` narrows the parse to the columns a job needs (a rollup needs two);
    the default is all ten, in wire order.
    """
    schema = sale_schema(fields)
    columns = [sale_time(F.col("sale.transactionDate")).alias("transactionDate")
               if f.name == "transactionDate" else F.col(f"sale.{f.name}")
               for f in schema.fields]
    return parse_objects(messages, schema, keep, "sale").select(*keep, *columns)


def all_fields_null(columns: list[str] = SALE_COLUMNS) -> Column:
    """True when every one of ``columns`` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])


def quarantine_sales_messages(messages: DataFrame) -> DataFrame:
    """Messages that decode to nothing, copied unchanged for inspection and replay."""
    envelope = ["partition", "offset", "key", "value"]
    decoded = decode_sales(messages, keep=tuple(envelope))
    return decoded.where(all_fields_null()).select(*envelope)


def encode_sales(sales: DataFrame) -> DataFrame:
    """Keyed messages: key is the transaction id as UTF-8, value the JSON record.

    Null fields are left out of the JSON; timestamps are written in the wire
    format, so fractions of a second are truncated.
    """
    record = F.struct(*[F.col(c) for c in SALE_COLUMNS])
    return sales.select(
        F.col("transactionId").cast("binary").alias("key"),
        F.to_json(record, ENCODE_OPTIONS).cast("binary").alias("value"))


def decode_changelog(messages: DataFrame, report_topics: dict[str, str] = REPORT_TOPICS,
                     keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Rows of (report, report_key, total_sales) from running-total messages.

    ``report_key`` is the text of the topic's key field: the brand or payment
    method as sent, the day as ``yyyy-MM-dd``, the hour as ``yyyy-MM-dd HH:mm:ss``
    in UTC, the month as ``yyyy-MM``. An unreadable value leaves both null.
    """
    report = None
    for topic, name in report_topics.items():
        is_topic = F.col("topic") == topic
        report = F.when(is_topic, F.lit(name)) if report is None else report.when(is_topic, F.lit(name))
    staged = (parse_objects(messages, CHANGELOG_VALUE_SCHEMA, tuple(dict.fromkeys([*keep, "topic"])), "v")
              .select("*", report.alias("report")))
    key = (F.when(F.col("report") == "brand", F.col("v.productBrand"))
           .when(F.col("report") == "payment", F.col("v.payment_method"))
           .when(F.col("report") == "day", F.date_format(F.col("v.transaction_date"), "yyyy-MM-dd"))
           .when(F.col("report") == "hour", utc_text(F.col("v.transaction_hour")))
           .when(F.col("report") == "month",
                 F.when(F.col("v.year").isNotNull() & F.col("v.month").isNotNull(),
                        F.format_string("%04d-%02d", F.col("v.year"), F.col("v.month")))))
    return staged.select(*keep, "report", key.alias("report_key"),
                         F.col("v.total_sales").alias("total_sales"))
