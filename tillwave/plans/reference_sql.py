"""DuckDB building blocks for the reference SQL of the message jobs.

The decode rules, stated once in SQL: a value is read as UTF-8 and must be one
JSON object; string fields take strings (other JSON values as their text),
``productQuantity`` a JSON integer in INT range, prices a JSON number, and
``transactionDate`` a ``yyyy-MM-dd HH:mm:ss`` text (UTC), an ISO-8601 text with
an offset, or integer epoch seconds. Anything else is null.
"""

from __future__ import annotations

SALE_STRING_FIELDS = ["transactionId", "productId", "productName", "productBrand",
                      "customerId", "paymentMethod"]
JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
JSON_INTEGER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT')"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) AND json_type({text}) = 'OBJECT' THEN {text} END"


def string_field(doc: str, name: str) -> str:
    path = f"'$.\"{name}\"'"
    return (f"CASE json_type({doc}, {path}) WHEN 'VARCHAR' THEN json_extract_string({doc}, {path}) "
            f"ELSE CASE WHEN json_type({doc}, {path}) IN {JSON_NUMBER_TYPES} "
            f"THEN CAST(json_extract({doc}, {path}) AS VARCHAR) END END")


def double_field(doc: str, name: str) -> str:
    path = f"'$.\"{name}\"'"
    return (f"CASE WHEN json_type({doc}, {path}) IN {JSON_NUMBER_TYPES} "
            f"THEN CAST(json_extract_string({doc}, {path}) AS DOUBLE) END")


def int_field(doc: str, name: str) -> str:
    path = f"'$.\"{name}\"'"
    text = f"json_extract_string({doc}, {path})"
    return (f"CASE WHEN json_type({doc}, {path}) IN {JSON_INTEGER_TYPES} "
            f"AND CAST({text} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({text} AS INTEGER) END")


def time_field(doc: str, name: str) -> str:
    path = f"'$.\"{name}\"'"
    text = f"json_extract_string({doc}, {path})"
    return (f"CASE WHEN json_type({doc}, {path}) = 'VARCHAR' THEN coalesce("
            f"try_strptime({text}, '%Y-%m-%d %H:%M:%S'), "
            f"timezone('UTC', try_strptime({text}, '%Y-%m-%dT%H:%M:%S%z'))) "
            f"WHEN json_type({doc}, {path}) IN {JSON_INTEGER_TYPES} "
            f"THEN timezone('UTC', to_timestamp(CAST({text} AS BIGINT))) END")


def decoded_sales_sql(table: str, keep: list[str]) -> str:
    """SELECT of the ten decoded fields (plus ``keep``) over a message table."""
    doc = "j"
    fields = {
        "transactionId": string_field(doc, "transactionId"),
        "productId": string_field(doc, "productId"),
        "productName": string_field(doc, "productName"),
        "productBrand": string_field(doc, "productBrand"),
        "productPrice": double_field(doc, "productPrice"),
        "productQuantity": int_field(doc, "productQuantity"),
        "totalPrice": double_field(doc, "totalPrice"),
        "customerId": string_field(doc, "customerId"),
        "transactionDate": time_field(doc, "transactionDate"),
        "paymentMethod": string_field(doc, "paymentMethod"),
    }
    kept = ", ".join(f'"{k}"' for k in keep)
    prefix = f"{kept}, " if keep else ""
    columns = ",\n       ".join(f'{expr} AS "{name}"' for name, expr in fields.items())
    return (f"SELECT {prefix}{columns}\n"
            f"FROM (SELECT {prefix}{json_object('txt')} AS j\n"
            f"      FROM (SELECT {prefix}try(decode(value)) AS txt FROM {table}))")


def decoded_changelog_sql(table: str) -> str:
    """SELECT of (topic, partition, offset, timestamp, report, report_key, total_sales)."""
    doc = "j"
    day = f"strftime(TRY_CAST(json_extract_string({doc}, '$.transaction_date') AS DATE), '%Y-%m-%d')"
    hour = (f"strftime(timezone('UTC', TRY_CAST(json_extract_string({doc}, '$.transaction_hour') "
            f"AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M:%S')")
    key = (f"CASE topic WHEN 'totals_brand' THEN {string_field(doc, 'productBrand')} "
           f"WHEN 'totals_payment' THEN {string_field(doc, 'payment_method')} "
           f"WHEN 'totals_day' THEN {day} WHEN 'totals_hour' THEN {hour} END")
    report = ("CASE topic WHEN 'totals_brand' THEN 'brand' WHEN 'totals_day' THEN 'day' "
              "WHEN 'totals_hour' THEN 'hour' WHEN 'totals_payment' THEN 'payment' END")
    keep = 'topic, "partition", "offset", "timestamp"'
    return (f"SELECT {keep}, {report} AS report, {key} AS report_key, "
            f"{double_field(doc, 'total_sales')} AS total_sales\n"
            f"FROM (SELECT {keep}, {json_object('txt')} AS j\n"
            f"      FROM (SELECT {keep}, try(decode(value)) AS txt FROM {table}))")
