"""A small invented sales stream: six sales in four micro-batches.

The sales cover an hour's last second, hour 23, midnight, and one late sale
(t6, dated 09:20 on the first day but arriving in the last batch). All values
are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tillwave.schemas import SALE_SCHEMA

GOLDEN_SALES = [
    # batch, transactionId, brand, price, quantity, total, date, payment
    (0, "t1", "Acme", 10000.0, 2, 20000.0, dt.datetime(2025, 4, 23, 9, 10, 0), "credit_card"),
    (0, "t2", "Borealis", 15000.0, 1, 15000.0, dt.datetime(2025, 4, 23, 9, 59, 59), "cash"),
    (1, "t3", "Acme", 10000.0, 1, 10000.0, dt.datetime(2025, 4, 23, 23, 30, 0), "debit_card"),
    (1, "t4", "Cobalt", 8000.0, 1, 8000.0, dt.datetime(2025, 4, 24, 0, 0, 0), "cash"),
    (2, "t5", "Borealis", 15000.0, 2, 30000.0, dt.datetime(2025, 4, 24, 0, 5, 0), "credit_card"),
    (3, "t6", "Acme", 8500.0, 2, 17000.0, dt.datetime(2025, 4, 23, 9, 20, 0), "cash"),
]
BATCHES = 4


def sales_frame(spark, batch: int | None = None):
    """The golden sales (of one batch, or all) with the ten-field schema."""
    rows = [(tid, f"P-{brand[:3].upper()}", f"{brand} One", brand, price, qty, total, f"user{i}",
             when, pay)
            for i, (b, tid, brand, price, qty, total, when, pay) in enumerate(GOLDEN_SALES)
            if batch is None or b == batch]
    return spark.createDataFrame(rows, SALE_SCHEMA)
