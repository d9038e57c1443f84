"""tillwave: sales analytics on Spark.

Prices sales against a product catalog, encodes and decodes them as keyed JSON
messages, archives them, keeps running revenue totals by brand, payment method,
hour, day and month, and turns those totals into report tables with shares and
ordered time series. Every job is a DataFrame plan (batch or Structured
Streaming); nothing is collected to the driver.
"""

__all__ = ["schemas", "session"]
