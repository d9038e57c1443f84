"""Readers and writers: Parquet tables, topics (Kafka or folders), the archive."""
