"""Structured Streaming jobs: archive, running totals, published changelogs, live reports."""
