"""Structured Streaming jobs: ingest into the keyed table, running totals, counts, windows."""
