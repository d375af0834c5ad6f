"""Structured Streaming jobs: ingest, running totals per key, running totals per record, latest versions,
distinct shoppers and the whole sales job."""
