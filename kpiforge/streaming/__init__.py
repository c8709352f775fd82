"""Structured Streaming jobs over arriving files: ingest, running totals, live KPIs, merges."""
