"""Continuously running versions of the extract ingestion, on Structured Streaming."""
