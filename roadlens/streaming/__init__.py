"""Structured Streaming ingest of the accident topic and stateful stream reports."""
