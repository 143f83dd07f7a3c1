"""Readers and writers for accident data: source lines, CSV, Parquet, topics, catalog."""
