"""Readers and writers for paginated APIs, CSV, Parquet staging, SQL databases and scratch storage."""
