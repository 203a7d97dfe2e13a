"""Readers and writers: Parquet tables, text lines, gzip captures, CSV,
key/value text output and versioned keyed tables."""
