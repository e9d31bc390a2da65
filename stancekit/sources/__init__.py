"""Readers and writers: Parquet tables, CSV exports and tab-separated notes."""
