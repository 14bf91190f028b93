"""Readers and writers: site files, saved report pages, Parquet tables and SQL databases."""
