"""Readers and writers: Parquet tables, JSON log files, raw text lines."""
