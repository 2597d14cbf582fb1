"""Readers and writers: parquet tables, landed CSV lines and CSV export."""
