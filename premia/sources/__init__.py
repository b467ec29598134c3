"""Readers and writers: Parquet tables, headed CSV, JSON reports, append logs."""
