"""Readers and writers for Parquet, CSV, file systems, databases and the audit log."""
