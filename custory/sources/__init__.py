"""Readers and writers for Parquet datasets, stored tables and message topics."""
