"""Readers and writers for Parquet, CSV, JDBC and tables that support upserts."""
