"""Readers and writers: Parquet tables, raw CSV exports and JDBC databases."""
