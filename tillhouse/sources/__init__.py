"""Readers and writers for CSV files, Parquet tables, relational databases and stream sources."""
