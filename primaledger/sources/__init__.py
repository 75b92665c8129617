"""Readers and writers for CSV exports, Parquet tables, topics, JSON messages and SQL views."""
