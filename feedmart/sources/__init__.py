"""Readers and writers for JSON, Parquet tables, scratch storage and relational databases."""
