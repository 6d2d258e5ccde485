"""Readers and writers for Parquet tables, CSV, a relational database and published snapshots."""
