"""Readers and writers for Parquet tables, JDBC databases, staging tables and atomic snapshots."""
