"""Readers and writers for input tables, CSV files, relational tables and job-managed Parquet tables."""
