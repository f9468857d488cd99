"""Readers and writers for Parquet, CSV, workbooks, JSON and the shared scratch directory."""
