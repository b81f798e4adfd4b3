"""Helpers for checking Spark results against DuckDB over the same Parquet tables."""
