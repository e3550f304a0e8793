"""Ingestion jobs that sync a claims export, convert it to Parquet, and validate it."""
