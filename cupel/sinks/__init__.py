"""Parquet tables with idempotent writes, so a retried micro-batch creates no duplicates."""
