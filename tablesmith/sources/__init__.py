"""Readers and writers: landed Parquet tables, exact-text CSV tables and raw CSV extract lines."""
