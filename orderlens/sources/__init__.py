"""Readers for the raw order files (Parquet, CSV, JDBC) and the stored warehouse."""
