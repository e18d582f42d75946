"""Readers and writers for versioned Parquet tables and JSON Lines."""
