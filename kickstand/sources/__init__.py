"""Readers and writers for Parquet tables, versioned outputs, CSV files and manual entries."""
