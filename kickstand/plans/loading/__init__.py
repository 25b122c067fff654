"""Ingestion jobs that read, validate and store CSV deliveries and manual entries."""
