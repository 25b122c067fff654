"""Reporting layer: SQL catalog objects, and the exploratory and management reports."""
