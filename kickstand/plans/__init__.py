"""Batch jobs. Each takes a session and a source; those that write output also take ``out_dir``."""
