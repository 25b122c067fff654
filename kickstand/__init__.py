"""Kickstand: a motorcycle-rental data warehouse on PySpark.

Every job is a function that takes a session and a source and returns a DataFrame.
``kickstand.jobs`` exports all jobs, and ``python -m kickstand`` runs them from the command line.
"""

from kickstand.session import build_session
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, Tables, open_tables

__all__ = ["Source", "Store", "Tables", "build_session", "open_tables"]
