"""Reference SQL queries for the jobs' results, in the DuckDB dialect.

Each query lives in a ``sql`` directory next to its job and reads the input tables by name. The
queries favour clarity over scalability, and the tests compare every job against its query. A
``{{name}}`` placeholder includes the contents of another SQL file.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _files()


def get_job_sql(name: str) -> str:
    """Return the named job's reference query with all placeholders expanded."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: get_job_sql(match[1]), template)
