"""Brute-force reference SQL for each job's expected result, written for DuckDB in a UTC session.

Each query reads the input tables as views of the same name and shares no logic with the Spark code. A ``$name``
placeholder expands to the subquery in ``shared/name.sql``, falling back to the query for the job ``name``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def has_sql(job: str) -> bool:
    """Return whether the job has reference SQL. Jobs that produce estimates, trained models or JSON text do not."""
    return _SQL_DIR.joinpath(f"{job}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the SQL for a job or shared subquery, expanding placeholders recursively."""
    shared_path = _SQL_DIR.joinpath("shared", f"{name}.sql")
    template = (
        shared_path if shared_path.is_file() else _SQL_DIR.joinpath(f"{name}.sql")
    ).read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", template)
