"""Reference SQL definitions of the job outputs.

The statements use the DuckDB dialect and query views named after the source tables. They favour
clarity over scalability: jobs never run them, but the tests compare each job with its statement.
A ``${name}`` placeholder is replaced with the contents of another SQL file.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = ("plans/sql", "streaming/sql")


def list_statement_names() -> list[str]:
    """Return all statement names, including those only referenced by other statements."""
    return sorted(_files())


def load_sql_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: "\n" + load_sql_statement(match[1]), template
    )


def _files() -> dict:
    package_root = files("parcelworks")
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in _SQL_DIRS
        for file in package_root.joinpath(sql_dir).iterdir()
    }
