"""Reference DuckDB SQL queries that define each job's expected output.

The queries favor clarity over speed and share no code with the jobs, so the tests use them as an
independent oracle. Each query lives in the ``sql`` folder next to its job and reads the tracker
tables by name. ``{{name}}`` includes the contents of ``name.sql``; fragments shared by several
queries live in ``operators/sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_JOB_FOLDERS = ("plans/sql", "streaming/sql")
_SHARED_FOLDER = "operators/sql"


def _expand_includes(sql: str) -> str:
    def load_fragment(match: re.Match) -> str:
        file = files("pigeonhole") / _SHARED_FOLDER / f"{match[1]}.sql"
        return _expand_includes(file.read_text(encoding="utf-8").strip())

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql)


def load_sql_definitions() -> dict[str, str]:
    """Load the available reference queries with includes expanded, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): _expand_includes(
            file.read_text(encoding="utf-8")
        )
        for folder in _JOB_FOLDERS
        for file in sorted((files("pigeonhole") / folder).iterdir(), key=str)
    }
