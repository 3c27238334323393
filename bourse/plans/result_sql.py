"""Result SQL: for jobs whose output SQL can state exactly, the statement of that output.

Each ``<job>.sql`` file in this folder is an independent statement, in DuckDB's
dialect, of what the job of that name returns, written over the raw feed tables
(each a view named after its table). The test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The result SQL text of job ``name``, or None when the job has none."""
    f = resources.files("bourse.plans").joinpath(f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None
