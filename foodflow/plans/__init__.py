"""Analyses, reports, loads and change jobs built from the operators.

Where plain SQL can state what a job returns, the statement sits beside the
job's code as ``<job name>.sql``; tests run it in DuckDB over the same tables
and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement_sql(name: str) -> str:
    """The plain-SQL statement of a job, for checking it against another engine."""
    return (_HERE / f"{name}.sql").read_text()


def statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
