"""Reference DuckDB queries over the input tables, used by the tests to verify each job's output.

A query declares dependencies on other queries with a line such as ``-- uses: first, second as alias``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have an exact SQL equivalent."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _read_sql(name: str) -> str:
    return next(_SQL_DIR.rglob(f"{name}.sql")).read_text()


def expand_ctes(statement: str) -> str:
    """Return ``statement`` with its transitive dependencies prepended as common table expressions."""
    ctes = {}

    def collect_dependencies(sql: str) -> None:
        for dependency in ", ".join(
            re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        ).split(", "):
            name, _, alias = dependency.partition(" as ")
            if name and (alias or name) not in ctes:
                collect_dependencies(_read_sql(name))
                ctes[alias or name] = _read_sql(name)

    collect_dependencies(statement)
    ctes["result"] = statement
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + "\nSELECT * FROM result"
    )


def equivalent_sql(name: str) -> str:
    """Return the fully expanded query for a job or a shared SQL fragment."""
    return expand_ctes(_read_sql(name))
