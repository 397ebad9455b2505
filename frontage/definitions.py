"""Reference definitions of the jobs, written as DuckDB SQL over the raw tables.

Each package's ``sql`` directory contains one ``SELECT`` per result. The queries favour clarity over performance,
and the tests compare the Spark output against them. A definition can reference another by its file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the definitions that ``sql`` transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if name in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_load_sql_files()[name]), name]
        )
    )


def build_definition_sql(name: str) -> str:
    """Build a single query over the raw tables for the named result, including its dependencies as CTEs."""
    sql = _load_sql_files()[name]
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_load_sql_files()[dep]})"
        for dep in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
