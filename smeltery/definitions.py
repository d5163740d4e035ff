"""Reference SQL definitions of the queries (DuckDB dialect) for verifying results independently.

Each definition is a single ``SELECT`` in the ``sql`` directory of the package that implements it.
A ``-- uses: a, b`` line declares dependencies on other definitions, which it reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    definitions: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            definitions |= _load_with_dependencies(dependency)
    return definitions | {name: sql}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained query over an extract's tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
