"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in a ``sql`` subdirectory. They are written for clarity rather
than scale, and the tests compare the Spark results against them.

A file can declare dependencies in a ``-- uses:`` line and then select from them as CTEs.
``x as y`` substitutes definition ``x`` for table ``y`` in everything listed after it.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL definition."""
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Build a self-contained SELECT over the feed and staging tables for the query ``name``."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{alias} AS (\n{cte_sql})"
        for alias, cte_sql in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for entry in line.split(", "):
            name, _, alias = entry.partition(" as ")
            cte_sql = _SQL_FILES[name].read_text(encoding="utf-8")
            ctes |= _resolve_dependencies(cte_sql) | {alias or name: cte_sql}
    return ctes
