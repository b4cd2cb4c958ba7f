"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory. They favour clarity over scalability, and the tests validate
the Spark queries against them. A ``-- uses: a, b`` line declares other statements to include as CTEs.
A ``{name}`` placeholder inlines a whole statement, so its table names resolve in the enclosing scope.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_SQL_FILES)


def render_sql_definition(name: str) -> str:
    """Return the SQL for ``name`` with its dependencies prepended as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    main_query = statements.pop(name)
    if not statements:
        return main_query
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query})"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_statements(dependency, statements)
    statements[name] = _PLACEHOLDER_PATTERN.sub(
        lambda match: f"\n{render_sql_definition(match[1])}", sql
    )
