"""Reference DuckDB SQL statements for validating query results on small datasets.

Each package keeps its statements in a `sql` folder. A file with the line `-- uses: a, b`
reads the results of `a.sql` and `b.sql` as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named query as a self-contained SQL statement over the raw tables."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend a common table expression to `sql` for every statement it depends on."""
    dependencies = _resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
        body = _SQL_FILES[name].read_text(encoding="utf-8")
        dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies
