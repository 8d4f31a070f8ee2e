"""DuckDB reference queries for validating job output on small datasets.

Each query is a file in the `sql` directory next to its job. A query can include others as CTEs
with a `-- uses: first, second` line, or embed one as a subquery with a `{{name}}` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_EMBED_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_sql_files() -> dict[str, Path]:
    """Return the paths of the library's SQL files, keyed by query name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_expected_sql(name: str) -> str:
    """Load the named query with dependencies inlined, so it reads only the ten source tables."""
    return inline_dependencies(list_sql_files()[name].read_text(encoding="utf-8"))


def inline_dependencies(query: str) -> str:
    """Prepend a query's dependencies as CTEs and expand its `{{name}}` placeholders."""
    files = list_sql_files()
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for names in _USES_PATTERN.findall(sql):
            for name in names.split(", "):
                if name not in dependencies:
                    body = files[name].read_text(encoding="utf-8")
                    collect_dependencies(body)
                    dependencies[name] = body

    collect_dependencies(query)
    if dependencies:
        ctes = ",\n".join(
            f"{name} AS (\n{body})" for name, body in dependencies.items()
        )
        query = f"WITH {ctes}\nSELECT * FROM (\n{query})"
    return _EMBED_PATTERN.sub(lambda match: f"({load_expected_sql(match[1])})", query)
