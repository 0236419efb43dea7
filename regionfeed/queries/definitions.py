"""DuckDB SQL reference definitions for the built-in queries.

Each ``sql/<query>.sql`` file references the input tables by name. It may also use the views in
``sql/views/``, which are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_sql_definitions() -> dict[str, str]:
    """Return a mapping of query name to self-contained SQL statement."""
    return {
        name: prepend_views(statement)
        for name, statement in _read_sql_files(_SQL_DIR).items()
    }


def prepend_views(statement: str) -> str:
    """Prepend the direct and transitive view dependencies of ``statement`` as CTEs."""
    views = _read_sql_files(_SQL_DIR / "views")
    required_views = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in required_views:
                collect_dependencies(views[name])
                required_views[name] = views[name]

    collect_dependencies(statement)
    if not required_views:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in required_views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _read_sql_files(directory: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8") for path in sorted(directory.glob("*.sql"))
    }
