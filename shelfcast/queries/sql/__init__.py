"""DuckDB SQL reference implementations, over the input tables, of the queries with exact results.

These statements share no code with the Spark jobs, and the tests compare the results of the two.
A ``$name`` placeholder expands to the statement in ``name.sql``, in this folder or under ``shared``.
"""

from pathlib import Path
from string import Template

_SQL_FOLDER = Path(__file__).parent


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def render_sql(name: str) -> str:
    """Return the SQL for ``name``, with its dependencies recursively inlined as subqueries."""
    template = Template(
        next(_SQL_FOLDER.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    )
    return template.substitute(
        {dep: f"(\n{render_sql(dep)})" for dep in template.get_identifiers()}
    )
