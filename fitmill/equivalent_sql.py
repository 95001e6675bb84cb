"""Reference DuckDB SQL for each exact query, used to test the results of the Spark jobs.

The statements live in the `sql` directory next to each query's code. They favour clarity over speed
and share no logic with the jobs. A `{{name}}` placeholder expands to the subquery in
`plans/sql/shared/name.sql`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"


def _render_sql_template(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_render_sql_template(_SHARED_SQL_DIR / f'{match[1]}.sql')})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, path.read_text(encoding="utf-8"))


def load_equivalent_sql() -> dict[str, str]:
    """Return SQL statements keyed by query name. They expect a view named after each table."""
    return {
        path.stem: _render_sql_template(path)
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
