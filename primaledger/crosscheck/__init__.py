"""Independent reference implementations of the queries in DuckDB SQL.

Each query's reference SQL is in `<query name>.sql` next to its module. It reads the source tables
by name, along with the cleaned and decoded views defined in `shared_views.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS = Path(__file__).with_name("shared_views.sql")


def get_sql_statement(query: Callable) -> str | None:
    """Return the full reference SQL for a query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_views(path.read_text("utf-8")) if path.exists() else None


def with_shared_views(select_sql: str) -> str:
    return f"{_SHARED_VIEWS.read_text('utf-8')}SELECT * FROM (\n{select_sql}\n)"
