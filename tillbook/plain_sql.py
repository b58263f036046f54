"""Reference SQL implementations for testing query results, not designed to scale.

Each query's SQL is in ``sql/<query name>.sql`` in its package. It runs on DuckDB against the input
tables and may use the relations defined in this package's ``sql/shared_relations.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_RELATIONS_PATH = Path(__file__).parent / "sql" / "shared_relations.sql"


def get_plain_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_relations(sql_path.read_text("utf-8"))
        if sql_path.exists()
        else None
    )


def with_shared_relations(select_sql: str) -> str:
    """Build a complete statement by prepending the shared relations to a SELECT."""
    return f"{SHARED_RELATIONS_PATH.read_text('utf-8')}SELECT * FROM (\n{select_sql})"
