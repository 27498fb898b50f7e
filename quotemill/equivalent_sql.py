"""Reference DuckDB SQL that the tests compare query results against.

A query's SQL is stored in ``sql/<function name>.sql`` next to its module. It runs on views named
after the input tables and may use the relations in ``shared_relations.sql``. A ``{{name}}``
placeholder inlines another statement from the same folder as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATIONS_PATH = Path(__file__).with_name("shared_relations.sql")


def equivalent_sql(query: Callable) -> str | None:
    """Return the full SQL statement for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    body = re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({sql_path.with_stem(match[1]).read_text()})",
        sql_path.read_text(),
    )
    return f"{_SHARED_RELATIONS_PATH.read_text()}SELECT * FROM (\n{body})"
