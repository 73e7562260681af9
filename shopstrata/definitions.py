"""Reference SQL queries for validating job output on small datasets with DuckDB.

Each query is stored in a ``sql`` directory next to the code it describes and references the input
tables by name. A ``${name}`` placeholder expands to another query, inlined as a subquery.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIRS = tuple(sorted(Path(__file__).parent.glob("**/sql")))


def load_sql_definition(name: str, sql_dirs: Sequence[Path] = SQL_DIRS) -> str:
    """Load the query called ``name``, recursively inlining the queries it references."""
    for sql_dir in sql_dirs:
        if (path := sql_dir / f"{name}.sql").exists():
            sql = path.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"(\n{load_sql_definition(match[1], sql_dirs)})",
                sql,
            )
    raise LookupError(f"no SQL definition is called {name}")
