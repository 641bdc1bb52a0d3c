"""Reference DuckDB queries for validating job results on data that fits on one machine.

A job's query is in `sql/<job name>.sql` next to its module. Queries may use the tables in
`pagelake.catalog` and the views that `crosscheck_views.sql` derives from them. A line of the form
`-- include <file>` is replaced with that file's contents.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_PATH = Path(__file__).with_name("crosscheck_views.sql")
_INCLUDE_PATTERN = re.compile(r"^-- include (\S+)$", re.MULTILINE)


def load_job_sql(job: Callable, name: str | None = None) -> str | None:
    """Load a job's full reference query, or return None if it has no exact SQL equivalent.

    `name` selects another query from the same directory, such as one for a subset of the columns.
    """
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{name or job.__name__}.sql"
    if not sql_path.exists():
        return None
    query = sql_path.read_text("utf-8")
    return inline_views(
        _INCLUDE_PATTERN.sub(
            lambda match: (sql_path.parent / match[1]).read_text("utf-8"), query
        )
    )


def inline_views(query: str) -> str:
    """Prepend the shared view definitions to make a query self-contained."""
    return f"{_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{query}\n)"
