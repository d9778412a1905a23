"""Reference SQL queries that define each job's expected output.

The queries run on DuckDB against views named after the input tables. They share no code with the jobs, so the
two implementations validate each other independently.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_sql_definition(job: Callable) -> str | None:
    """Read `sql/<job name>.sql` next to the job's module, or return None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
