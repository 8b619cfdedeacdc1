"""Reference SQL definitions of job results.

Each job with an exact result has a ``sql/<job>.sql`` file next to its module that defines the
result for the default arguments in DuckDB SQL. Jobs never execute these files. They serve as
concise, complete specifications, and the tests validate each job against its definition.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_definition(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if it has none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
