"""Load the `.sql` specs stored alongside the jobs.

Each spec is a DuckDB query over the input tables that defines the expected output of the job with
the same name. The tests compare the two. `{{name}}` in a spec includes the query in `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def expand_includes(statement: str) -> str:
    """Replace each `{{name}}` in the statement with the named query in parentheses."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_spec(match.group(1))})", statement
    )


def load_spec(name: str) -> str:
    """Load the query in `name.sql` with its includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_spec(name: str) -> bool:
    """Return whether the job has a SQL spec. Approximate jobs and models have none."""
    return name in _SQL_FILES
