"""Loader for the jobs' DuckDB reference queries, kept in each package's ``sql`` folder.

The queries favour clarity over scalability, and the tests compare each job's output against them.
"""

import re
from collections.abc import Sequence
from importlib import resources

_PACKAGES = ("ebbwatch.plans", "ebbwatch.streaming")


def load_sql(name: str, packages: Sequence[str] = _PACKAGES) -> str:
    """Load ``<name>.sql``, recursively replacing each ``{{other}}`` placeholder with that query."""
    for package in packages:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"\n{load_sql(match[1], packages)}",
                template,
            )
    raise FileNotFoundError(f"no statement named {name}")
