"""Reference SQL for the reports, kept beside the jobs as ``sql/<report>.sql``.

Each file states in plain SQL (DuckDB dialect, over views named after the tables) what
one report returns for tenant 616 as of 2025-06-30; the test suite runs the file
through DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
