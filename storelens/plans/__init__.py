"""Jobs: each reads a folder of tables and returns a report as a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters.  Where a job's
result can be stated in SQL, that statement (DuckDB dialect) lives beside
this code as ``sql/<job>.sql`` and is read with :func:`expected_sql`; the
tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL stating job ``name``'s result (DuckDB dialect, tables as views)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Names of the jobs that have an SQL statement of their result."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
