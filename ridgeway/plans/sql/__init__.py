"""Plain-SQL statements of what some jobs compute, over views named like the tables.

They state a job's result independently of its Spark plan (in the dialect of an
embedded SQL engine such as DuckDB) and serve as its test.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """The SQL text stating the result of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
