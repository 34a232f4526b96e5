"""Jobs: presets and queries that read the transaction tables from a folder.

Beside each query module lies a ``<query>.sql`` file with a plain SQL
statement of what the query returns, written over tables registered as views
under their own names; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The SQL statement of what query ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
