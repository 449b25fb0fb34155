"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favour clarity over speed and share no logic with the Spark jobs, which makes them an
independent check. ``_terms.sql`` contains their shared definitions. For queries whose result can't be
expressed in SQL, ``facts/`` provides the exact values that they approximate or take as input.
"""

from __future__ import annotations

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and not name.startswith("_")
    )


def load_statement(name: str) -> str:
    """Load the SQL for a query, or for ``facts/<name>``, with the shared definitions prepended."""
    return f"{_read_sql_file('_terms')}\nSELECT * FROM (\n{_read_sql_file(name)})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
