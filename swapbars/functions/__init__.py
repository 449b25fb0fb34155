"""Builders for scalar SQL expressions.

Each function takes Spark SQL expressions (usually just column names) and returns a Spark SQL expression,
so they compose freely, run inside the JVM, and need only one call to Spark regardless of expression size.
``columns`` and ``aliased_exprs`` convert these expressions for use with the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
