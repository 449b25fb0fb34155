"""Helpers for building feature vectors from SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from swapbars.schemas import SERIES_KEY

SERIES_WINDOW = f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY start_ts"
OVER_PRECEDING_BARS = (
    f"OVER ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def to_feature_array(features: Iterable[str]) -> Column:
    """Assemble SQL expressions into an array of doubles, filling nulls from insufficient history with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(double({sql}), 0)' for sql in features)})"
    )


def to_feature_vector(features: Iterable[str]) -> Column:
    """Return the result of ``to_feature_array`` as a Spark ML vector."""
    return array_to_vector(to_feature_array(features))


def earlier(expr: str, offset: int = 1) -> str:
    """Return SQL for ``expr`` lagged by ``offset`` bars within its series."""
    return f"lag({expr}, {offset}) OVER ({SERIES_WINDOW})"


def trailing_mean_sql(expr: str, window_size: int) -> str:
    """Return SQL for the mean of ``expr`` over the ``window_size`` bars before the current one."""
    return f"avg({expr}) OVER ({SERIES_WINDOW} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
