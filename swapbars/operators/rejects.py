"""Helpers for invalid input. Validators preserve every row and add ``reject_reason`` and the original ``record``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def to_json_sql(col_names: Sequence[str]) -> str:
    """Return SQL that serializes the given columns to a JSON string, including null fields."""
    return f"to_json(struct({', '.join(col_names)}), map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return checked.filter("reject_reason IS NULL").drop("reject_reason", "record")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return checked.filter("reject_reason IS NOT NULL")
