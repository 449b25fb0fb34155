"""Helpers for joins whose smaller side grows with the data and may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from swapbars.scale.scratch import StagingSlot, stage, stage_and_measure
from swapbars.session import MAX_BROADCAST_BYTES, SHUFFLE_PARTITIONS

_BYTES_PER_FIELD = 24


def prepare_lookup_table(df: DataFrame, slot: StagingSlot | None = None) -> DataFrame:
    """Prepare a DataFrame of scalar and array columns for one or more joins to a large table.

    The DataFrame is staged and its size estimated in one pass, and it is broadcast only if small enough.
    Otherwise joins shuffle on the join key, and Spark splits skewed partitions. If the average partition is
    small enough, a shuffle hash join is hinted to avoid sorting the large table.
    """
    return prepare_lookup_with_broadcast_flag(df, slot)[0]


def prepare_lookup_with_broadcast_flag(
    df: DataFrame, slot: StagingSlot | None = None
) -> tuple[DataFrame, bool]:
    """Return the lookup table described in ``prepare_lookup_table`` and whether it is broadcast."""
    string_exprs = [
        f"string({field.name})"
        for field in df.schema
        if isinstance(field.dataType, StringType | ArrayType)
    ]
    size_exprs = [
        f"{_BYTES_PER_FIELD * len(df.columns)}L",
        *(f"coalesce(octet_length({expr}), 0)" for expr in string_exprs),
    ]
    staged, size_bytes = stage_and_measure(
        df, f"coalesce(sum({' + '.join(size_exprs)}), 0)", slot
    )
    max_bytes = MAX_BROADCAST_BYTES.of(df.sparkSession)
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    if size_bytes <= max_bytes:
        return F.broadcast(staged), True
    return (
        staged.hint("shuffle_hash")
        if size_bytes <= max_bytes * n_partitions
        else staged
    ), False


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates without shuffling the whole group into one task.

    A window function would put each group in one task. So would a direct join to the aggregation, since Spark
    splits skewed partitions only when both sides are shuffled for the join. Staging the aggregates ensures they are.
    """
    return df.join(stage(aggregates), list(keys), how)
