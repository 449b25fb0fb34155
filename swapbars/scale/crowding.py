"""Skew detection for groups that are too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs

_NUM_HASH_BUCKETS = 16_384
# Use many partitions, each well below the row limit, so that load balances when they are hashed to tasks.
_PARTITIONS_PER_ROW_LIMIT = 16
_MIN_PARTITIONS = 32
_MIN_ROWS_PER_PARTITION = 1000


@dataclass(frozen=True)
class SkewedGroups:
    """The groups of a DataFrame that exceed the row limit.

    Attributes:
        condition: SQL predicate matching all rows in the skewed groups. It may also match some small
            groups, but never matches only part of a group.
        partitions: Number of partitions to split the matching rows into.
    """

    condition: str
    partitions: int


@dataclass(frozen=True)
class SkewProfile:
    """The result of a profiling pass: the skewed groups (``crowd``), if any, and the requested sums (``totals``)."""

    crowd: SkewedGroups | None
    totals: Mapping[str, int]


def profile_skew(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    row_filter: str = "true",
    **sum_exprs: str,
) -> SkewProfile:
    """Find groups with more than ``max_rows`` rows matching ``row_filter``, and sum ``sum_exprs`` over all rows.

    Groups are counted by key hash with map-side aggregation, then assigned to a fixed number of hash
    buckets. This keeps the shuffle small and bounds the result size regardless of how many groups are skewed.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    agg_exprs = aliased_exprs(
        _rows=f"count_if({row_filter})",
        **{name: f"sum({expr})" for name, expr in sum_exprs.items()},
    )
    group_stats = rows.groupBy(F.expr(key_hash).alias("_group")).agg(*agg_exprs)
    bucket = F.expr(f"if(_rows > {max_rows}, pmod(_group, {_NUM_HASH_BUCKETS}), NULL)")
    bucket_stats = (
        group_stats.groupBy(bucket)
        .agg(*(F.sum(name).alias(name) for name in ("_rows", *sum_exprs)))
        .collect()
    )
    totals = {name: sum(row[name] or 0 for row in bucket_stats) for name in sum_exprs}
    skewed_buckets = {row[0]: row[1] for row in bucket_stats if row[0] is not None}
    if not skewed_buckets:
        return SkewProfile(None, totals)
    n_partitions = max(
        math.ceil(
            sum(skewed_buckets.values())
            / max(max_rows / _PARTITIONS_PER_ROW_LIMIT, _MIN_ROWS_PER_PARTITION)
        ),
        _MIN_PARTITIONS,
    )
    return SkewProfile(
        SkewedGroups(
            f"pmod({key_hash}, {_NUM_HASH_BUCKETS}) IN ({', '.join(map(str, sorted(skewed_buckets)))})",
            n_partitions,
        ),
        totals,
    )


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> SkewedGroups | None:
    """Return the groups with more than ``max_rows`` rows, or None if there are none."""
    return profile_skew(rows, keys, max_rows).crowd
