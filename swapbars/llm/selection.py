"""Select the k smallest rows of a table of any size with distributed quickselect, sorting only those k rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.llm.frames import materialize, get_shuffle_partitions
from swapbars.scale.scratch import StagingSlot, scratch_scope

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33

SortKey = list[int]


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from one JSON string, which avoids a call to Spark per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def select_kth_key(df: DataFrame, k: int, n_pivots: int = 32, seed: int = 0) -> SortKey:
    """Return the ``k``-th smallest ``key`` (1-based). Keys are arrays of non-null longs and need not be unique.

    Each iteration samples random pivots from the remaining keys and counts exactly how many keys are less than and
    equal to each. If the target key is not a pivot, only the keys between its two neighbouring pivots are retained.
    Each iteration therefore reads a fraction of the previous one's input, and the driver collects only pivots and
    counts.
    """
    key, candidates = F.col("key"), df.select("key")
    with scratch_scope():
        slot = StagingSlot()
        for iteration in count():
            sampled_rows = (
                candidates.orderBy(F.xxhash64(F.lit(seed), F.lit(iteration), key))
                .limit(n_pivots)
                .collect()
            )
            if not sampled_rows:
                raise IndexError("k must lie between 1 and the number of rows")
            pivots = sorted(row.key for row in sampled_rows)
            in_range, n_skipped = F.lit(True), 0
            for pivot, (n_below, n_equal) in zip(
                pivots, _three_way_counts(candidates, pivots)
            ):
                if k <= n_below:
                    in_range &= key < _long_array_literal(pivot)
                    break
                if k <= n_below + n_equal:
                    return pivot
                in_range, n_skipped = (
                    key > _long_array_literal(pivot),
                    n_below + n_equal,
                )
            candidates, k = (
                materialize(candidates.filter(in_range), slot),
                k - n_skipped,
            )


def rank_smallest(df: DataFrame, k: int) -> DataFrame:
    """Add ``rank``: 1 to ``k`` for the smallest keys, else null. Requires unique keys and scans ``df`` repeatedly."""
    unranked = df.withColumn("rank", F.lit(None).cast("long"))
    if not k:
        return unranked
    is_selected = F.col("key") <= _long_array_literal(select_kth_key(df, k))
    sorted_df = (
        df.filter(is_selected)
        .repartitionByRange(get_shuffle_partitions(df), "key")
        .sortWithinPartitions("key")
    )
    selected = materialize(
        sorted_df.withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", _ROW_BITS).cast("int")
    partition_sizes = dict(selected.groupBy(partition_id).count().collect())
    rank_offsets = _long_array_literal(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes))), initial=1
        )
    )
    return selected.withColumn(
        "rank", rank_offsets[partition_id] + F.col("rank") % (1 << _ROW_BITS)
    ).union(unranked.filter(~is_selected))


def _three_way_counts(
    keys: DataFrame, pivots: Sequence[SortKey]
) -> list[tuple[int, int]]:
    """Count the keys less than and equal to each pivot. All remaining keys are greater."""
    literals = (
        f"array({', '.join(f'{value}L' for value in pivot)})" for pivot in pivots
    )
    return list(
        keys.selectExpr(
            *(
                f"struct(count_if(key < {literal}), count_if(key = {literal}))"
                for literal in literals
            )
        ).first()
    )
